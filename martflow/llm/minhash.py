"""Near-duplicate text detection using bottom-k MinHash sketches of word shingles.

Shingles are hashed with a single hash function, and a text's sketch holds its smallest hashes.

1. Texts with identical shingle sets are deduplicated to one representative.
2. The smallest hashes of each sketch go into an inverted index. A long posting list, such as the
   one for "of the", is split by the next hash in each text's sketch.
3. Short posting lists are expanded into pairs, and overlaps are counted per pair. Lists that are
   still long, because of many near duplicates or a common passage, become cells (candidate
   groups) and are never expanded into pairs.
4. Candidates are filtered by the similarity estimated from the union of their sketches, and
   verified by the exact Jaccard similarity of their full shingle sets.

No matched pair is below the threshold. A pair exactly at the threshold is missed with probability
below ``MAX_FALSE_NEGATIVE_RATE`` in each of steps 3 and 4, and short texts are never missed.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martflow.llm.arrays import concat_ranges, make_struct_array
from martflow.llm.groups import compute_components, assign_duplicate_groups, with_tiles
from martflow.llm.ids import materialize_join_keys, deduplicate_by_id
from martflow.llm.texts import map_texts, split_words
from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize

SKETCH_SIZE = 256
INDEXED_SKETCH_SIZE = 64
MAX_SHORT_POSTING_LIST_LENGTH = 8
SUFFICIENT_OVERLAPS = 3
MAX_FALSE_NEGATIVE_RATE = 1e-7
BLOCK_TEXTS = 1024
SHINGLES_PER_BLOCK = 500_000
BATCHES_PER_BLOCK = 16

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicate_texts(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are split on ASCII
    whitespace, with A to Z lowercased, and shingles are compared by 64-bit hashes. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is the document's own id). Empty input returns no rows.

    Texts are never truncated, and a text with fewer than ``shingle_words`` words is one shingle.
    Null texts, texts with no words and rows with a null id match nothing and are kept. Rows are
    deduplicated by id.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return _group_near_duplicates(texts, shingle_words, threshold)


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_texts`` marks as kept, with all their columns."""
    unique_docs = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = _group_near_duplicates(unique_docs, shingle_words, threshold).filter(
        "NOT kept"
    )
    drop_ids = materialize_join_keys(duplicates.select("doc_id"))
    return unique_docs.join(
        drop_ids, unique_docs["doc_id"] == drop_ids["doc_id"], "left_anti"
    )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0.65 <= threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold lies from 0.65 to 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator()
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    sketch = map_texts(
        partial(_compute_sketches, shingle_words=shingle_words),
        "text",
        "size long, fingerprint binary, smallest array<long>",
    )
    sketches = materialize(
        texts.select("id", sketch.alias("sketch"))
        .select("id", "sketch.*")
        .withColumn(
            "fingerprint", expr("if(size > 0 AND id IS NOT NULL, fingerprint, NULL)")
        )
    )
    representatives = materialize(
        sketches.dropna(subset="fingerprint")
        .groupBy("fingerprint", "size")
        .agg(F.min("id").alias("id"), first("smallest").alias("smallest"))
    )
    components = _find_cell_components(
        _build_candidate_cells(representatives, min_jaccard),
        texts,
        shingle_words,
        min_jaccard,
    )
    grouped = assign_duplicate_groups(
        sketches.drop("smallest"),
        representatives.select("id", "fingerprint"),
        components,
    )
    return grouped.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "kept"
    )


def _build_candidate_cells(
    representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return materialized ``cell``, ``id`` and ``size`` rows where similar texts share a cell."""
    entries = arrays_zip(
        *(F.slice("smallest", start, INDEXED_SKETCH_SIZE) for start in (1, 2))
    )
    postings = representatives.select(
        "id", "size", inline(entries).alias("list", "following")
    )
    shared_postings = _drop_singleton_postings(
        postings.withColumn("following", F.hash("following"))
    )
    is_long = col("length") > MAX_SHORT_POSTING_LIST_LENGTH
    split_postings = _drop_singleton_postings(
        shared_postings.filter(is_long).select(
            "id", "size", xxhash64("list", "following").alias("list")
        ),
        # Key the cell by the list's shortest text, which is on most lists from the same passage.
        min_by("id", struct("size", "id")).alias("cell"),
    )
    short_postings = shared_postings.unionByName(
        split_postings, allowMissingColumns=True
    ).filter(~is_long)

    # Similar texts with too few overlaps on short lists share enough long lists that each text can
    # skip its longest ones. A text that only quotes a common passage skips all of them.
    min_shared = _min_shared_posting_lists(col("size"), threshold)
    longest_first = Window.partitionBy("id").orderBy(desc("length"), "list")
    long_list_candidates = (
        split_postings.filter(is_long)
        .withColumn("place", row_number().over(longest_first))
        .filter(col("place") > min_shared - SUFFICIENT_OVERLAPS)
        .select("cell", "id", "size")
    )
    return materialize(
        _find_overlap_candidates(short_postings, min_shared)
        .unionByName(long_list_candidates)
        .distinct()
    )


def _drop_singleton_postings(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Drop single-entry lists, add each list's ``length`` and ``extra_aggs``, and materialize."""
    list_stats = postings.groupBy("list").agg(count("*").alias("length"), *extra_aggs)
    shared_lists = materialize(list_stats.filter("length > 1"))
    return materialize(
        skew_join_materialized(
            postings, shared_lists, ["list"], "inner", spread_by=["id"]
        )
    )


def _find_overlap_candidates(postings: DataFrame, min_shared: Column) -> DataFrame:
    """Assign each pair that shares enough short posting lists to the cell of its smaller id."""
    posting_lists = postings.groupBy("list").agg(
        sort_array(collect_list(struct("id", "size"))).alias("texts")
    )
    later_texts = F.slice("texts", col("place") + 2, MAX_SHORT_POSTING_LIST_LENGTH)
    return (
        posting_lists.select("texts", posexplode("texts").alias("place", "first"))
        .select("first.*", explode(later_texts).alias("other"))
        .groupBy("id", "size", "other")
        .count()
        .filter(col("count") >= least(min_shared, lit(SUFFICIENT_OVERLAPS)))
        .selectExpr("id AS cell", "inline(array(struct(id, size), other))")
    )


def _min_shared_posting_lists(size: Column, threshold: Fraction) -> Column:
    """Return a lower bound on the posting lists shared with a similar text, even if all are split.

    Sharing a split list requires both texts to contain two adjacent hashes of their union. If the
    union is small enough to be fully indexed, each unshared hash breaks at most two adjacent pairs.
    In a larger union, the pairs at even positions are independent trials, as are those at odd ones.
    """
    guaranteed_ratio = 2 * threshold - 1
    binomial_bound = 2 * _binomial_lower_bound(
        INDEXED_SKETCH_SIZE // 2, float(threshold) ** 2, MAX_FALSE_NEGATIVE_RATE / 2
    )
    return least(
        ceil(size * guaranteed_ratio.numerator / guaranteed_ratio.denominator),
        lit(binomial_bound),
    )


def _binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= alpha, where X ~ Binomial(trials, p)."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf <= alpha for cdf in accumulate(pmf))


def _find_cell_components(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute the connected components of the verified matches within all cells.

    A cell larger than one block is first compared in small, overlapping batches, which merges a
    large cluster of near duplicates in linear time. Only the texts that could still match another
    component then go through an all-pairs comparison.
    """
    block_fraction = 1 / BLOCK_TEXTS + least(col("size") / SHINGLES_PER_BLOCK, lit(1))
    cells = members.groupBy("cell").agg(
        count("*").alias("texts"), ceil(F.sum(block_fraction)).alias("blocks")
    )
    cells = materialize(cells.filter("texts > 1").drop("texts"))
    members = materialize(
        skew_join_materialized(members, cells, ["cell"], "inner", spread_by=["id"])
    )
    candidates = materialize(
        texts.join(materialize_join_keys(members.select("id")), "id", "left_semi")
    )
    union_sizes = range(2 * SKETCH_SIZE + 1)
    min_overlaps = np.array(
        [
            _binomial_lower_bound(n, float(threshold), MAX_FALSE_NEGATIVE_RATE)
            for n in union_sizes
        ]
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        assignments = materialize_join_keys(
            tiles.select("id", "component", "cell", "tile")
        )
        by_tile = candidates.join(assignments, "id").groupBy("cell", "tile")
        return materialize(
            by_tile.applyInArrow(
                lambda tile: _compare_tile(
                    tile, shingle_words, threshold, min_overlaps
                ),
                "id long, root long",
            )
        )

    num_batches = when(col("blocks") > 1, BATCHES_PER_BLOCK * col("blocks")).otherwise(
        1
    )
    batch_ids = array(
        *(pmod(xxhash64("id", lit(seed)), num_batches) for seed in (1, 2))
    )
    batched = members.withColumn("tile", explode(array_distinct(batch_ids)))
    components = compute_components(
        find_edges(batched.withColumn("component", col("id")))
    )
    if cells.filter("blocks > 1").isEmpty():
        return components
    large_cells = members.filter("blocks > 1").join(components, "id", "left")
    large_cells = materialize(
        large_cells.withColumn("component", coalesce("component", "id"))
    )
    unresolved = materialize(
        _prune_candidates(large_cells, candidates, shingle_words, threshold)
    )
    new_edges = find_edges(
        with_tiles(_mark_largest_component(unresolved), block_fraction)
    )
    return (
        components
        if new_edges.isEmpty()
        else compute_components(components.union(new_edges))
    )


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Drop members with too many ``private`` shingles to match another component.

    A shingle is private if it occurs in every member of one ``component`` and in no other member.
    This prunes texts that fill in a template or add unique words to a common passage.
    """
    memberships = materialize_join_keys(members.select("id", "component"))
    shingle_sets = map_texts(
        lambda texts: pa.array(_build_shingle_sets(texts, shingle_words)),
        "text",
        "array<long>",
    )
    private_counts = (
        candidates.join(memberships, "id")
        .select("component", explode_outer(shingle_sets).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("component"), F.max("component"), count("*"))
        .toDF("shingle", "component", "last", "count")
        .filter("component = last")
        .groupBy("component", "count")
        .agg(count("*").alias("private"))
        .join(memberships.groupBy("component").count(), ["component", "count"])
    )
    private_counts = materialize(private_counts.drop("count"))
    joined = skew_join_materialized(
        members, private_counts, ["component"], "left", spread_by=["id"]
    )
    numerator, denominator = threshold.as_integer_ratio()
    return joined.filter(
        f"{denominator} * (size - coalesce(private, 0)) >= {numerator} * size"
    )


def _mark_largest_component(members: DataFrame) -> DataFrame:
    """Flag each cell's largest ``component`` in ``camp``, to skip comparisons within it."""
    sizes = members.groupBy("cell", "component").count()
    largest = sizes.groupBy("cell").agg(max_by("component", "count").alias("largest"))
    joined = skew_join_materialized(
        members, materialize(largest), ["cell"], "inner", spread_by=["id"]
    )
    return joined.withColumn("camp", expr("int(component = largest)"))


def _compare_tile(
    tile: pa.Table, shingle_words: int, threshold: Fraction, min_overlaps: np.ndarray
) -> pa.Table:
    """Return edges between the components of a tile's similar texts, skipping connected pairs.

    Two sketches cover the union of their sets up to the lower of their cutoffs. A pair is verified
    only if it shares at least ``min_overlaps[n]`` of those ``n`` hashes.
    """
    shingle_sets = _build_shingle_sets(tile["text"].combine_chunks(), shingle_words)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    sketches, cutoffs, shared_counts = _build_ranked_sketches(shingle_sets, sizes)
    initial_roots = tile["component"].to_numpy()
    roots = initial_roots.copy()
    in_sketch = np.zeros(sketches.max() + 1, bool)
    numerator, denominator = threshold.as_integer_ratio()
    for i in range(1, len(shingle_sets)):
        max_overlaps = shared_counts.clip(max=shared_counts[i])
        can_match = denominator * max_overlaps >= numerator * (
            sizes + sizes[i] - max_overlaps
        )
        candidates = np.flatnonzero((can_match & (roots != roots[i]))[:i])
        if not len(candidates):
            continue
        sketch = sketches[i, : sizes[i]]
        candidate_sketches = sketches[candidates]
        in_sketch[sketch] = True
        overlaps = in_sketch[candidate_sketches].sum(axis=1)
        in_sketch[sketch] = False
        num_covered = np.searchsorted(sketch, cutoffs[candidates], "right") + (
            candidate_sketches <= cutoffs[i]
        ).sum(1)
        for j in candidates[overlaps >= min_overlaps[num_covered - overlaps]]:
            if (
                roots[j] != roots[i]
                and _jaccard(shingle_sets[i], shingle_sets[j]) >= threshold
            ):
                roots[roots == roots[i]] = roots[j]
    return pa.table({"id": initial_roots, "root": roots}).filter(initial_roots != roots)


def _jaccard(left: np.ndarray, right: np.ndarray) -> Fraction:
    merged = np.sort(np.concatenate([left, right]))
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return Fraction(intersection_size, len(merged) - intersection_size)


def _build_ranked_sketches(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a tile's sketches, with each hash replaced by its dense rank.

    Returns the sketches as padded rows, the cutoff rank up to which each sketch fully covers its
    set, and the number of hashes in each set that also occur in another set.
    """
    unique_hashes, ranks, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    starts = np.cumsum(sizes) - sizes
    sketches = np.full((len(shingle_sets), SKETCH_SIZE), len(unique_hashes))
    sketch_indices = concat_ranges(starts, sizes.clip(max=SKETCH_SIZE))
    sketches[np.arange(SKETCH_SIZE) < sizes[:, None]] = ranks[sketch_indices]
    cutoffs = np.where(sizes > SKETCH_SIZE, sketches[:, -1], len(unique_hashes) - 1)
    return sketches, cutoffs, np.add.reduceat(counts[ranks] > 1, starts, dtype=np.int64)


def _compute_sketches(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    shingle_sets = _build_shingle_sets(texts, shingle_words)
    return make_struct_array(
        size=[len(hashes) for hashes in shingle_sets],
        fingerprint=[
            xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
        ],
        smallest=pa.array(
            [hashes[: INDEXED_SKETCH_SIZE + 1] for hashes in shingle_sets],
            pa.list_(pa.int64()),
        ),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        shingles = (
            shingles
            ^ word_hashes.take(starts + offset, mode="clip") * (offset < text_lengths)
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingle_sets = []
    for start, end in pairwise([0, *np.cumsum(shingle_counts)]):
        hashes = np.sort(shingles[start:end].view(np.int64))
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets
