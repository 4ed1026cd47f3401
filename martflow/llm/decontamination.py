"""Detect benchmark contamination in training texts using suffix arrays.

Each task splits its documents into shards, builds a suffix array over a shard's words, and looks up
every suffix of every benchmark item in it by binary search. Shards hold whole documents, so no
match is split, and the texts are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from martflow.llm.arrays import (
    group_into_lists,
    find_indices,
    concat_ranges,
    make_struct_array,
)
from martflow.llm.ids import materialize_join_keys
from martflow.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    map_texts,
    sanitize_text,
    split_words,
)
from martflow.sources.scratch import materialize

_MATCH_RESULT_SCHEMA = """
    n_words long, matches array<struct<start: long, length: long, item_id: {}, item_start: long>>
"""

# Count the words covered by the matches, which are sorted by start and may overlap.
_MATCHED_WORD_COUNT_SQL = """
    aggregate(
        matches,
        named_struct('hit', 0L, 'reach', 0L),
        (so_far, m) -> named_struct(
            'hit', so_far.hit + greatest(m.start + m.length - greatest(m.start, so_far.reach), 0),
            'reach', greatest(m.start + m.length, so_far.reach)
        )
    ).hit
"""


class _SuffixMatches(NamedTuple):
    """Benchmark suffixes and the suffix array ranges that match their first ``length`` words."""

    length: int
    suffixes: np.ndarray
    first_rows: np.ndarray
    sizes: np.ndarray


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find passages matching at least ``window`` words of an item, or all of a shorter item.

    ``documents_df`` has ``doc_id`` and ``text``, and ``benchmark_df`` has ``item_id`` and ``text``;
    other columns are ignored. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Returns one row per document row, even if its id is null or duplicated:

    - ``doc_id``, ``text_hash`` and ``n_words``;
    - ``matches``: the maximal exact matches with each item, as a word-level ``start`` and
      ``length`` in the document, the ``item_id``, and an offset ``item_start`` in the item;
    - ``n_hit``, the number of words in any match, and ``item_ids``, the distinct items matched;
    - ``contaminated``: whether any words match and they make up at least ``percent``% of the text.

    Null and empty texts have no words and match nothing, and an empty benchmark yields no matches.
    Items that share an id, including null, count as one. The benchmark is sent to the tasks in
    blocks of about ``block_bytes``, each of which requires a scan of the documents.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    items_df = benchmark_df.select("item_id", sanitize_text("text").alias("text"))
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    result_schema = _MATCH_RESULT_SCHEMA.format(
        items_df.schema["item_id"].dataType.simpleString()
    )

    def search_block(block: int) -> DataFrame:
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        block_items = block_items.distinct().toArrow().sort_by("text")
        words = split_words(block_items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        search_fn = partial(
            _search_shard, block_items["item_id"].combine_chunks(), words, window
        )
        result_col = map_texts(search_fn, "text", result_schema, shard_bytes).alias(
            "found"
        )
        return documents_df.select(
            _row_key(documents_df).alias("row"), result_col
        ).select("row", "found.*")

    matches_df = search_block(0)
    for block in range(1, num_blocks):
        block_matches_df = materialize(search_block(block)).filter("size(matches) > 0")
        block_matches_df = block_matches_df.selectExpr(
            "row", "matches AS more"
        ).dropDuplicates(["row"])
        joined_df = materialize(matches_df).join(block_matches_df, "row", "left")
        matches_df = joined_df.selectExpr(
            "row", "n_words", "coalesce(matches || more, matches) AS matches"
        )
    n_hit = col("n_hit")
    return (
        matches_df.select("row.*", "n_words", sort_array("matches").alias("matches"))
        .withColumn("n_hit", expr(_MATCHED_WORD_COUNT_SQL))
        .withColumn("item_ids", sort_array(array_distinct("matches.item_id")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
        )
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated_df = find_contamination(documents_df, benchmark_df, **options).filter(
        "contaminated"
    )
    keys_df = materialize_join_keys(
        contaminated_df.select(struct("doc_id", "text_hash").alias("row"))
    )
    return documents_df.join(
        keys_df, _row_key(documents_df) == keys_df["row"], "left_anti"
    )


def get_longest_matches(matches_df: DataFrame) -> DataFrame:
    """Return the longest match in the corpus for each item matched by ``find_contamination``.

    The result has ``item_id``, the number of ``matches``, and ``length``, ``doc_id``, ``start`` and
    ``item_start``. Ties are broken by smallest document id, then by earliest start.
    """
    longest_match = min_by(
        struct("length", "doc_id", "start", "item_start"),
        struct(-col("length"), "doc_id", "start", "item_start"),
    )
    by_item = (
        materialize(matches_df).select("doc_id", inline("matches")).groupBy("item_id")
    )
    summary_df = by_item.agg(
        count("*").alias("matches"), longest_match.alias("longest")
    )
    return summary_df.select("item_id", "matches", "longest.*")


def _row_key(documents_df: DataFrame) -> Column:
    """Build a join key from the id and text hash to distinguish rows with null or duplicate ids."""
    return struct(
        documents_df["doc_id"], xxhash64(documents_df["text"]).alias("text_hash")
    )


def _search_shard(
    ids: pa.Array, items: TokenizedTexts, window: int, texts: pa.Array
) -> pa.StructArray:
    """Return each text's word count and its matches against the benchmark items."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    # Word codes start at 0. The sentinel -2 ends a text; -1 marks item ends and unknown words.
    corpus_codes = np.insert(words.codes, words.offsets[1:], -2)
    vocab_mapping = find_indices(items.vocabulary, words.vocabulary)
    item_codes = np.insert(vocab_mapping[items.codes], items.offsets[1:], -1)
    text_starts, item_starts = (
        w.offsets + np.arange(len(w.offsets)) for w in (words, items)
    )
    item_indices = np.repeat(np.arange(len(ids)), np.diff(item_starts))
    item_lengths = np.diff(items.offsets)

    suffix_array = build_suffix_array(
        corpus_codes + 2, depth=item_lengths.max(initial=0)
    )
    min_lengths = np.minimum(item_lengths, window)[item_indices]
    suffix_matches = _find_suffix_matches(
        corpus_codes, suffix_array, item_codes, min_lengths, item_indices
    )
    suffixes, starts, lengths = _get_maximal_matches(
        suffix_matches, suffix_array, min_lengths, item_indices
    )
    text_indices = text_starts.searchsorted(starts, "right") - 1
    matches = make_struct_array(
        start=starts - text_starts[text_indices],
        length=lengths,
        item_id=ids.take(item_indices[suffixes]),
        item_start=suffixes - item_starts[item_indices[suffixes]],
    )
    return make_struct_array(
        n_words=np.diff(words.offsets),
        matches=group_into_lists(text_indices, matches, len(texts)),
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Symbols must be non-negative and end with 0. Uses prefix doubling: each pass doubles the sorted
    prefix length and re-sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, length = symbols.astype(np.int64), 1
    while len(tied) and length < max(depth, 2):
        starts = suffix_array[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = starts[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        length = 2 * length
    return suffix_array


def _find_suffix_matches(
    corpus_codes: np.ndarray,
    suffix_array: np.ndarray,
    item_codes: np.ndarray,
    min_lengths: np.ndarray,
    item_indices: np.ndarray,
) -> list[_SuffixMatches]:
    """Narrow each benchmark suffix's range in the suffix array word by word until it is empty.

    A range is recorded at the suffix's minimum match length, and again whenever it is about to
    shrink. If several suffixes of an item share a range, only the first is recorded.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (is_active := low < high).any():
            mid = (low + high) // 2
            is_below = (
                corpus_codes.take(
                    suffix_array.take(mid, mode="clip") + length, mode="clip"
                )
                < targets
            )
            low = np.where(is_active & is_below, mid + 1, low)
            high = np.where(is_below, high, mid)
        return low

    suffixes, length, suffix_matches = np.flatnonzero(item_codes >= 0), 0, []
    low, high = np.zeros(len(suffixes), int), np.full(len(suffixes), len(suffix_array))
    while len(suffixes):
        targets = item_codes[suffixes + length]
        next_low = lower_bound(targets, low, high)
        next_high = lower_bound(targets + 1, next_low, high)
        extra_words = length - min_lengths[suffixes]
        will_shrink = next_high - next_low < high - low
        to_emit = np.flatnonzero((extra_words == 0) | ((extra_words > 0) & will_shrink))
        to_emit = to_emit[
            np.unique(
                item_indices[suffixes[to_emit]] << 32 | low[to_emit], return_index=True
            )[1]
        ]
        suffix_matches.append(
            _SuffixMatches(
                length, suffixes[to_emit], low[to_emit], (high - low)[to_emit]
            )
        )
        has_match = next_low < next_high
        suffixes, low, high, length = (
            suffixes[has_match],
            next_low[has_match],
            next_high[has_match],
            length + 1,
        )
    return suffix_matches


def _get_maximal_matches(
    suffix_matches: list[_SuffixMatches],
    suffix_array: np.ndarray,
    min_lengths: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the benchmark suffix, start and length of each maximal match, sorted by start.

    A match is maximal if no other match with the same item contains it.
    """
    key_chunks = [np.zeros(0, int)]
    for length, suffixes, first_rows, sizes in suffix_matches:
        is_new = min_lengths[suffixes] == length
        key_chunks.append(
            concat_ranges(
                (item_indices[suffixes] << 32 | first_rows)[is_new], sizes[is_new]
            )
        )
    item_row_keys = np.sort(np.concatenate(key_chunks))
    best_suffixes = np.zeros_like(item_row_keys)
    lengths = np.zeros_like(item_row_keys)
    for length, suffixes, first_rows, sizes in suffix_matches:
        key_indices = concat_ranges(
            item_row_keys.searchsorted(item_indices[suffixes] << 32 | first_rows), sizes
        )
        best_suffixes[key_indices], lengths[key_indices] = (
            np.repeat(suffixes, sizes),
            length,
        )

    items = item_row_keys >> 32
    starts = suffix_array[item_row_keys & 0xFFFFFFFF]
    sort_order = np.lexsort((starts, items))
    running_max_end = np.maximum.accumulate(
        (items << 32 | starts + lengths)[sort_order]
    )
    maximal_indices = sort_order[np.diff(running_max_end, prepend=-1) > 0]
    maximal_indices = maximal_indices[
        np.argsort(starts[maximal_indices], kind="stable")
    ]
    return (
        best_suffixes[maximal_indices],
        starts[maximal_indices],
        lengths[maximal_indices],
    )
