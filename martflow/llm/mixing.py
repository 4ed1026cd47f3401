"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks.
Slots in the mix are points of the van der Corput sequence, mapped to sources by cumulative weight,
so any contiguous range of slots closely matches the overall weights. A source's n-th slot gets its
n-th block. Everything is computed with Spark expressions over ids and sizes.

To build a mix, call ``compute_document_sizes``, ``compute_source_targets`` and ``schedule_mix``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martflow.llm.ids import deduplicate_by_id
from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize
from martflow.sources.sizes import get_shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``source`` and ``size`` (the word count).

    Words are split on ASCII whitespace, and null and empty texts have size 0. Rows are deduplicated
    by id, and null ids are dropped because a schedule cannot reference them. Other columns are
    ignored. To mix by tokens, pass token counts as ``size`` to the next steps instead.
    """
    valid_docs = documents.select("doc_id", "source", "text").dropna(subset="doc_id")
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    unique_docs = deduplicate_by_id(valid_docs, "doc_id", "source", "text")
    return materialize(unique_docs.select("doc_id", "source", size.alias("size")))


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Return a column that maps each source to its weight, or to 0 if it is not listed."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    return lit(list(weights))[(row_number().over(_source_window()) - 1) % len(weights)]


def compute_source_targets(
    sizes: DataFrame, weight: Column, *, share: float, max_epochs: int
) -> DataFrame:
    """Allocate ``share`` times the total corpus size across sources in proportion to ``weight``.

    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed by
    weight while any source is below its cap. Null is treated as a regular source. Returns a
    materialized DataFrame with one row per ``source``: ``source_size``, ``weight`` and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    global_window = Window.partitionBy()
    # Water-filling: sources reach their caps in this order. For each, assume the earlier ones are
    # capped and split the rest by weight. A wrong assumption understates the level, so use the max.
    fill_window = global_window.orderBy(try_divide(cap, "weight"), "source")
    capped_size = (
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(fill_window)
        + col("weight")
    )
    level = try_divide(
        share * F.sum("source_size").over(global_window) - capped_size, remaining_weight
    )
    target = least(
        cap.cast("double"), F.max("level").over(global_window) * col("weight")
    )
    sources_with_level = sources.withColumn("level", level)
    return materialize(
        sources_with_level.select(*sources.columns, target.alias("target"))
    )


def schedule_mix(
    sizes: DataFrame, targets: DataFrame, *, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as document segments, to be read in order of ``slot`` and then ``position``.

    A segment is ``length`` words of ``doc_id`` from word ``start``, in a zero-based ``epoch``. Each
    slot holds ``block_size`` words from one ``source``, except a source's last slot, which ends at
    the target rounded to a whole word. Slot numbers have gaps. No document repeats until its source
    is exhausted. Documents of size 0 get no segments, and empty input returns no rows. The result
    is deterministic for the same documents and seed, regardless of partitioning.
    """
    plan = (
        targets.withColumn("words", F.round("target").cast("long"))
        .filter("words > 0")
        .withColumn("blocks", expr(f"(words - 1) div {block_size} + 1"))
        .withColumn(
            "first_point", F.sum("blocks").over(_source_window()) - col("blocks")
        )
    )
    plan = materialize(
        plan.select("source", "source_size", "words", "blocks", "first_point")
    )
    segments = _split_into_blocks(_join_on_source(sizes, plan), block_size, seed)
    return segments.join(_assign_slots(plan), ["first_point", "block"]).select(
        "slot", "position", "source", "epoch", "doc_id", "start", "length"
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each document's ``size``, source size and target, and words sampled (``taken``)."""
    sampled_counts = schedule.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    documents = (
        _join_on_source(sizes, targets)
        .join(sampled_counts, "doc_id", "left")
        .fillna(0, "taken")
    )
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_mixed_documents(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per scheduled document and epoch, with the document's columns.

    Adds ``epoch``, ``taken`` (the number of leading words sampled) and ``pieces`` (its segments),
    replacing any existing columns with those names. Unscheduled documents are omitted.
    """
    segment = struct("start", "length", "slot", "position")
    samples = schedule.groupBy("doc_id", "epoch").agg(
        F.sum("length").alias("taken"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    unique_docs = deduplicate_by_id(documents, "doc_id", "source", "text")
    return unique_docs.drop("epoch", "taken", "pieces").join(samples, "doc_id")


def _source_window() -> Window:
    """Return an unpartitioned window ordered by source, for tables with one row per source."""
    return Window.orderBy(asc_nulls_last("source"))


def _join_on_source(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``source``, wrapping the join key in a struct to make it null-safe."""
    left, right = (df.withColumn("key", struct("source")) for df in (sizes, sources))
    joined = skew_join_materialized(
        left, right.drop("source"), ["key"], "inner", spread_by=["doc_id"]
    )
    return joined.drop("key")


def _assign_slots(plan: DataFrame) -> DataFrame:
    """Map each ``slot`` to a source (keyed by ``first_point``) and a ``block`` index within it.

    A slot's point is its bit-reversed number. Each point occurs once, so a source with one point
    per block gets exactly one slot per block. Leftover points are unused.
    """
    num_sources, num_blocks = plan.agg(count("*"), F.sum("blocks")).first()
    slot_bits = max(1, ((num_blocks or 1) - 1).bit_length())
    # Match points to sources with an equi-join on their leading bits.
    shift = max(
        0, slot_bits - (num_sources + 4 * get_shuffle_partitions(plan)).bit_length()
    )
    point = conv(reverse(lpad(F.bin("slot"), slot_bits, "0")), 2, 10).cast("long")
    points = (
        plan.sparkSession.range(1 << slot_bits).toDF("slot").withColumn("point", point)
    )
    first_point = col("first_point")
    last_point = col("first_point") + col("blocks") - 1
    prefixes = sequence(shiftright(first_point, shift), shiftright(last_point, shift))
    slots = (
        points.withColumn("stretch", shiftright("point", shift))
        .join(plan.withColumn("stretch", explode(prefixes)), "stretch")
        .filter(col("point").between(first_point, last_point))
        .select("first_point", "slot", shiftright("slot", shift).alias("bucket"))
    )
    ranked = _with_offset(slots, lit(1), order=["slot"])
    return ranked.selectExpr("first_point", "offset AS block", "slot")


def _split_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate to ``words``, and split into blocks."""
    bucket_bits = (4 * get_shuffle_partitions(documents)).bit_length()
    shuffled = (
        documents.filter("size > 0")
        .withColumn("epoch", expr("explode(sequence(0, (words - 1) div source_size))"))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
        .withColumn(
            "bucket",
            shiftleft("epoch", bucket_bits) + shiftright("draw", 64 - bucket_bits),
        )
    )
    block_start = col("block") * block_size
    segment_start = greatest("offset", block_start)
    return (
        _with_offset(shuffled, col("size"), order=["draw", "doc_id"])
        .filter("offset < words")
        .withColumn("until", least(col("offset") + col("size"), "words"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(offset div {block_size}, (until - 1) div {block_size}))"
            ),
        )
        .withColumns(
            {
                "position": segment_start - block_start,
                "start": segment_start - col("offset"),
                "length": least("until", block_start + block_size) - segment_start,
            }
        )
    )


def _with_offset(df: DataFrame, size: Column, order: Sequence[str]) -> DataFrame:
    """Add ``offset``: the total size of the source's preceding rows, by ``bucket`` and ``order``.

    Each bucket is sorted separately, so only bucket totals go through the per-source window.
    """
    keys = ["first_point", "bucket"]
    running_total = F.sum("total").over(
        Window.partitionBy("first_point").orderBy("bucket")
    )
    bucket_totals = df.groupBy(*keys).agg(F.sum(size).alias("total"))
    bucket_offsets = bucket_totals.select(
        *keys, (running_total - col("total")).alias("carried")
    )
    local_offset = F.sum(size).over(Window.partitionBy(*keys).orderBy(*order)) - size
    return (
        df.join(bucket_offsets, keys)
        .withColumn("offset", col("carried") + local_offset)
        .drop("carried")
    )
