"""SCD Type 2 history from runs of equal values, without sorting a hot key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from martflow.functions.time import time_bucket_start
from martflow.operators.joins import KeySkewStats
from martflow.operators.ranking import RECENCY_COLUMNS, latest_row_per_key

TIME_BUCKET_DURATION = timedelta(minutes=5)


def build_version_history(
    snapshots: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive snapshots with equal ``value_cols`` into versions, per non-null key.

    Returns the key, ``version`` (from 1), ``valid_from``, ``valid_to`` (the next version's start,
    null for the last) and the values. Comparison is null-safe. Snapshots with the same fetch time
    are deduplicated to the last one ingested.

    A regular key needs one shuffle and one window. A hot key is partitioned into time slots, and
    its window processes only one summary row per slot to merge and number runs across slots.
    """
    df = snapshots.dropna(subset=key).select(
        key, *RECENCY_COLUMNS, struct(*value_cols).alias("value")
    )
    skew_stats = KeySkewStats(df, key)
    regular_rows = df.filter(~skew_stats.is_hot(key))
    hot_rows = df.filter(skew_stats.is_hot(key))
    runs = _compute_runs(
        latest_row_per_key(regular_rows.repartition(key), key, "fetched_at"), key
    )
    if not skew_stats.is_even():
        with_slot = latest_row_per_key(hot_rows, key, "fetched_at").withColumn(
            "slot", time_bucket_start("fetched_at", TIME_BUCKET_DURATION)
        )
        runs = runs.unionByName(
            _merge_runs_across_slots(_compute_runs(with_slot, key, "slot"), key)
        )
    return runs.select(key, "version", "valid_from", "valid_to", "value.*")


def _compute_runs(df: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("fetched_at")
    has_changed = ~lag("value").over(window).eqNullSafe(col("value"))
    run_starts = df.withColumn("changed", has_changed).filter("changed")
    return run_starts.select(
        *keys,
        row_number().over(window).alias("version"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
        "value",
    )


def _merge_runs_across_slots(runs: DataFrame, key: str) -> DataFrame:
    return (
        runs.join(_get_slot_boundaries(runs, key), [key, "slot"])
        .filter("version > 1 OR NOT continues")
        .select(
            key,
            (col("offset") + col("version")).cast("int").alias("version"),
            "valid_from",
            coalesce("valid_to", "next_start").alias("valid_to"),
            "value",
        )
    )


def _get_slot_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return the per-slot metadata needed to merge runs across slot boundaries.

    ``continues``: whether the slot's first run extends the previous slot's last run.
    ``offset``: the amount to add to the slot's version numbers.
    ``next_start``: the start time of the first new run in a later slot.
    """
    slots = runs.groupBy(key, "slot").agg(
        count("*").alias("runs"),
        min_by(struct("value", "valid_from", "valid_to"), "version").alias("opening"),
        max_by("value", "version").alias("closing"),
    )
    asc_window = Window.partitionBy(key).orderBy("slot")
    desc_window = Window.partitionBy(key).orderBy(desc("slot"))
    later_slots_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = lag("closing").over(asc_window).eqNullSafe(col("opening.value"))
    new_run_count = col("runs") - col("continues").cast("int")
    first_new_run_start = expr("if(continues, opening.valid_to, opening.valid_from)")
    return slots.withColumn("continues", is_continuation).select(
        key,
        "slot",
        "continues",
        (F.sum(new_run_count).over(asc_window) - col("runs")).alias("offset"),
        F.min(first_new_run_start).over(later_slots_window).alias("next_start"),
    )
