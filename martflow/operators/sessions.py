"""Incremental sessionization, where partial sessions can be merged in any order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from martflow.functions.time import time_bucket_start


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, totals: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``first_at``, ``last_at``) that are at most ``gap`` apart.

    The columns in ``totals`` are summed. A single event is a zero-length interval.

    Intervals that start in the same time slot of length ``gap`` always belong to one session, so
    they are pre-aggregated before the shuffle. However many events a key has, its window processes
    at most one row per slot.
    """

    def aggregate_intervals(grouped: GroupedData) -> DataFrame:
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        sums = (F.sum(name).alias(name) for name in totals)
        return grouped.agg(*bounds, *sums).select(key, "first_at", "last_at", *totals)

    slots = aggregate_intervals(
        intervals.withColumn("slot", time_bucket_start("first_at", gap)).groupBy(
            key, "slot"
        )
    )
    window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = slots.withColumn(
        "opens", col("first_at") > max_previous_end + lit(gap)
    ).withColumn("session", count_if("opens").over(window))
    return aggregate_intervals(sessionized.groupBy(key, "session"))
