"""Plan-based DataFrame size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

MEGABYTE = 1 << 20
MIN_REPARTITION_BYTES = 2 * MEGABYTE
TARGET_PARTITION_BYTES = 128 * MEGABYTE


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimate_plan_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(df)


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether every input dataset of ``df`` is within the broadcast threshold.

    Prefer this check after a join, whose size Spark estimates as the product of both sides.
    """
    return _get_max_scan_bytes(df) <= _get_broadcast_threshold(df)


def is_underpartitioned(df: DataFrame, from_bytes: int = MIN_REPARTITION_BYTES) -> bool:
    """Return whether ``df`` has a scan of at least ``from_bytes`` and fewer input files than cores.

    A compressed file often has a single row group, which only one task can read. Returns False
    for inputs large enough to use every core anyway.
    """
    cores = get_core_count(df)
    in_size_range = (
        from_bytes <= _get_max_scan_bytes(df) < cores * TARGET_PARTITION_BYTES
    )
    return in_size_range and 0 < len(df.inputFiles()) < cores


def repartition_if_needed(
    df: DataFrame, from_bytes: int = MIN_REPARTITION_BYTES
) -> DataFrame:
    """Repartition ahead of expensive per-row work if cores would otherwise be idle."""
    return (
        df.repartition(get_core_count(df))
        if is_underpartitioned(df, from_bytes)
        else df
    )


def _get_max_scan_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        _estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
