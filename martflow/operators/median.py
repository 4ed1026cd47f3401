"""Exact medians of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    least,
    percentile_approx,
    struct,
)

from martflow.operators.joins import skew_join_materialized

SKETCH_ACCURACY = 10_000
SAFETY_FACTOR = 5


def exact_median(
    df: DataFrame, key: str, value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return the ``median`` of the non-null values per ``key``; two middle values are averaged.

    Spark's ``median`` holds all distinct values of a group in one task's memory. Here a quantile
    sketch first bounds the median of each large group, and values are clamped to those bounds.
    Clamping preserves the median and leaves about ``10 / accuracy`` of the group to be counted and
    sorted. ``df`` is read twice, so it should be materialized.
    """
    values = df.select(
        struct(key).alias("group"), col(value_col).alias("value")
    ).dropna()
    margin = SAFETY_FACTOR / accuracy
    bounds = percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy)
    large_groups = (
        values.groupBy("group")
        .agg(count("*").alias("size"), bounds.alias("bracket"))
        .filter(col("size") > accuracy)
    )
    clamped = least(greatest("value", get("bracket", 0)), get("bracket", 1))
    value_counts = (
        skew_join_materialized(
            values, large_groups, ["group"], "left", spread_by=["value"]
        )
        .groupBy("group", clamped.alias("value"))
        .count()
    )
    window = Window.partitionBy("group")
    running_count = F.sum("count").over(window.orderBy("value"))
    total_count = F.sum("count").over(window)
    is_middle = total_count.between(
        2 * (running_count - col("count")), 2 * running_count
    )
    return (
        value_counts.withColumn("middle", is_middle)
        .filter("middle")
        .groupBy("group")
        .agg(avg("value").alias("median"))
        .select("group.*", "median")
    )
