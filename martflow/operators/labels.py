"""Co-occurrence counts for low-cardinality labels, such as genres or providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when


def count_label_pairs(combination_counts: DataFrame, labels_col: str) -> DataFrame:
    """Count label co-occurrences, given the ``count`` of each distinct label combination.

    Returns the ordered pairs ``a``, ``b`` of different labels that share a combination, with the
    counts ``together``, ``with_a`` and ``with_b``. Because the input is pre-aggregated, the cost of
    pairing depends only on the label vocabulary, not on the size of the data.
    """
    pairs = (
        combination_counts.withColumn("a", explode(labels_col))
        .withColumn("b", explode(labels_col))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
    )
    self_pair_count = F.max(when(col("a") == col("b"), col("together")))
    label_totals = {
        f"with_{side}": self_pair_count.over(Window.partitionBy(side)) for side in "ab"
    }
    return pairs.withColumns(label_totals).filter("a != b")
