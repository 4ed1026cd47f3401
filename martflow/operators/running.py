"""A running maximum over sequences too long for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, shiftright

BLOCK_BITS = 16


def with_running_max(
    df: DataFrame,
    key: str,
    sequence_col: str,
    value_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``running_max``, the cumulative maximum of ``value_col`` per key by ``sequence_col``.

    Sequence numbers must be unique within a key. They are split into blocks of ``2 ** block_bits``
    that are sorted separately, so the per-key window processes only each block's maximum.
    """
    with_block = df.withColumn("block", shiftright(sequence_col, block_bits))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        with_block.groupBy(key, "block")
        .agg(F.max(value_col).alias("top"))
        .select(key, "block", F.max("top").over(preceding_window).alias("carried"))
    )
    block_running_max = F.max(value_col).over(
        Window.partitionBy(key, "block").orderBy(sequence_col)
    )
    running_max = greatest("carried", block_running_max).alias("running_max")
    return with_block.join(preceding_maxima, [key, "block"]).select(
        *df.columns, running_max
    )
