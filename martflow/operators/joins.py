"""Salted equi-joins that distribute the left side's hot keys across tasks.

Adaptive query execution (AQE) splits skewed partitions only when both sides come directly from a
shuffle. Joins against an aggregate, such as awards per title, don't qualify, so they are salted
here.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martflow.sources.scratch import cached, materialize
from martflow.sources.sizes import (
    fits_broadcast,
    inputs_fit_broadcast,
    get_shuffle_partitions,
)

BUCKETS_PER_PARTITION = 64
SPLITS_PER_PARTITION = 4

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class KeySkewStats:
    """Hot-key statistics for a DataFrame, computed lazily and cached.

    Rows are counted per hash bucket instead of per key to keep the shuffle small. A bucket is hot
    if it holds over a quarter of an average shuffle partition. There are fewer than four hot
    buckets per partition, which bounds what is collected to the driver regardless of data size.
    Counting is skipped for a DataFrame small enough to broadcast.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._keys = rows.select(*keys)
        self._partitions = get_shuffle_partitions(rows)

    def is_even(self) -> bool:
        """Return whether there are no hot keys."""
        return not self._hot_buckets

    def is_hot(self, *keys: str) -> Column:
        """Return a boolean column that is true where the key in columns ``keys`` needs salting."""
        return self.salts(*keys) > 1

    def salts(self, *keys: str) -> Column:
        """Return the number of salt values for the key in columns ``keys``."""
        bucket = self._bucket(keys)
        salt_counts = (
            when(bucket.isin(buckets), num_salts)
            for num_salts, buckets in self._hot_buckets.items()
        )
        return coalesce(*salt_counts, lit(1))

    @cached_property
    def _hot_buckets(self) -> dict[int, list[int]]:
        """Hot buckets grouped by salt count, which is always a power of two."""
        if inputs_fit_broadcast(self._keys):
            return {}
        counts = self._keys.groupBy(
            self._bucket(self._keys.columns).alias("bucket")
        ).count()
        rows_per_split = counts.select(
            F.sum("count") / (self._partitions * SPLITS_PER_PARTITION)
        ).scalar()
        num_salts = F.pow(2, ceil(log2(col("count") / rows_per_split))).cast("int")
        buckets_by_salt_count = defaultdict(list)
        for row in counts.withColumn("salts", num_salts).filter("salts > 1").collect():
            buckets_by_salt_count[row.salts].append(row.bucket)
        return buckets_by_salt_count

    def _bucket(self, keys: Sequence[str]) -> Column:
        typed_keys = (
            col(key).try_cast(field.dataType)
            for key, field in zip(keys, self._keys.schema)
        )
        return pmod(
            xxhash64(*typed_keys), lit(self._partitions * BUCKETS_PER_PARTITION)
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    census: KeySkewStats | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting hot left-side keys to avoid skewed tasks.

    ``spread_by`` names left columns that vary within a join key. The salt is their hash rather
    than a random number, so partitioning is deterministic across task retries.

    Salting is skipped if either side is within the session's broadcast threshold. Otherwise the
    left side is materialized so that counting its keys doesn't compute it twice. To avoid that,
    pass as ``census`` the skew statistics of a DataFrame that is cheap to read and has the same
    hot keys.
    """
    _check_join_type(how)
    if inputs_fit_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys), how)
    if census is None:
        left = materialize(left)
        census = KeySkewStats(left, *keys)
    return _join_salted(
        _add_salt(left, keys, spread_by, census), right, keys, how, census
    )


def skew_join_materialized(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run ``skew_join`` on a materialized or cached left side, whose keys are cheap to count."""
    return skew_join(
        left, right, keys, how, spread_by=spread_by, census=KeySkewStats(left, *keys)
    )


@contextmanager
def repeated_skew_join(
    left: DataFrame, keys: Sequence[str], how: str, *, spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield ``skew_join_materialized`` as a function of the right side, for use in a loop.

    The left side is salted, shuffled and sorted once and stays cached until the context exits, so
    each join shuffles only its right side. Lost partitions are recomputed from the materialized
    input.
    """
    _check_join_type(how)
    if inputs_fit_broadcast(left):
        yield lambda right: left.join(right, list(keys), how)
        return
    skew_stats = KeySkewStats(left, *keys)
    partition_cols = keys if skew_stats.is_even() else [*keys, "_salt"]
    salted_left = _add_salt(left, keys, spread_by, skew_stats).repartition(
        get_shuffle_partitions(left), *partition_cols
    )
    with cached(salted_left.sortWithinPartitions(*partition_cols)) as cached_left:
        yield lambda right: _join_salted(cached_left, right, keys, how, skew_stats)


def _check_join_type(how: str) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")


def _add_salt(
    left: DataFrame, keys: Sequence[str], spread_by: Sequence[str], census: KeySkewStats
) -> DataFrame:
    """Add a deterministic ``_salt`` column if any key is hot."""
    if census.is_even():
        return left
    return left.withColumn("_salt", pmod(xxhash64(*spread_by), census.salts(*keys)))


def _join_salted(
    salted_left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    census: KeySkewStats,
) -> DataFrame:
    """Join the output of ``_add_salt`` to ``right``, replicating each right row per salt value."""
    if census.is_even():
        return salted_left.join(right, list(keys), how)
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), census.salts(*keys) - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
