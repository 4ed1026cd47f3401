"""Micro-batch processing with exactly-once writes to each table."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martflow.model.documents import read_responses_by_kind
from martflow.sources import files
from martflow.sources.inputs import stream_input
from martflow.sources.lake import Lake
from martflow.sources.scratch import cached
from martflow.sources.tables import KeyedTable, CommitMetadata, Table

# Without this, a small cached batch keeps all shuffle partitions and writes a tiny file for each.
_MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size, trigger interval and checkpoint settings for a stream.

    Without an ``every`` interval (such as ``"5 minutes"``), the stream stops once it has caught up.

    The checkpoint records every file the stream has read. Once old files are removed from the
    source, set a new ``position`` to start a fresh checkpoint without them. The remaining files
    are reprocessed, but no response is counted twice.
    """

    files_per_batch: int = 10_000
    every: str | None = None
    position: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, with the stream ID and batch ID that make its writes idempotent.

    On restart, Spark replays the unfinished batch. Every write stores both IDs in its commit
    metadata, so tables that already committed the batch are skipped. A stream that loses its
    checkpoint gets a new ID and rereads all files, which the jobs treat as a redelivery.
    """

    rows: DataFrame
    stream: str
    number: int

    def upsert(self, table: KeyedTable, df: DataFrame) -> None:
        """Upsert ``df`` unless the table has already committed this batch."""
        if not self._reached(table):
            table.upsert(df, notes=self._stamp())

    def merge(
        self,
        table: KeyedTable,
        df: DataFrame,
        combine: Transform,
        finalize: Transform = lambda df: df,
    ) -> None:
        """Merge ``df`` with matching stored rows using ``combine``, apply ``finalize`` and upsert."""
        if not table.exists():
            self.upsert(table, finalize(combine(df)))
        elif not self._reached(table):
            with cached(combine(df)) as changes_df:
                existing_df = table.read_matching(changes_df).select(changes_df.columns)
                self.upsert(table, finalize(combine(changes_df.union(existing_df))))

    @contextmanager
    def first_deliveries(
        self, ledger: Table, target_table: Table
    ) -> Iterator[DataFrame]:
        """Yield the unprocessed responses, deduplicated by landing ID and kind.

        ``ledger`` tracks the landing IDs already counted in ``target_table``. IDs increase with
        arrival, so file statistics let Spark skip ledger files below the batch's minimum ID.
        """
        if (
            target_table.notes().get("stream") != self.stream
            and target_table.notes() != ledger.notes()
        ):
            raise RuntimeError(
                f"{target_table.path} holds an unfinished batch of a stream whose position is lost. "
                "Restore the position, or build the table anew in another lake."
            )
        dedup_keys = ["landing_id", "kind"]
        with cached(self.rows.distinct()) as deduplicated_df:
            new_df = deduplicated_df
            if ledger.exists():
                min_landing_id = lit(
                    deduplicated_df.agg(F.min("landing_id")).first()[0]
                )
                processed_df = ledger.read().filter(col("landing_id") >= min_landing_id)
                new_df = deduplicated_df.join(processed_df, dedup_keys, "left_anti")
            yield new_df
            if not self._reached(ledger):
                ledger.append(new_df.select(dedup_keys), notes=self._stamp())

    def _stamp(self) -> CommitMetadata:
        return {"stream": self.stream, "batch": self.number}

    def _reached(self, table: Table) -> bool:
        metadata = table.notes()
        if metadata.get("stream") == self.stream and metadata["batch"] > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of its stream, whose position was set back"
            )
        return metadata == self._stamp()


def read_response_stream(
    spark: SparkSession, source: str, config: TriggerConfig, *kinds: str
) -> DataFrame:
    """Read responses of the given kinds as a streaming DataFrame with a ``kind`` column."""
    read_stream = partial(
        stream_input, spark, source, files_per_batch=config.files_per_batch
    )
    return read_responses_by_kind(read_stream, kinds)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    lake: Lake,
    name: str,
    config: TriggerConfig,
) -> None:
    """Run ``process_batch`` on each micro-batch, checkpointing in the lake under ``name``.

    Select and parse in ``stream_df``: Spark can't push steps in ``process_batch`` down to the scan.
    """
    checkpoint_path = f"{lake.root}/_streams/{name}" + (
        f"-{config.position}" if config.position else ""
    )
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )

    def read_stream_id() -> str:
        return json.loads(files.read_text(lake.spark, f"{checkpoint_path}/metadata"))[
            "id"
        ]

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This is the stream's own copy of the session, so the caller's isn't affected.
        batch_df.sparkSession.conf.set(_MERGE_CACHED_PARTITIONS, "true")
        process_batch(MicroBatch(batch_df, read_stream_id(), batch_id))

    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if files.last_match(lake.spark, f"{checkpoint_path}/commits/[0-9]*") is None:
        # No files have arrived yet. Process an empty batch to create the tables so they can be read.
        process_batch(
            MicroBatch(
                lake.spark.createDataFrame([], stream_df.schema),
                read_stream_id(),
                number=-1,
            )
        )
