"""Size-limited sampling of labelled texts for training the classifiers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from martflow.llm.texts import sanitize_text
from martflow.sources.schemas import DOUBLE, record
from martflow.sources.scratch import materialize

MAX_LABELS = 1_000


def sample_labelled_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``.

    ``documents_df`` has ``doc_id`` and ``text``, and ``labels_df`` has ``doc_id`` and ``label``.
    Both limits are split evenly across labels, and texts are sampled by hash, so the result is
    deterministic. Null labels, empty texts and texts over a quarter of a label's byte budget are
    excluded.

    Returns ``doc_id``, ``text``, ``label``, ``draw`` (the text hash) and ``weight`` (the number of
    the label's distinct texts that the row represents).
    """
    texts_df = documents_df.select(
        "doc_id", sanitize_text("text").alias("text")
    ).withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    candidates_df = materialize(
        texts_df.drop("text")
        .join(labels_df.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes"))
        .where("bytes > 0")
    )
    label_counts = (
        candidates_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"A classifier can learn at most {MAX_LABELS} different labels"
        )
    rows_per_label, bytes_per_label = (
        limit // max(len(label_counts), 1) for limit in (max_rows, max_bytes)
    )
    label_total = coalesce(
        *(when(col("label") == label, n) for label, n in label_counts), lit(1)
    )

    # Downsample by hash to about twice the target row count, regardless of the input size.
    downsampled_df = candidates_df.withColumn("total", label_total).where(
        f"pmod(draw, total) < {2 * rows_per_label} AND bytes <= {bytes_per_label // 4}"
    )
    sample_df = texts_df.join(
        broadcast(_limit_per_label(downsampled_df, rows_per_label, bytes_per_label)),
        ["doc_id", "draw"],
    )
    return sample_df.select("doc_id", "text", "label", "draw", "weight").distinct()


def filter_binary_labels(labels_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows labelled 0 or 1."""
    return labels_df.select("doc_id", col("label").try_cast("int")).where(
        "label IN (0, 1)"
    )


def remove_shared_lines(texts: Sequence[str], labels: Sequence[object]) -> list[str]:
    """Remove lines that occur under multiple labels, since such boilerplate carries no signal."""
    line_label_pairs = {
        (line, label) for text, label in zip(texts, labels) for line in text.split("\n")
    }
    labels_per_line = Counter(line for line, _ in line_label_pairs)
    return [
        "\n".join(line for line in text.split("\n") if labels_per_line[line] == 1)
        for text in texts
    ]


def _limit_per_label(
    candidates_df: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Take each label's candidates in ``draw`` order within both limits, and add ``weight``."""
    sample_pdf = candidates_df.toArrow().to_pandas().sort_values("draw")
    by_label = sample_pdf.groupby("label")
    sample_pdf = sample_pdf[
        (by_label.cumcount() < rows_per_label)
        & (by_label["bytes"].cumsum() <= bytes_per_label)
    ]
    sample_pdf = sample_pdf.assign(
        weight=sample_pdf["total"]
        / sample_pdf.groupby("label")["draw"].transform("size")
    )
    sample_table = pa.Table.from_pandas(sample_pdf, preserve_index=False)
    return candidates_df.sparkSession.createDataFrame(
        sample_table, record(candidates_df.schema, weight=DOUBLE)
    )
