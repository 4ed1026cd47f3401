"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes a Spark session, the previous stage's output and the corpus table directory. All
stages but the last only filter rows, preserving every input column regardless of its name. Texts
are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import mixing, queries
from martflow.llm.decontamination import drop_contaminated
from martflow.llm.language import detect_language
from martflow.llm.minhash import drop_near_duplicates
from martflow.llm.quality import quality_of
from martflow.sources.scratch import materialize
from martflow.sources.sizes import repartition_if_needed

MIN_MAIN_LANGUAGE_SHARE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least 40% of their words in one language, so bilingual ones pass.

    Null texts and texts with no letters are dropped. The model is trained on the input's ``lang``
    column; if no row is labelled, every text containing a letter is kept. Duplicate rows are all
    kept or all dropped.
    """
    prediction = detect_language(queries.train_language_model(docs), "text")
    return docs.filter(prediction["score"] >= MIN_MAIN_LANGUAGE_SHARE)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.3 on a quality model trained on the labels in ``sf_dir``.

    Null texts are scored as empty strings. If there are no labels, every document is kept.
    Duplicate rows are all kept or all dropped.
    """
    prediction = quality_of(queries.train_quality_model(spark, sf_dir), "text")
    return docs.filter(prediction["score"] >= queries.QUALITY_THRESHOLD)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with a null text, no words or a null id are kept. Only one row is kept per non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from benchmark items.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or
    duplicated.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its position in the schedule.

    A null source is treated as a source of its own. Documents with no words or a null id are never
    sampled, and rows are deduplicated by id.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.build_mixed_documents(
        docs, mixing.schedule_mix(sizes, queries.compute_mix_targets(sizes))
    )


STAGES = [
    ("language_id", keep_identified),
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_originals),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_needed(docs), sf_dir))
    return docs
