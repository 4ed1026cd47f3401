"""Queries that run the corpus operators on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). Classifiers hold out a fixed subset of the labels for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from martflow.llm import mixing
from martflow.llm.decontamination import find_contamination
from martflow.llm.embedding_dedup import find_near_duplicate_vectors
from martflow.llm.html_text import extract_page_text
from martflow.llm.language import LanguageModel, fit_language_model, detect_language
from martflow.llm.minhash import find_near_duplicate_texts
from martflow.llm.quality import QualityModel, fit_quality, quality_of
from martflow.llm.token_counts import count_tokens, load_tokenizer
from martflow.llm.toxicity import fit_toxicity, toxicity_of
from martflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from martflow.sources.sizes import repartition_if_needed

__all__ = [
    "benchmark_contamination",
    "document_languages",
    "document_quality",
    "document_tokens",
    "document_toxicity",
    "embedding_duplicates",
    "page_texts",
    "source_mix",
    "text_duplicates",
    "url_verdicts",
]

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.98 within each label."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), 0.98, within="label"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and any spans written in other languages."""
    documents = read_table(spark, source, "documents")
    prediction = detect_language(train_language_model(documents), "text")
    return _with_result(documents, _is_language_holdout(), prediction).selectExpr(
        "doc_id", "held_out", "language AS lang_pred", "score", "n_words", "spans"
    )


def text_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose two-word shingle sets have a Jaccard similarity of at least 0.8."""
    documents = repartition_if_needed(read_table(spark, source, "documents"))
    return find_near_duplicate_texts(documents, shingle_words=2, threshold=0.8)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    pages = repartition_if_needed(read_table(spark, source, "pages"))
    extracted = pages.select("page_id", extract_page_text("html").alias("page")).select(
        "page_id", "page.*"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def document_tokens(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length ``limit``."""
    documents = repartition_if_needed(read_table(spark, source, "documents"))
    counts = count_tokens(documents, load_tokenizer(tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, with the terms and labelled examples behind the score."""
    documents = read_table(spark, source, "documents")
    model = fit_toxicity(documents, _read_training_labels(spark, source, "toxic"))
    scored = _with_result(documents, _is_label_holdout(), toxicity_of(model, "text"))
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "terms", "neighbours"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule matches."""
    pages = read_table(spark, source, "pages")
    return filter_urls(pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, with a digest of the matched ids."""
    documents = repartition_if_needed(read_table(spark, source, "documents"))
    contamination = find_contamination(
        documents, read_table(spark, source, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = {
        "n_items": size("item_ids").cast("long"),
        "items_sha256": sha2(item_ids_csv, 256),
    }
    return contamination.withColumns(item_cols).select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources to their target weights and count the words sampled from each document."""
    sizes = mixing.compute_document_sizes(
        repartition_if_needed(read_table(spark, source, "documents"))
    )
    targets = compute_mix_targets(sizes)
    return mixing.count_sampled_words(
        sizes, targets, mixing.schedule_mix(sizes, targets)
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality."""
    prediction = quality_of(train_quality_model(spark, source), "text")
    scored = _with_result(
        read_table(spark, source, "documents"), _is_label_holdout(), prediction
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD), "saving")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from ``source``, stored as a Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language classifier on the ``lang`` labels of two thirds of the documents."""
    labels = documents.filter(~_is_language_holdout()).selectExpr(
        "doc_id", "lang AS label"
    )
    return fit_language_model(documents, labels)


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on 80% of the labelled documents in ``source``."""
    labels = _read_training_labels(spark, source, "quality")
    return fit_quality(read_table(spark, source, "documents"), labels)


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute targets for 150% of the corpus, with cyclic weights 5, 2, 1 and a two-epoch cap."""
    weight = mixing.cyclic_weights((5, 2, 1))
    return mixing.compute_source_targets(sizes, weight, share=1.5, max_epochs=2)


def _is_language_holdout() -> Column:
    return _id_checksum() % 3 == 1


def _is_label_holdout() -> Column:
    return _id_checksum() % 5 == 0


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _read_training_labels(spark: SparkSession, source: str, name: str) -> DataFrame:
    labels = read_table(spark, source, "labels").filter(~_is_label_holdout())
    return labels.select("doc_id", col(name).alias("label"))


def _with_result(documents: DataFrame, is_holdout: Column, result: Column) -> DataFrame:
    columns = "doc_id", is_holdout.alias("held_out"), result.alias("result")
    return (
        repartition_if_needed(documents)
        .select(*columns)
        .select("doc_id", "held_out", "result.*")
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", "held_out", "score", predicted]
