"""Topic modelling of synopses, for browsing films by theme as well as genre."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from martflow.functions.text import words
from martflow.model.films import get_current_films
from martflow.operators.ranking import top_per_group
from martflow.operators.topics import fit_topics, infer_topic_distribution
from martflow.plans.learning.features import SEED
from martflow.sources.inputs import read_input
from martflow.sources.scratch import materialize
from martflow.sources.sizes import repartition_if_needed

NUM_THEMES = 16
THEMES_PER_FILM = 3
MIN_WEIGHT = 0.15
WORDS_PER_THEME = 6

NUM_HASH_FEATURES = 1 << 15
LEAST_WORD_WEIGHT = 0.001
RARE_WORD_DOC_FREQ = 3
WORDS_PER_FILM = 200
NUM_PASSES = 10


def synopsis_themes(
    spark: SparkSession, source: str, themes: int = NUM_THEMES
) -> DataFrame:
    """Discover themes with an LDA topic model and tag each film with up to three.

    Returns each film's themes ranked by ``place``, with their ``weight`` in the synopsis and their
    most distinctive words. The top theme is always included; others need a weight of at least
    0.15. All words of all synopses are used. A synopsis with no words yields one row with a null
    theme.
    """
    films = get_current_films(read_input(spark, source, "film_details"), "overview")
    synopses = films.filter("overview != ''").select(
        "id", words(col("overview")).alias("words")
    )
    synopses = materialize(synopses)
    non_empty = repartition_if_needed(synopses, from_bytes=0).filter("size(words) > 0")
    untagged = synopses.filter("size(words) = 0").selectExpr(
        "id AS id_filme",
        "1 AS place",
        "int(NULL) AS theme",
        "string(NULL) AS theme_words",
        "double(NULL) AS weight",
    )
    if non_empty.isEmpty():
        return untagged
    tags = materialize(_select_top_themes(_fit_topic_distributions(non_empty, themes)))
    label = get(lit(_build_theme_labels(tags, themes)), col("theme"))
    return untagged.union(tags.select("id", "place", "theme", label, "weight"))


def _fit_topic_distributions(synopses: DataFrame, themes: int) -> DataFrame:
    """Fit LDA on hashed word counts and add a ``topicDistribution`` to each synopsis.

    Words whose document frequency exceeds the average number of films per theme are progressively
    downweighted, so no language-specific stop word list is needed. Very rare words carry little
    signal about shared topics and are also downweighted. Each document is then normalised to the
    same length, so that a very long synopsis can't dominate a topic.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    term_counts = hashing_tf.transform(synopses)
    idf_model = IDF(inputCol="counts", outputCol="features").fit(term_counts)
    idf = idf_model.idf.toArray()
    doc_freq = (idf_model.numDocs + 1) / np.exp(idf) - 1
    relevance = (
        np.clip(idf / np.log(themes), 0, 1) * doc_freq / (doc_freq + RARE_WORD_DOC_FREQ)
    )
    term_weights = Vectors.dense(relevance**2 + LEAST_WORD_WEIGHT)
    target_length = Vectors.dense(np.full(NUM_HASH_FEATURES, WORDS_PER_FILM))
    stages = [
        ElementwiseProduct(
            scalingVec=term_weights, inputCol="counts", outputCol="weights"
        ),
        Normalizer(p=1.0, inputCol="weights", outputCol="shares"),
        ElementwiseProduct(
            scalingVec=target_length, inputCol="shares", outputCol="features"
        ),
    ]
    weighted = PipelineModel(stages).transform(term_counts)
    topics = fit_topics(
        weighted, LDA(k=themes, seed=SEED, maxIter=NUM_PASSES, learningOffset=1.0)
    )
    return weighted.withColumn(
        "topicDistribution", infer_topic_distribution(topics, "features")
    )


def _select_top_themes(distributions: DataFrame) -> DataFrame:
    theme_weights = transform(
        "topicDistribution",
        lambda weight, theme: struct(weight.alias("weight"), theme.alias("theme")),
    )
    top_themes = F.slice(sort_array(theme_weights, asc=False), 1, THEMES_PER_FILM)
    return (
        distributions.select(
            "id", "words", posexplode(top_themes).alias("index", "tag")
        )
        .filter((col("index") == 0) | (col("tag.weight") >= MIN_WEIGHT))
        .selectExpr("id", "words", "index + 1 AS place", "tag.*")
    )


def _build_theme_labels(tags: DataFrame, themes: int) -> list[str]:
    """Label each theme with words that are frequent in its films and rare in other themes."""
    occurrences = tags.select(
        "theme", "weight", explode(array_distinct("words")).alias("word")
    )
    weighted_counts = occurrences.groupBy("theme", "word").agg(
        F.sum("weight").alias("uses")
    )
    exclusivity = col("uses") / F.sum("uses").over(Window.partitionBy("word"))
    scored = weighted_counts.withColumn("telling", col("uses") * exclusivity**2)
    top_words = top_per_group(
        scored, ["theme"], [desc("telling"), asc("word")], WORDS_PER_THEME
    )
    rows = sorted(top_words.select("place", "theme", "word").collect())
    return [
        ", ".join(row.word for row in rows if row.theme == theme)
        for theme in range(themes)
    ]
