"""K-means clustering of films into audience segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, log, sqrt, stddev_pop

from martflow.functions.films import positive_or_null
from martflow.model.films import get_current_films
from martflow.plans.learning.features import SEED, alias_columns
from martflow.sources.inputs import read_input
from martflow.sources.scratch import materialize

NUM_SEGMENTS = 8


def film_segments(
    spark: SparkSession, source: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster films with k-means on standardised runtime, rating, popularity and vote count.

    ``distance`` is the Euclidean distance to the segment's centroid; lower means more typical.
    Films missing any of the four features are excluded.
    """
    features = {
        "length": positive_or_null("runtime"),
        "rating": positive_or_null("vote_average"),
        "fame": log(positive_or_null("popularity")),
        "votes": log(positive_or_null("vote_count")),
    }
    details = read_input(spark, source, "film_details")
    films = materialize(get_current_films(details, *alias_columns(features)).dropna())
    scaled_features = _standardise_features(films, list(features))
    if not scaled_features:
        return films.selectExpr("id AS id_filme", "0 AS segment", "0D AS distance")
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    points = assembler.transform(films.withColumns(scaled_features))
    clustered = (
        KMeans(k=num_segments, seed=SEED, predictionCol="segment")
        .fit(points)
        .transform(points)
    )
    return _with_centroid_distance(clustered, list(scaled_features))


def _standardise_features(films: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Return z-score expressions for non-constant columns, using population standard deviation."""
    stats = films.agg(*(array(avg(name), stddev_pop(name)) for name in columns)).first()
    return {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(columns, stats)
        if stddev
    }


def _with_centroid_distance(clustered: DataFrame, columns: list[str]) -> DataFrame:
    # Recompute the centroids, as the model's are one iteration behind its final assignments.
    centroids = clustered.groupBy("segment").agg(
        *(avg(name).alias(f"mid_{name}") for name in columns)
    )
    squared_distance = sum((col(name) - col(f"mid_{name}")) ** 2 for name in columns)
    # Safe to broadcast: there is one centroid per segment, regardless of the number of films.
    return clustered.join(broadcast(centroids), "segment").select(
        col("id").alias("id_filme"), "segment", sqrt(squared_distance).alias("distance")
    )
