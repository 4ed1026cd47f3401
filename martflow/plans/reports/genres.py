"""Genre reports: co-occurrence, yearly trends, and budget, revenue and runtime quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    try_divide,
)

from martflow.functions.films import genre_names, rating, release_year
from martflow.model.films import get_current_films
from martflow.operators.labels import count_label_pairs
from martflow.sources.inputs import read_input

MOVING_WINDOW_YEARS = 5
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of an estimate is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000

_MEASURES = ["budget", "revenue", "runtime"]


def genre_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Measure genre co-occurrence. A ``lift`` above 1 means more often than expected by chance."""
    combinations = (
        _read_films_with_genres(spark, source)
        .filter("size(genres) > 0")
        .groupBy("genres")
        .count()
    )
    total_films = combinations.select(F.sum("count")).scalar()
    confidence = col("together") / col("with_a")
    return count_label_pairs(combinations, "genres").select(
        col("a").alias("genre_a"),
        col("b").alias("genre_b"),
        "together",
        confidence.alias("confidence"),
        (confidence / (col("with_b") / total_films)).alias("lift"),
    )


def genre_year_trends(spark: SparkSession, source: str) -> DataFrame:
    """Compute film count, share and five-year moving average rating per genre and release year."""
    films = _read_films_with_genres(
        spark, source, release_year().alias("release_year"), rating().alias("rating")
    )
    # Append a null genre to every film so the same aggregation also yields the yearly total.
    yearly_stats = (
        films.filter("release_year IS NOT NULL")
        .withColumn("genre", explode(array_append("genres", lit(None))))
        .groupBy("genre", "release_year")
        .agg(
            count("*").alias("films"),
            count("rating").alias("rated"),
            F.sum("rating").alias("points"),
        )
    )
    moving_window = (
        Window.partitionBy("genre")
        .orderBy("release_year")
        .rangeBetween(1 - MOVING_WINDOW_YEARS, 0)
    )
    moving_rating = try_divide(
        F.sum("points").over(moving_window), F.sum("rated").over(moving_window)
    )
    return yearly_stats.select(
        "genre",
        "release_year",
        "films",
        (col("films") / F.max("films").over(Window.partitionBy("release_year"))).alias(
            "share"
        ),
        try_divide("points", "rated").alias("mean_rating"),
        moving_rating.alias("moving_rating"),
    ).filter("genre IS NOT NULL")


def approx_genre_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p10, p50 and p90 of the positive budget, revenue and runtime values per genre."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = (
        get("estimates", i).alias(name) for i, name in enumerate(QUANTILES)
    )
    return (
        _read_films_with_genres(spark, source, *_MEASURES)
        .unpivot("genres", _MEASURES, "measure", "value")
        .filter("value > 0")
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "measure")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select("genre", "measure", "n", *quantile_columns)
    )


def _read_films_with_genres(
    spark: SparkSession, source: str, *columns: Column | str
) -> DataFrame:
    details = read_input(spark, source, "film_details")
    return get_current_films(details, genre_names().alias("genres"), *columns)
