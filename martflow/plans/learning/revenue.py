"""Box-office revenue estimation from film metadata."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, log, sqrt

from martflow.functions.films import positive_or_null
from martflow.model.films import get_current_films, rename_to_model_columns
from martflow.plans.learning.features import (
    TEST,
    TRAIN,
    numeric_film_features,
    film_tags,
    in_split,
    alias_columns,
    split,
    compute_training_means,
    with_features,
)
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize

REPORT = "revenue_estimation"

RIDGE_PENALTY = 0.001


def revenue_estimation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate every film's log revenue by ridge regression, which trains in a single pass.

    Reports the RMSE on the test set alongside a baseline that predicts the training mean.
    """
    numeric_features = numeric_film_features()
    labelled_films = get_current_films(
        read_input(spark, source, "film_details"),
        split(col("revenue") > 0).alias("split"),
        log(positive_or_null("revenue")).alias("label"),
        film_tags().alias("tags"),
        *alias_columns(numeric_features),
    )
    dataset = materialize(labelled_films)
    means = compute_training_means(dataset, [*numeric_features, "label"])
    label_mean = means.pop("label")
    films = with_features(dataset, means)
    baseline = lit(label_mean).cast("double")
    if label_mean is None:
        predictions = films.withColumn("log_revenue", baseline)
    else:
        ridge = LinearRegression(predictionCol="log_revenue", regParam=RIDGE_PENALTY)
        predictions = ridge.fit(films.filter(in_split(TRAIN))).transform(films)
    metrics = predictions.filter(in_split(TEST)).agg(
        count("*").alias("test_films"),
        _rmse(col("log_revenue")).alias("rmse"),
        _rmse(baseline).alias("constant_rmse"),
    )
    open_lake(spark, target).report(REPORT, metrics.first().asDict())
    return rename_to_model_columns(predictions.select("id", "split", "log_revenue"))


def _rmse(prediction: Column) -> Column:
    return sqrt(avg((prediction - col("label")) ** 2))
