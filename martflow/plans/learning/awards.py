"""Predict each film's probability of winning an award."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, log

from martflow.functions.films import genre_names, positive_or_null, release_year_text
from martflow.model.awards import get_wins
from martflow.model.films import get_current_films, rename_to_model_columns
from martflow.operators.joins import skew_join
from martflow.plans.learning.features import (
    TEST,
    TRAIN,
    numeric_film_features,
    in_split,
    alias_columns,
    split,
    compute_training_means,
    with_features,
)
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize

REPORT = "award_win_prediction"

RIDGE_PENALTY = 0.02
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-4


def with_win_label(films: DataFrame, nominations: DataFrame) -> DataFrame:
    """Add ``won`` by joining to wins on ``award_title`` and ``award_year``, then drop both keys."""
    join_keys = ["award_title", "award_year"]
    winners = get_wins(nominations).distinct().withColumn("won", lit(True))
    return (
        skew_join(films, winners, join_keys, "left", spread_by=["id"])
        .drop(*join_keys)
        .fillna(False, "won")
    )


def award_win_prediction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each film's win probability by logistic regression on numeric features and genres.

    Reports the area under the ROC curve on the test split.
    """
    numeric_features = numeric_film_features() | {
        "log_revenue": log(positive_or_null("revenue"))
    }
    films = get_current_films(
        read_input(spark, source, "film_details"),
        split(lit(True)).alias("split"),
        col("original_title").alias("award_title"),
        release_year_text().alias("award_year"),
        genre_names().alias("tags"),
        *alias_columns(numeric_features),
    )
    labelled = materialize(
        with_win_label(films, read_input(spark, source, "award_nominations"))
    )
    scored = _with_win_probability(
        labelled.withColumn("label", expr("double(won)")), list(numeric_features)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance")
    auc = evaluator.evaluate(scored.filter(in_split(TEST)))
    open_lake(spark, target).report(REPORT, {"area_under_roc": auc})
    return rename_to_model_columns(scored.select("id", "split", "won", "chance"))


def _with_win_probability(labelled: DataFrame, feature_cols: list[str]) -> DataFrame:
    means = compute_training_means(labelled, [*feature_cols, "label"])
    positive_rate = means.pop("label") or 0.0
    if positive_rate in (0.0, 1.0):
        return labelled.withColumn("chance", lit(positive_rate))
    films = with_features(labelled, means)
    regression = LogisticRegression(
        regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = regression.fit(films.filter(in_split(TRAIN)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The regression hasn't converged after {MAX_ITERATIONS} iterations"
        )
    return model.transform(films).withColumn(
        "chance", vector_to_array("probability")[1]
    )
