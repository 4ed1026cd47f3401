"""Genre classification from film synopses."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    avg,
    col,
    desc,
    explode,
    lit,
    size,
)

from martflow.functions.films import genre_names
from martflow.functions.text import words
from martflow.model.films import get_current_films, rename_to_model_columns
from martflow.plans.learning.features import TEST, TRAIN, in_split, split
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize

REPORT = "genre_prediction"

NUM_HASH_FEATURES = 1 << 18
SMOOTHING = 20.0


def fit_genre_model(train_df: DataFrame) -> PipelineModel:
    """Fit a Naive Bayes classifier that predicts ``genre`` from ``words``.

    Feature hashing avoids a vocabulary limit. A film's sample weight is split equally among its
    genres. Classes are reweighted to equal word counts, because smoothing over the empty hash
    buckets would otherwise dominate the small classes. The thresholds cancel the effect of this
    reweighting on the class priors.
    """
    examples = train_df.select(
        "words", explode("genres").alias("example"), (1 / size("genres")).alias("share")
    )
    genre_word_counts = examples.groupBy("example").agg(
        F.sum(col("share") * (size("words") + 1))
    )
    labels, word_counts = map(list, zip(*sorted(genre_word_counts.collect())))
    class_weights = [sum(word_counts) / count for count in word_counts]
    label = (array_position(lit(labels), col("example")) - 1).cast("int")
    weighted = examples.withColumns(
        {"label": label, "share": col("share") * lit(class_weights)[label]}
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    classifier = NaiveBayes(
        weightCol="share", smoothing=SMOOTHING, thresholds=class_weights
    )
    decoder = IndexToString(inputCol="prediction", outputCol="genre", labels=labels)
    return PipelineModel(
        [hashing_tf, classifier.fit(hashing_tf.transform(weighted)), decoder]
    )


def genre_prediction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict a genre for every film with a synopsis, primarily to fill in missing genres.

    Reports the hit rate on the test set alongside a most-common-genre baseline.
    """
    details = read_input(spark, source, "film_details")
    films = materialize(
        get_current_films(details, "overview", genre_names().alias("genres"))
        .filter("overview != ''")
        .select(
            "id",
            split(size("genres") > 0).alias("split"),
            "genres",
            array_distinct(words(col("overview"))).alias("words"),
        )
    )
    train_df = films.filter(in_split(TRAIN))
    most_common_genre = _get_most_common_genre(train_df)
    baseline = lit(most_common_genre).cast("string")
    model = None if most_common_genre is None else fit_genre_model(train_df)
    predictions = (
        model.transform(films) if model else films.withColumn("genre", baseline)
    )
    results = materialize(predictions.select("id", "split", "genre", "genres"))
    metrics = results.filter(in_split(TEST)).agg(
        F.count("*").alias("test_films"),
        _hit_rate(col("genre")).alias("hit_rate"),
        _hit_rate(baseline).alias("commonest_genre_hit_rate"),
    )
    open_lake(spark, target).report(REPORT, metrics.first().asDict())
    return rename_to_model_columns(results.drop("genres"))


def _get_most_common_genre(train_df: DataFrame) -> str | None:
    counts = train_df.select(explode("genres").alias("genre")).groupBy("genre").count()
    top_row = counts.orderBy(desc("count"), "genre").first()
    return top_row.genre if top_row else None


def _hit_rate(prediction: Column) -> Column:
    return avg(array_contains("genres", prediction).cast("double"))
