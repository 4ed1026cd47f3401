"""Train/test split and feature engineering shared by the models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    log,
    when,
)

from martflow.functions.films import genre_names, positive_or_null, rating, release_year

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SPLIT_MODULUS = 5
SEED = 7


def split(is_labelled: Column) -> Column:
    """Assign each film to a split. Every fifth id is held out, so splits are stable across runs."""
    is_held_out = col("id") % TEST_SPLIT_MODULUS == 0
    return (
        when(is_labelled & is_held_out, TEST)
        .when(is_labelled, TRAIN)
        .otherwise(UNLABELLED)
    )


def in_split(name: str) -> Column:
    """Return whether a film is in the named split."""
    return col("split") == name


def numeric_film_features() -> dict[str, Column]:
    """Return numeric features scaled for linear models. Missing or invalid values are null."""
    year = release_year()
    return {
        "log_budget": log(positive_or_null("budget")),
        "log_popularity": log(positive_or_null("popularity")),
        "log_votes": log(positive_or_null("vote_count")),
        "log_runtime": log(positive_or_null("runtime")),
        "rating": when(rating().between(0, 10), rating()),
        "decades_since_2000": when(year.between(1800, 2200), (year - 2000) / 10),
    }


def film_tags() -> Column:
    """Return a film's genres and original language as one array."""
    language = concat(lit("language:"), "original_language")
    return array_compact(array_append(genre_names(), language))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def compute_training_means(
    films: DataFrame, columns: Iterable[str]
) -> dict[str, float | None]:
    """Return each column's mean over the training split, or None if it has no non-null values."""
    training = films.filter(in_split(TRAIN))
    return training.agg(*(avg(name).alias(name) for name in columns)).first().asDict()


def with_features(
    films: DataFrame, feature_means: Mapping[str, float | None]
) -> DataFrame:
    """Replace the numeric feature columns and ``tags`` array with an assembled ``features`` vector.

    Missing values are mean-imputed and flagged with a missing indicator. A fill value far from the
    observed values, such as 0, would act as an outlier and distort regularization.
    """
    numeric_features = {}
    for name, mean in feature_means.items():
        numeric_features[name] = coalesce(name, lit(mean or 0.0))
        numeric_features[f"{name}_missing"] = isnull(name)
    # Multi-hot encode the tags. The empty-string tag guarantees a non-empty vocabulary.
    imputed = films.withColumns(
        {**numeric_features, "tags": array_union("tags", lit([""]))}
    )
    vectorizer = CountVectorizer(inputCol="tags", outputCol="tag_flags").fit(imputed)
    input_cols = [*numeric_features, "tag_flags"]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(vectorizer.transform(imputed)).drop("tags", *input_cols)
