"""Data quality checks on the stored detail documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, least, lit, when, year

from martflow.functions.films import positive_or_null
from martflow.functions.text import empty_as_null, iso_date
from martflow.operators.joins import skew_join_materialized
from martflow.session import run_concurrently
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake

VALID_DETAILS = "valid_details"
DETAILS_QUARANTINE = "details_quarantine"

MIN_RELEASE_YEAR = 1800
MAX_RATING = 10

PROFILED_FIELDS = (
    "id",
    "imdb_id",
    "genres",
    "original_title",
    "budget",
    "release_date",
)
COMPARED_FIELDS = (
    "imdb_id",
    "original_title",
    "release_date",
    "runtime",
    "budget",
    "revenue",
    "vote_average",
)

_NUMERIC_FIELDS = ("budget", "revenue", "runtime")


def profile_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the total ``n_rows`` and each column's non-null count, ``n_<column>``."""
    non_null_counts = (count(name).alias(f"n_{name}") for name in columns)
    return df.agg(count("*").alias("n_rows"), *non_null_counts)


def detail_completeness_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count non-null values in the stored details for each field that the mart depends on."""
    return profile_completeness(
        read_input(spark, source, "film_details"), PROFILED_FIELDS
    )


def normalise_details(details: DataFrame) -> DataFrame:
    """Add a parsed ``release_day``; null out empty IMDb ids and non-positive numeric fields."""
    parsed = {
        "imdb_id": empty_as_null(col("imdb_id")),
        "release_day": _parse_release_date(),
    }
    return details.withColumns(
        parsed | {name: positive_or_null(name) for name in _NUMERIC_FIELDS}
    )


def with_validation_errors(details: DataFrame) -> DataFrame:
    """Add ``problems``, the comma-separated names of failed rules (empty for a valid row)."""
    rules = {
        "no_id": col("id").isNull(),
        "no_title": empty_as_null(col("original_title")).isNull(),
        "bad_date": (col("release_date") != "") & _parse_release_date().isNull(),
        "negative_figure": least(*_NUMERIC_FIELDS) < 0,
        "bad_rating": ~col("vote_average").between(0, MAX_RATING),
    }
    violations = (when(condition, name) for name, condition in rules.items())
    return details.withColumn("problems", concat_ws(",", *violations))


def film_details_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the detail documents and return each row with its validation errors.

    Valid documents are normalised and stored. Invalid ones are quarantined with their raw values.
    """
    lake = open_lake(spark, target)
    validated = with_validation_errors(read_input(spark, source, "film_details"))
    valid = normalise_details(validated.filter("problems = ''")).drop(
        "problems", "release_date"
    )
    stored, quarantined = run_concurrently(
        spark,
        lambda: lake.table(VALID_DETAILS).overwrite(valid),
        lambda: lake.table(DETAILS_QUARANTINE).overwrite(
            validated.filter("problems != ''")
        ),
    )
    columns = [
        "landing_id",
        "id",
        "imdb_id",
        "release_day",
        *_NUMERIC_FIELDS,
        "problems",
    ]
    passed = stored.withColumn("problems", lit("")).select(columns)
    return passed.unionByName(normalise_details(quarantined).select(columns))


def detail_copy_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find fields that conflict across a film's records, where deduplication affects the value."""
    details = read_input(spark, source, "film_details").filter("id IS NOT NULL")
    # Most films have no conflicts, so filter them out before unpivoting to one row per field.
    variants = details.select("id", *COMPARED_FIELDS).distinct()
    conflicting_ids = variants.groupBy("id").count().filter("count > 1")
    conflicts = skew_join_materialized(
        details, conflicting_ids, ["id"], "left_semi", spread_by=["landing_id"]
    )
    string_columns = (col(name).cast("string") for name in COMPARED_FIELDS)
    return (
        # Adding 0 normalises -0.0 to 0.0; otherwise they would differ when cast to string.
        conflicts.withColumn("vote_average", col("vote_average") + 0)
        .select("id", *string_columns)
        .unpivot("id", list(COMPARED_FIELDS), "field", "value")
        .groupBy("id", "field", "value")
        .count()
        .groupBy("id", "field")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            F.sum(expr("if(value IS NULL, count, 0)")).alias("null_copies"),
        )
        .filter("variants > 1")
    )


def _parse_release_date() -> Column:
    release_date = iso_date(col("release_date"))
    return when(year(release_date) >= MIN_RELEASE_YEAR, release_date)
