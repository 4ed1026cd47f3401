"""Award reports: ambiguous titles, year-based and fuzzy film matching, and nominee totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lower,
    min_by,
    sequence,
    struct,
)

from martflow.functions.films import release_year, release_year_text
from martflow.functions.lists import null_safe_concat, null_safe_zip
from martflow.functions.text import four_digit_year, normalised_title
from martflow.model.awards import (
    MISSING_TITLE,
    is_win,
    get_wins,
    count_wins_per_title,
    drop_header_rows,
)
from martflow.model.films import (
    current_credits,
    get_current_films,
    identified,
    rename_to_model_columns,
)
from martflow.operators.fuzzy import find_closest_matches
from martflow.sources.inputs import read_input
from martflow.sources.scratch import materialize

YEAR_TOLERANCE = 1


def ambiguous_award_titles(spark: SparkSession, source: str) -> DataFrame:
    """Report winning titles shared by multiple films and how many awards the mart overcounts."""
    duplicate_titles = (
        identified(read_input(spark, source, "film_details"))
        .select("original_title", "id")
        .dropna()
        .distinct()
        .groupBy("original_title")
        .agg(
            count("*").alias("films"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("films > 1")
    )
    wins = count_wins_per_title(read_input(spark, source, "award_nominations"))
    ambiguous = wins.withColumnRenamed("qtd_oscar", "wins").join(
        duplicate_titles, "original_title"
    )
    return rename_to_model_columns(
        ambiguous.withColumn("excess_awards", expr("wins * (films - 1)"))
    )


def award_match_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Match each win to at most one film by normalised title, then nearest year, then lowest id.

    Both sides are pre-aggregated to one row per title and year, so films sharing the placeholder
    title collapse to a few rows and the join fan-out is at most three.
    """
    films = get_current_films(
        read_input(spark, source, "film_details"),
        "original_title",
        release_year().alias("year"),
    )
    candidates = films.groupBy(
        normalised_title(col("original_title")).alias("title"), "year"
    ).agg(F.min(struct("id", "original_title")).alias("film"))
    grouped_wins = get_wins(read_input(spark, source, "award_nominations")).groupBy(
        normalised_title(col("award_title")).alias("title"),
        four_digit_year(col("award_year")).alias("award_year"),
    )
    award_year = col("award_year")
    closest_film = min_by("film", struct(F.abs(col("year") - award_year), "film.id"))
    wins_per_film = (
        grouped_wins.count()
        .withColumn(
            "year",
            explode(sequence(award_year - YEAR_TOLERANCE, award_year + YEAR_TOLERANCE)),
        )
        .join(candidates, ["title", "year"])
        .groupBy("title", "award_year", "count")
        .agg(closest_film.alias("film"))
        .groupBy("film.id", "film.original_title")
        .agg(F.sum("count").alias("qtd_oscar"))
    )
    return rename_to_model_columns(wins_per_film)


def award_title_near_match(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match unmatched winning titles to the closest same-year film within edit distance 2."""
    details = read_input(spark, source, "film_details")
    films = materialize(
        get_current_films(details, "original_title", release_year_text().alias("block"))
        .filter("original_title IS NOT NULL")
        .groupBy("original_title", "block")
        .agg(F.min("id").alias("id"))
    )
    unmatched = materialize(
        get_wins(read_input(spark, source, "award_nominations"))
        .groupBy("award_title", "award_year")
        .agg(count("*").alias("wins"))
        .join(
            films.selectExpr("original_title AS award_title"),
            "award_title",
            "left_anti",
        )
    )
    probes = unmatched.withColumns(
        {"block": col("award_year"), "probe": lower("award_title")}
    )
    candidates = films.selectExpr(
        "block", "lower(original_title) AS text", "struct(id, original_title) AS match"
    )
    closest_matches = find_closest_matches(probes.select("block", "probe"), candidates)
    suggestions = probes.join(closest_matches, ["block", "probe"], "left")
    return rename_to_model_columns(
        suggestions.select(*unmatched.columns, "match.*", "distance")
    )


def person_awards(spark: SparkSession, source: str) -> DataFrame:
    """Match nominees to the nominated film's credits and count nominations and wins per person.

    A nomination is matched only if the name identifies exactly one person across the cast and crew
    of all films with that title. Both sides are pre-aggregated to one row per title and name.
    """
    join_keys = ["original_title", "name"]
    people = null_safe_zip(
        person_id=null_safe_concat("cast.id", "crew.id"),
        name=null_safe_concat("cast.name", "crew.name"),
    )
    credits = current_credits(
        read_input(spark, source, "film_credits"), people.alias("people")
    )
    unambiguous_people = (
        get_current_films(read_input(spark, source, "film_details"), "original_title")
        .join(credits, "id")
        .select("original_title", inline("people"))
        .groupBy(join_keys)
        .agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("last_id"))
        .filter("person_id = last_id")
    )
    nomination_counts = (
        drop_header_rows(read_input(spark, source, "award_nominations"))
        .filter(col("_c5") != MISSING_TITLE)
        .groupBy(col("_c5").alias("original_title"), col("_c4").alias("name"))
        .agg(count("*").alias("nominations"), count_if(is_win()).alias("wins"))
    )
    totals = (F.sum(name).alias(name) for name in ("nominations", "wins"))
    by_person = nomination_counts.join(unambiguous_people, join_keys).groupBy(
        "person_id"
    )
    return by_person.agg(F.min("name").alias("person_name"), *totals)
