"""Performance reports for studios and directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from martflow.functions.films import (
    director_ids,
    first_director,
    first_lead,
    positive_or_null,
    primary_studio,
    rating,
)
from martflow.model.awards import with_award_counts
from martflow.model.films import current_credits, get_current_films
from martflow.operators.joins import skew_join_materialized
from martflow.operators.median import exact_median
from martflow.sources.inputs import read_input
from martflow.sources.scratch import materialize


def studio_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compare primary studios by film count, total budget, total revenue and median return.

    Financial metrics cover only ``financed`` films, those with both a positive budget and revenue.
    """
    has_financials = (col("budget") > 0) & (col("revenue") > 0)
    financial_columns = (
        when(has_financials, col(name)).alias(name) for name in ("budget", "revenue")
    )
    details = read_input(spark, source, "film_details")
    films = materialize(
        get_current_films(
            details, primary_studio().alias("estudio"), *financial_columns
        )
    )
    totals = films.groupBy("estudio").agg(
        count("*").alias("films"),
        count("budget").alias("financed"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue") / F.sum("budget")).alias("overall_return"),
        min_by("id", when(has_financials, struct(-col("revenue"), "id"))).alias(
            "top_film_id"
        ),
    )
    return_ratios = films.selectExpr("estudio AS studio", "revenue / budget AS ratio")
    medians = exact_median(return_ratios, "studio", "ratio")
    return totals.join(medians, expr("estudio <=> studio"), "left").select(
        *totals.drop("top_film_id").columns,
        col("median").alias("median_return"),
        "top_film_id",
    )


def director_records(spark: SparkSession, source: str) -> DataFrame:
    """Compute each director's film count, vote-weighted rating, revenue and award-winning films.

    Co-directors each receive full credit for a film.
    """
    films = get_current_films(
        read_input(spark, source, "film_details"),
        "original_title",
        rating().alias("rating"),
        when(rating().isNotNull(), col("vote_count").cast("double")).alias("votes"),
        coalesce(positive_or_null("revenue"), lit(0)).alias("revenue"),
    )
    directors = current_credits(
        read_input(spark, source, "film_credits"), director_ids().alias("ids")
    )
    return (
        with_award_counts(
            films.join(directors, "id"), read_input(spark, source, "award_nominations")
        )
        .withColumn("person_id", explode("ids"))
        .groupBy("person_id")
        .agg(
            count("*").alias("films"),
            (F.sum(col("rating") * col("votes")) / F.sum("votes")).alias(
                "weighted_rating"
            ),
            F.sum("revenue").alias("total_revenue"),
            count("qtd_oscar").alias("winning_films"),
        )
    )


def director_lead_partnerships(spark: SparkSession, source: str) -> DataFrame:
    """Compare the mean rating of recurring director-lead pairs with the director's other films.

    Totals for the other films are the director's totals minus the pair's, which avoids a self-join.
    """
    films = get_current_films(
        read_input(spark, source, "film_details"), rating().alias("rating")
    )
    director_leads = current_credits(
        read_input(spark, source, "film_credits"),
        first_director("id").alias("director_id"),
        first_lead("id").alias("lead_id"),
    )
    pair_totals = materialize(
        films.join(director_leads.filter("director_id IS NOT NULL"), "id")
        .groupBy("director_id", "lead_id")
        .agg(
            count("*").alias("films"),
            count("rating").alias("rated"),
            coalesce(F.sum("rating"), lit(0)).alias("points"),
        )
    )
    director_totals = pair_totals.groupBy("director_id").agg(
        F.sum("rated").alias("all_rated"), F.sum("points").alias("all_points")
    )
    recurring_pairs = pair_totals.filter("lead_id IS NOT NULL AND films > 1")
    joined = skew_join_materialized(
        recurring_pairs,
        director_totals,
        ["director_id"],
        "inner",
        spread_by=["lead_id"],
    )
    return joined.selectExpr(
        "director_id",
        "lead_id",
        "films",
        "try_divide(points, rated) AS rating_together",
        "try_divide(all_points - points, all_rated - rated) AS rating_apart",
    )
