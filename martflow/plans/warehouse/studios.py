"""Film-to-studio SQL view and studio dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, posexplode

from martflow.functions.films import release_year
from martflow.model.films import get_current_films
from martflow.operators.ranking import mode_per_key
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize

STUDIO_VIEW = "film_studios"
STUDIO_TABLE = "d_estudio"

_PRINCIPAL_STUDIOS_SQL = f"""
    SELECT id_filme, min_by(estudio, position) AS estudio, count(*) AS n_studios
    FROM {STUDIO_VIEW}
    GROUP BY id_filme
"""


def extract_film_studios(details: DataFrame) -> DataFrame:
    """Return one row per film and production company, with its 1-based array ``position``."""
    films = get_current_films(details, col("production_companies.name").alias("names"))
    film_studios = films.select("id", posexplode("names").alias("index", "estudio"))
    return film_studios.selectExpr("id AS id_filme", "index + 1 AS position", "estudio")


def principal_studio_view(spark: SparkSession, source: str) -> DataFrame:
    """Register the ``film_studios`` temp view and query it for each film's first-listed studio."""
    extract_film_studios(
        read_input(spark, source, "film_details")
    ).createOrReplaceTempView(STUDIO_VIEW)
    return spark.sql(_PRINCIPAL_STUDIOS_SQL)


def build_studios(details: DataFrame) -> DataFrame:
    """Return one row per company id with its most frequent name and country, and film totals."""
    film_studios = materialize(
        get_current_films(details, "production_companies", release_year().alias("year"))
        .select(
            "id", "year", posexplode("production_companies").alias("index", "company")
        )
        .filter("company.id IS NOT NULL")
        .selectExpr(
            "company.id AS studio_id",
            "company.name AS estudio",
            "company.origin_country",
            "index = 0 AS principal",
            "id",
            "year",
        )
    )
    totals = film_studios.groupBy("studio_id").agg(
        count_distinct("id").alias("films"),
        count_if("principal").alias("principal_films"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return (
        totals.join(
            mode_per_key(film_studios, "studio_id", "estudio"), "studio_id", "left"
        )
        .join(
            mode_per_key(film_studios, "studio_id", "origin_country"),
            "studio_id",
            "left",
        )
        .select("studio_id", "estudio", "origin_country", *totals.columns[1:])
    )


def studio_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``d_estudio`` with each studio's canonical name, film counts and active years."""
    studios = build_studios(read_input(spark, source, "film_details"))
    return open_lake(spark, target).publish(STUDIO_TABLE, studios)
