"""Film-to-genre bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode

from martflow.model.films import get_latest_by_id_and_title
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake

GENRE_TABLE = "d_genero"


def build_genre_bridge(films: DataFrame, names: str = "genres.name") -> DataFrame:
    """Explode the ``names`` array into one row per film and genre, keeping nulls and duplicates."""
    return films.select(
        col("id").alias("id_filme"), explode(names).alias("nome_do_genero")
    )


def genre_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``d_genero`` with one row per genre entry for each film in the mart."""
    details = read_input(spark, source, "film_details")
    films = get_latest_by_id_and_title(details, col("genres.name").alias("names"))
    return open_lake(spark, target).publish(
        GENRE_TABLE, build_genre_bridge(films, "names")
    )


def genres_per_film(spark: SparkSession, source: str) -> DataFrame:
    """Count genre bridge rows per film id from array sizes, without building the bridge."""
    details = read_input(spark, source, "film_details")
    films = get_latest_by_id_and_title(details, array_size("genres").alias("entries"))
    return (
        films.filter("entries > 0").groupBy("id").agg(F.sum("entries").alias("count"))
    )
