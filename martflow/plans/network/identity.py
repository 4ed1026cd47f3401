"""Entity resolution for films registered under more than one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, when

from martflow.operators.components import connected_components
from martflow.operators.joins import skew_join_materialized
from martflow.sources.inputs import read_input


def build_identity_links(details: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same ``imdb_id``, or title, date and runtime.

    Linking only to the smallest id avoids a quadratic number of edges for a frequent match key.
    """
    has_composite_key = expr(
        "original_title != '' AND release_date != '' AND runtime > 0"
    )
    composite_key = array(
        "original_title", "release_date", col("runtime").cast("string")
    )
    match_keys = array(
        when(col("imdb_id") != "", array("imdb_id")),
        when(has_composite_key, composite_key),
    )
    film_keys = details.select(
        "landing_id", "id", explode(match_keys).alias("mark")
    ).dropna()
    shared_keys = (
        film_keys.groupBy("mark")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
    )
    edges = skew_join_materialized(
        film_keys, shared_keys, ["mark"], "inner", spread_by=["landing_id"]
    )
    return edges.select("id", "first_id")


def film_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster ids that refer to the same film, using connected components over match keys."""
    details = read_input(spark, source, "film_details").filter("id IS NOT NULL")
    duplicates = connected_components(build_identity_links(details)).toDF(
        "id", "cluster_id"
    )
    sizes = duplicates.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    canonical_films = sizes.withColumn("id", col("cluster_id"))
    clustered = skew_join_materialized(
        duplicates, sizes, ["cluster_id"], "inner", spread_by=["id"]
    )
    return (
        details.select("id")
        .distinct()
        .join(clustered.unionByName(canonical_films), "id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "id"))
        .fillna({"cluster_size": 1})
    )
