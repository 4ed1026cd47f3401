"""Coverage and consistency checks across the film list, details and credits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, least, lit

from martflow.model.films import get_current_films
from martflow.model.offers import get_valid_listings
from martflow.operators.joins import KeySkewStats, skew_join
from martflow.sources.inputs import read_input


def source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Find films that are missing from the list, the details or the credits."""
    listings = get_valid_listings(read_input(spark, source, "film_list"))
    inputs = {
        "n_providers": listings.select("id", "streaming").distinct(),
        "detail_copies": read_input(spark, source, "film_details"),
        "credit_copies": read_input(spark, source, "film_credits"),
    }
    tagged_inputs = (
        df.select("id", lit(name).alias("origin")) for name, df in inputs.items()
    )
    return (
        reduce(DataFrame.union, tagged_inputs)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*(count_if(col("origin") == name).alias(name) for name in inputs))
        .filter(least(*inputs) == 0)
    )


def listed_title_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find listed titles that match neither the film's current English nor its original title.

    ``in_other_copy`` is true if the title appears in another version of the film's details, which
    indicates a rename. Otherwise the listing is corrupt or has the wrong id.
    """
    details = read_input(spark, source, "film_details")
    listings = get_valid_listings(read_input(spark, source, "film_list")).dropna(
        subset="title"
    )
    by_title = listings.groupBy("id", col("title").alias("listed_title"))
    joined = skew_join(
        by_title.agg(count("*").alias("listings")),
        get_current_films(details, "title", "original_title"),
        ["id"],
        "inner",
        spread_by=["listed_title"],
        census=KeySkewStats(listings, "id"),
    )
    exploded_title = explode(array("title", "original_title")).alias("listed_title")
    known_titles = (
        details.select("id", exploded_title)
        .distinct()
        .withColumn("in_other_copy", lit(True))
    )
    return (
        joined.filter("NOT (listed_title <=> title OR listed_title <=> original_title)")
        .join(known_titles, ["id", "listed_title"], "left")
        .fillna({"in_other_copy": False})
    )
