"""Film-to-person bridge table and person dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from martflow.functions.films import (
    LEAD_FILTER,
    CREDIT_TYPES,
    director_ids,
    all_credit_values,
    release_year,
)
from martflow.functions.lists import null_safe_zip
from martflow.model.films import current_credits, get_current_films
from martflow.sources.inputs import read_input
from martflow.sources.lake import open_lake

CREDIT_TABLE = "filme_pessoa"
PERSON_TABLE = "d_pessoa"

_FILM_COUNTS = ("credited", "acted", "led", "directed")
_ENTRY_COLUMN_ALIASES = {
    "id": "person_id",
    "name": "person_name",
    "character": "character_name",
    "order": "billing_order",
}


def build_credit_bridge(credits: DataFrame) -> DataFrame:
    """Explode each film's latest credits into non-null cast and crew rows with their positions."""

    def explode_credits(role: str) -> DataFrame:
        return (
            current_credits(credits, role)
            .select(
                col("id").alias("id_filme"), posexplode(role).alias("index", "entry")
            )
            .filter("entry IS NOT NULL")
            .withColumns({"role": lit(role), "position": col("index") + 1})
            .select("id_filme", "role", "position", "entry.*")
        )

    cast, crew = map(explode_credits, CREDIT_TYPES)
    return cast.unionByName(crew, allowMissingColumns=True).withColumnsRenamed(
        _ENTRY_COLUMN_ALIASES
    )


def credit_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``filme_pessoa``: one row per cast or crew entry of each film's latest credits."""
    bridge = build_credit_bridge(read_input(spark, source, "film_credits"))
    return open_lake(spark, target).publish(CREDIT_TABLE, bridge)


def build_people(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per person id with the most frequent name variant and career totals.

    Pre-aggregating by name variant computes both in a single pass over the credits.
    """
    name_stats = (
        _extract_person_credits(credits, details)
        .groupBy("person_id", "person_name")
        .agg(
            count("person_name").alias("uses"),
            *(
                count_if(col("credited") & col(name)).alias(name)
                for name in _FILM_COUNTS
            ),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    most_frequent_name = F.min(struct(-col("uses"), "person_name"))["person_name"]
    return name_stats.groupBy("person_id").agg(
        most_frequent_name.alias("person_name"),
        *(F.sum(name).alias(name) for name in _FILM_COUNTS),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def person_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish ``d_pessoa`` with each person's canonical name, film counts and active years."""
    people = build_people(
        read_input(spark, source, "film_credits"),
        read_input(spark, source, "film_details"),
    )
    return open_lake(spark, target).publish(PERSON_TABLE, people)


def _extract_person_credits(credits: DataFrame, details: DataFrame) -> DataFrame:
    """Return credits that have a person id; ``credited`` flags each person's top one per film."""
    # Zipping pads the cast-only fields with nulls for crew entries.
    entries = null_safe_zip(
        person_id=all_credit_values("id"),
        person_name=all_credit_values("name"),
        actor="cast.id",
        order="cast.order",
    )
    role_flags = {
        "acted": col("actor").isNotNull(),
        "led": col("order").eqNullSafe(LEAD_FILTER["order"]),
        "directed": array_contains("directors", col("person_id")),
    }
    # The entries are still partitioned by film, so this window needs no shuffle.
    film_person_window = Window.partitionBy("id", "person_id").orderBy(
        desc("led"), desc("acted")
    )
    return (
        current_credits(
            credits, entries.alias("entries"), director_ids().alias("directors")
        )
        .join(get_current_films(details, release_year().alias("year")), "id", "left")
        .select("id", "year", "directors", inline("entries"))
        .filter("person_id IS NOT NULL")
        .withColumns(role_flags)
        .withColumn("credited", row_number().over(film_person_window) == 1)
    )
