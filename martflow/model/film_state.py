"""Per-film mart state, stored as two structs so details and credits can be upserted separately.

Each struct starts with its document's fetch time and landing id, so the maximum struct is the
latest. This makes merging documents order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from martflow.functions.films import primary_studio
from martflow.model.films import lead_and_director_columns
from martflow.operators.ranking import RECENCY_COLUMNS
from martflow.sources.schemas import CREDITS_BODY, DETAILS_BODY, prune_schema

_DETAIL_FIELDS = ("imdb_id", "original_title", "vote_average", "revenue")

PRUNED_DETAILS_SCHEMA = prune_schema(
    DETAILS_BODY, "id", *_DETAIL_FIELDS, "production_companies.name"
)
PRUNED_CREDITS_SCHEMA = prune_schema(
    CREDITS_BODY,
    "id",
    "cast.name",
    "cast.order",
    "crew.name",
    "crew.department",
    "crew.job",
)

# The filter and projection exposed to readers of the state. Films with only credits are excluded.
HAS_IMDB_ID = "details.imdb_id IS NOT NULL"
FILM_COLUMNS = (
    "id AS id_filme",
    "details.original_title AS nome_filme",
    "details.vote_average AS nota",
    "details.revenue AS receita",
    "details.estudio",
    "credits.protagonista",
    "credits.diretor",
)


def union_details_and_credits(details: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per document with an id: a ``details`` or ``credits`` struct, the other null."""
    details_struct = struct(
        *RECENCY_COLUMNS, *_DETAIL_FIELDS, primary_studio().alias("estudio")
    )
    credits_struct = struct(*RECENCY_COLUMNS, *lead_and_director_columns())
    updates = details.select("id", details_struct.alias("details")).unionByName(
        credits.select("id", credits_struct.alias("credits")), allowMissingColumns=True
    )
    return updates.filter("id IS NOT NULL")


def merge_halves(halves: DataFrame) -> DataFrame:
    """Return one state row per film, with its latest ``details`` and latest ``credits``."""
    return halves.groupBy("id").agg(
        *(F.max(name).alias(name) for name in ("details", "credits"))
    )
