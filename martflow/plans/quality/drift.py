"""Profiling of catalogue API responses to detect schema drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline_outer, map_entries, transform_values
from pyspark.sql.types import MapType, StringType, VariantType

from martflow.functions.variants import json_type
from martflow.model.documents import RESPONSE_INPUTS, read_responses_by_kind
from martflow.operators.ranking import RECENCY_COLUMNS
from martflow.sources.bodies import with_parsed_document
from martflow.sources.inputs import read_input


def response_field_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List each top-level response field and JSON type, with counts and first/last seen times."""
    responses = read_responses_by_kind(
        partial(read_input, spark, source), RESPONSE_INPUTS
    )
    field_types = map_entries(
        transform_values("document", lambda _, value: json_type(value))
    )
    return (
        with_parsed_document(responses, MapType(StringType(), VariantType()))
        .filter("document IS NOT NULL")
        .select("kind", *RECENCY_COLUMNS, field_types.alias("shape"))
        .distinct()
        .select("kind", "fetched_at", inline_outer("shape").alias("field", "json_type"))
        .filter("field IS NOT NULL")
        .groupBy("kind", "field", "json_type")
        .agg(
            count("*").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
