"""Strict parsing of the JSON response bodies stored by the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from martflow.sources.schemas import BIGINT, STRING, record
from martflow.sources.sizes import repartition_if_needed

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_parsed_document(responses: DataFrame, schema: DataType) -> DataFrame:
    """Parse ``body`` into ``document``, which is null unless the body is one complete JSON object.

    ``from_json`` ignores trailing content and returns partial results for malformed JSON. To
    detect both, the body is wrapped in an envelope, followed by a null sentinel and a checksum
    (``seal``). These parse correctly only if the body ends exactly where its object does.
    """
    envelope_schema = record(values=ArrayType(schema), seal=BIGINT, damage=STRING)
    checksum = xxhash64("body")
    envelope_json = concat(
        lit('{"values":['), "body", lit(',null],"seal":'), checksum, lit("}")
    )
    # Catalyst doesn't inline a generator into downstream filters, so each body is parsed once.
    parsed_envelope = explode_outer(
        array(from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS))
    )
    is_well_formed = expr("envelope.damage IS NULL AND size(envelope.values) = 2")
    is_valid = is_well_formed & (col("envelope.seal") == checksum)
    return (
        repartition_if_needed(responses)
        .withColumn("envelope", parsed_envelope)
        .withColumn("document", when(is_valid, get("envelope.values", 0)))
        .drop("envelope")
    )
