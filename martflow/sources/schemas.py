"""Explicit schemas for the input tables and the catalogue service's JSON response bodies.

Schema inference is avoided: it costs an extra pass over the data, and a single empty page or error
object would change the inferred types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct type from the fields of ``bases`` followed by nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given fields."""
    return ArrayType(record(**fields))


def positional_schema(num_columns: int) -> StructType:
    """Build a schema of string columns ``_c0``, ``_c1``, ... for a headerless CSV file."""
    return record(**{f"_c{index}": STRING for index in range(num_columns)})


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Keep only ``paths``, such as ``"id"`` or ``"cast.name"``, so a parser skips other fields."""
    unknown_fields = {path.partition(".")[0] for path in paths} - set(schema.names)
    if unknown_fields:
        raise ValueError(f"Fields not in the schema: {sorted(unknown_fields)}")
    selected_fields = {}
    for field in schema:
        prefix = f"{field.name}."
        nested_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = ArrayType(
                prune_schema(field.dataType.elementType, *nested_paths)
            )
    return record(**selected_fields)


LIST_BODY = record(
    page=INT,
    total_pages=INT,
    total_results=BIGINT,
    results=records(
        id=BIGINT,
        title=STRING,
        original_language=STRING,
        release_date=STRING,
        genre_ids=ArrayType(BIGINT),
        popularity=DOUBLE,
        vote_average=DOUBLE,
    ),
    status_message=STRING,
)

DETAILS_BODY = record(
    id=BIGINT,
    imdb_id=STRING,
    original_title=STRING,
    title=STRING,
    original_language=STRING,
    overview=STRING,
    release_date=STRING,
    runtime=BIGINT,
    budget=BIGINT,
    revenue=BIGINT,
    popularity=DOUBLE,
    vote_average=DOUBLE,
    vote_count=BIGINT,
    poster_path=STRING,
    genres=records(id=BIGINT, name=STRING),
    production_companies=records(id=BIGINT, name=STRING, origin_country=STRING),
)

CREDITS_BODY = record(
    id=BIGINT,
    cast=records(id=BIGINT, name=STRING, character=STRING, order=INT),
    crew=records(id=BIGINT, name=STRING, department=STRING, job=STRING),
)

FILM_ID_BODY = record(id=BIGINT)

INGESTION_METADATA = record(landing_id=BIGINT, fetched_at=TimestampNTZType())

FILM_RESPONSE = record(INGESTION_METADATA, film_id=BIGINT, http_status=INT, body=STRING)

INPUT_SCHEMAS = {
    "providers": record(
        id_streaming=STRING, nome_streaming=STRING, valor_streaming=DOUBLE
    ),
    "provider_prices": record(
        entry_id=BIGINT,
        id_streaming=STRING,
        valid_from=DateType(),
        nome_streaming=STRING,
        valor_streaming=DOUBLE,
    ),
    "list_responses": record(
        INGESTION_METADATA,
        harvest_date=DateType(),
        provider=STRING,
        segment_id=BIGINT,
        page=INT,
        http_status=INT,
        body=STRING,
    ),
    "detail_responses": FILM_RESPONSE,
    "credit_responses": FILM_RESPONSE,
    "film_list": positional_schema(3),
    "film_details": record(INGESTION_METADATA, DETAILS_BODY),
    "film_credits": record(INGESTION_METADATA, CREDITS_BODY),
    "award_nominations": positional_schema(7),
}
