"""Builders for small test input tables. All films, people and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martflow.sources.schemas import INPUT_SCHEMAS

START = datetime(2024, 2, 1)

_landing_ids = count(1)


class SourceFolder:
    """A source directory with an initially empty subdirectory for each input table."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        self._files = count()
        for name in INPUT_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: list[dict]) -> str:
        """Append one Parquet file to each given table and return the source path."""
        for name, rows in tables.items():
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(INPUT_SCHEMAS[name])
            )
            pq.write_table(
                arrow_table,
                f"{self.path}/{name}.parquet/{next(self._files):04d}.parquet",
            )
        return self.path


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def at_minute(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def week_date(week_offset: int) -> date:
    return START.date() + timedelta(weeks=week_offset)


def make_ingestion_metadata(minute: float) -> dict:
    """Return a fetch time and the next landing ID, so ingestion order matches creation order."""
    return {"landing_id": next(_landing_ids), "fetched_at": at_minute(minute)}


def make_named_entities(*names: str | None) -> list[dict]:
    """Build a list of genre or company records."""
    return [{"name": name} for name in names]


def make_actor(
    person_id: int | None, name: str | None = None, order: int | None = 1
) -> dict:
    return {"id": person_id, "name": name, "order": order}


def make_director(person_id: int | None, name: str | None = None) -> dict:
    return {"id": person_id, "name": name, "department": "Directing", "job": "Director"}


def details(film: int | None, minute: float = 0, **fields: object) -> dict:
    """Build a stored snapshot of a film's details."""
    defaults = {"id": film, "imdb_id": f"tt{film}", "original_title": f"Film {film}"}
    return {**make_ingestion_metadata(minute), **defaults, **fields}


def credits(film: int | None, minute: float = 0, **credit_lists: list | None) -> dict:
    """Build a stored snapshot of a film's credits."""
    return {**make_ingestion_metadata(minute), "id": film, **credit_lists}


def cast_of(film: int, people: Iterable[int]) -> dict:
    return credits(film, cast=[make_actor(person_id) for person_id in people])


def response(film: int, minute: float = 0, **fields: object) -> dict:
    """Build a successful details or credits response with ``fields`` in its JSON body."""
    return make_failed_response(film, minute, 200, json.dumps({"id": film, **fields}))


def make_failed_response(
    film: int, minute: float, status: int | None, body: str | None = None
) -> dict:
    return {
        **make_ingestion_metadata(minute),
        "film_id": film,
        "http_status": status,
        "body": body,
    }


def list_response(
    body: str | None,
    provider: str = "14",
    page: int = 1,
    harvest: int = 0,
    segment: int = 0,
    status: int | None = 200,
) -> dict:
    request = {
        "harvest_date": week_date(harvest),
        "provider": provider,
        "segment_id": segment,
    }
    metadata = make_ingestion_metadata(harvest * 7 * 24 * 60)
    return {**metadata, **request, "page": page, "http_status": status, "body": body}


def make_page_body(*films: int | dict | None, **fields: object) -> str:
    results = [
        {"id": f, "title": f"Film {f}"} if isinstance(f, int) else f for f in films
    ]
    return json.dumps(
        {"total_pages": 1, "total_results": len(films), "results": results, **fields}
    )


def listing(
    film: object, provider: str | None = "14", title: str | None = "A title"
) -> dict:
    return {"_c0": None if film is None else str(film), "_c1": title, "_c2": provider}


def nomination(
    title: str | None, winner_flag: str | None = "True", year: str | None = "2001"
) -> dict:
    return {
        "_c0": year,
        "_c1": "2002",
        "_c3": "PICTURE",
        "_c4": "Ana",
        "_c5": title,
        "_c6": winner_flag,
    }


def make_provider(provider_id: str, price: float = 10.0) -> dict:
    return {
        "id_streaming": provider_id,
        "nome_streaming": f"Canal {provider_id}",
        "valor_streaming": price,
    }
