"""Register the raw datasets in the catalog so that SQL users can query them by name."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from martflow.session import run_concurrently
from martflow.sources import catalog
from martflow.sources.formats import JSON, PARQUET
from martflow.sources.inputs import read_input
from martflow.sources.lake import Lake, open_lake

# Catalog table name -> (input name, storage format, key column).
RAW_TABLES = {
    "lista_filmes": ("film_list", "columnar", "_c0"),
    "oscar": ("award_nominations", "columnar", "_c0"),
    "d_filmes": ("film_details", "json", "id"),
    "d_creditos": ("film_credits", "json", "id"),
}

_FORMATS = {"columnar": PARQUET, "json": JSON}

_SMOKE_TEST_SQL = """
    SELECT
        :name AS table_name,
        :storage AS storage,
        count(*) AS row_count,
        count(IDENTIFIER(:key)) AS filled_keys
    FROM IDENTIFIER(:name)
"""


def catalog_registration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the four raw datasets, register them as external tables and smoke-test each by name.

    Each table is dropped and re-registered before its smoke test, to verify that dropping the
    catalog entry leaves the data files intact.
    """
    lake = open_lake(spark, target)
    results = run_concurrently(
        spark,
        *(partial(_register_raw_table, lake, source, name) for name in RAW_TABLES),
    )
    return reduce(DataFrame.unionByName, results)


def _register_raw_table(lake: Lake, source: str, name: str) -> DataFrame:
    input_name, storage, key_col = RAW_TABLES[name]
    table = lake.table(name, _FORMATS[storage])
    table.overwrite(read_input(lake.spark, source, input_name))
    catalog.register(name, table)
    catalog.drop(lake.spark, name)
    catalog.register(name, table)
    counts = lake.spark.sql(
        _SMOKE_TEST_SQL, {"name": name, "storage": storage, "key": key_col}
    )
    preview_count = catalog.preview(lake.spark, name).selectExpr("count(*)").scalar()
    return counts.withColumn("preview_rows", preview_count)
