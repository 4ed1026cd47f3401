"""Test versioned tables, catalog registration and the shared scratch directory."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import product
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from martflow.sources import catalog, files
from martflow.sources.formats import CSV, JSON, PARQUET
from martflow.sources.lake import open_lake
from martflow.sources.scratch import materialize, get_shared_folder
from martflow.sources.tables import MAX_PARTS, RowCountError
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.probes import get_physical_plan, stopped_before_publishing
from tests.unruly import TITLES


@pytest.mark.parametrize(
    "file_format", [PARQUET, JSON, CSV], ids=lambda value: value.name
)
def test_round_trip_preserves_values(spark, lake, file_format):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 0 if file_format is CSV else 123_456)
    rows = [
        (row_id, title, timestamp)
        for row_id, title in enumerate([*filter(None, TITLES), None])
    ]
    input_df = make_df(spark, "id bigint, title string, time timestamp_ntz", rows)
    assert collect_sorted(lake.table("titles", file_format).overwrite(input_df)) == rows


def test_csv_round_trips_all_short_special_character_sequences(spark, lake):
    sequences_by_length = (
        product('"\\,\r\n \x00é', repeat=length) for length in range(1, 6)
    )
    rows = [
        (n, "".join(title), "14")
        for n, title in enumerate(
            seq for sequences in sequences_by_length for seq in sequences
        )
    ]
    input_df = make_df(spark, "id bigint, title string, streaming string", rows)
    assert set(collect_sorted(lake.table("titles", CSV).overwrite(input_df))) == set(
        rows
    )


def test_overwrite_replaces_schema_and_retains_previous_versions(spark, lake):
    table = lake.table("films")
    table.overwrite(spark.range(2))
    table.overwrite(table.read().selectExpr("string(id + 5) AS name"))
    assert collect_sorted(table.read(), "name") == [("5",), ("6",)]
    assert collect_sorted(table.read(table.version(1)), "id") == [(0,), (1,)]


def test_writes_are_not_committed_on_interruption_or_row_count_mismatch(spark, lake):
    table = lake.table("films")
    table.overwrite(spark.range(2), notes={"batch": 1})
    with stopped_before_publishing("films", version=2):
        table.append(spark.range(5), notes={"batch": 2})
    with pytest.raises(RowCountError):
        table.overwrite(spark.range(5), expect_rows=4)
    assert (table.read().count(), table.notes()) == (2, {"batch": 1})


def test_compaction_reduces_file_count_and_preserves_rows(spark, lake):
    table = lake.table("films")
    original_df = table.overwrite(spark.range(0, 100, 1, 20).selectExpr("id % 7 AS id"))
    compacted_df = table.compact()
    assert (len(original_df.inputFiles()), len(compacted_df.inputFiles())) == (20, 1)
    assert collect_sorted(compacted_df) == collect_sorted(original_df)


def test_upsert_replaces_all_rows_for_key_even_after_compaction(spark, lake):
    table = lake.keyed_table("entries", "id")
    rng = Random(3)
    expected = {key: [(key, -1)] for key in range(20_000)}
    table.upsert(spark.range(20_000).selectExpr("id", "-1 AS step"))
    large_part = table.current().parts[0]
    for step in range(MAX_PARTS + 1):
        changes = {
            key: [(key, step)] * rng.randint(1, 2) for key in rng.sample(range(6), 3)
        }
        table.upsert(make_df(spark, "id bigint, step int", sum(changes.values(), [])))
        expected |= changes
    assert collect_sorted(table.read()) == [
        row for rows in expected.values() for row in rows
    ]
    assert (
        collect_sorted(table.read_matching(spark.range(2))) == expected[0] + expected[1]
    )
    assert len(table.current().parts) <= MAX_PARTS
    assert table.current().parts[0] == large_part


def test_key_lookup_uses_partition_pruning(spark, lake):
    lake.keyed_table("entries", "id").upsert(
        spark.range(1_000).selectExpr("id", "0 AS step")
    )
    table = lake.keyed_table("entries", "id", zone="id div 100")
    table.upsert(spark.range(250, 900).selectExpr("id", "1 AS step"))
    result_df = table.read_matching(spark.range(249, 251))
    assert collect_sorted(result_df) == [(249, 0), (250, 1)]
    assert [Path(file).parent.name for file in result_df.inputFiles()] == ["zone=2"] * 2
    assert "PartitionFilters: [isnotnull(zone" in get_physical_plan(result_df)
    assert table.read_matching(spark.range(5_000, 5_001)).isEmpty()


def test_versions_are_listed_once(spark, lake, monkeypatch):
    table = lake.table("films")
    table.overwrite(spark.range(1))
    assert table.exists()
    lake.table("films").append(spark.range(1))
    monkeypatch.delattr(files, "last_match")
    table.append(spark.range(1))
    assert table.current().number == table.read().count() == 3


def test_version_marker_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker.json")
    files.create_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "other")
    assert files.read_text(spark, path) == "é"


def test_registering_twice_is_a_noop_and_drop_retains_data_files(spark, lake):
    first = lake.table("first", JSON)
    second = lake.table("second")
    first.overwrite(spark.range(12))
    second.overwrite(spark.range(3))
    catalog.drop(spark, "numbers")
    catalog.register("numbers", first)
    catalog.register("numbers", second)
    assert (
        spark.table("numbers").count(),
        catalog.preview(spark, "numbers").count(),
    ) == (12, 10)
    catalog.drop(spark, "numbers")
    assert not spark.catalog.tableExists("numbers")
    assert first.read().count() == 12


def test_republishing_updates_catalog_entry(spark, lake):
    for count in (2, 3):
        lake.publish("moving", spark.range(count))
        assert spark.table("moving").count() == count


def test_catalog_table_stays_readable_during_schema_change(spark, lake, monkeypatch):
    lake.publish("changing", spark.range(2))
    original_sql, snapshots = spark.sql, set()

    def snapshot_and_run_sql(*args):
        snapshots.add(tuple(collect_sorted(spark.table("changing"))))
        return original_sql(*args)

    monkeypatch.setattr(spark, "sql", snapshot_and_run_sql)
    lake.publish("changing", spark.range(1).selectExpr("'a' AS name", "id"))
    assert snapshots == {((0,), (1,)), (("a", 0),)}
    assert len(spark.catalog.listTables(pattern="changing*")) == 2


def test_relative_target_path_is_registered_at_write_location(spark, tmp_path):
    lake = open_lake(spark, os.path.relpath(tmp_path / "a lake") + "/")
    for count in (2, 3):
        lake.publish("nearby", spark.range(count))
        assert spark.table("nearby").count() == count


def test_publish_does_not_drop_managed_table(spark, lake):
    spark.range(4).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        lake.publish("someone_elses", spark.range(1))
    assert spark.table("someone_elses").count() == 4


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert file.startswith(Path(get_shared_folder(spark)).as_uri())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
