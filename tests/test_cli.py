"""Tests for the command-line interface."""

from __future__ import annotations

from fractions import Fraction
from pathlib import Path

import pytest

from martflow import cli
from martflow.jobs import JOBS
from martflow.sources.formats import CSV, JSON
from tests.comparison import collect_sorted
from tests.inputs import make_df, listing, response


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_and_readme_list_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (cli.build_parser().format_help(), readme):
        assert [name for name in JOBS if name not in text] == []


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.main(["film_mart", "in"])
    assert "required: --target" in capsys.readouterr().err


def test_option_types_are_inferred_from_defaults():
    args = cli.build_parser().parse_args(
        ["similar_films_by_cast", "in", "--threshold", "0.7"]
    )
    assert args.threshold == Fraction(7, 10)


def test_prints_result_when_output_is_omitted(source, capsys):
    path = source.add(film_list=[listing(7, title="Wanted"), listing(8, title="Other")])
    cli.main(["film_list_lookup", path, "--film-id", "7"])
    stdout = capsys.readouterr().out
    assert "Wanted" in stdout and "Other" not in stdout


def test_sql_resolves_tables_by_name_for_all_layouts(spark, lake, tmp_path):
    old_df, new_df = (
        make_df(spark, "id int, title string", [(1, title)]) for title in ("Old", "New")
    )
    lake.table("as_csv", CSV).overwrite(old_df)
    lake.table("in_folders", JSON, partition_by=["id"]).overwrite(old_df)
    for df in (old_df, new_df):
        lake.keyed_table("upserted", "id").upsert(df)
    statement = "TABLE as_csv UNION ALL TABLE in_folders UNION ALL TABLE upserted"
    cli.main(["sql", lake.root, statement, "--output", str(tmp_path / "result")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, "New"),
        *[(1, "Old")] * 2,
    ]


def test_streaming_job_writes_to_target_lake(spark, source, lake, tmp_path):
    for film_id in (1, 2):
        source.add(detail_responses=[response(film_id)])
    output_path = str(tmp_path / "result")
    options = ["--target", lake.root, "--output", output_path, "--files-per-batch", "1"]
    cli.main(["stream_current_details", source.path, *options])
    assert collect_sorted(spark.read.parquet(output_path), "id") == [(1,), (2,)]
    assert lake.table("live_details").notes()["batch"] == 1
