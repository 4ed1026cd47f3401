"""Tests for the corpus jobs and pipeline on sample, empty and all-null tables."""

from __future__ import annotations

import os
import subprocess
import sys
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, regexp_count, when

import corpus_pipeline
from martflow.llm import queries
from martflow.llm.__main__ import main
from martflow.llm.html_text import render_page
from martflow.session import run_concurrently
from martflow.sources.scratch import materialize
from martflow.statements import get_equivalent_sql
from tests.comparison import assert_same_table, collect_sorted, run_sql
from tests.inputs import make_df
from tests.llm.corpus import replace_random_words, with_clashing_columns

TABLES = ["benchmark", "documents", "embeddings", "labels", "pages"]
JOBS = [getattr(queries, name) for name in queries.__all__]


def rewrite_source(
    source: str, output_dir: Path, transform: Callable[[pa.Table], pa.Table]
) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(transform(table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", [job for job in JOBS if get_equivalent_sql(job)])
def test_job_matches_equivalent_sql(spark, small_source, job):
    views = (
        f"CREATE VIEW {name} AS FROM '{small_source}/{name}.parquet';"
        for name in TABLES
    )
    expected = run_sql(small_source, "".join(views) + get_equivalent_sql(job))
    assert_same_table(job(spark, small_source), expected)


@pytest.mark.parametrize(
    ("job", "table", "truth", "answer", "recall"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
        (queries.document_quality, "labels", "quality", "predicted", 0.93),
        (queries.document_toxicity, "labels", "toxic", "predicted", 0.9),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_documents(
    spark, medium_source, job, table, truth, answer, recall
):
    held_out_df = job(spark, medium_source).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, medium_source, table), "doc_id"
    )
    recall_expr = avg((col(truth) == col(answer)).cast("int"))
    assert (
        min(
            class_recall
            for _, class_recall in labelled_df.groupBy(truth).agg(recall_expr).collect()
        )
        >= recall
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_source, tmp_path):
    def corrupt_held_out_labels(table: pa.Table) -> pa.Table:
        df = spark.createDataFrame(table)
        checksum = expr("crc32(string(doc_id))")
        wrong_labels = {
            "lang": when(checksum % 3 == 1, "xx"),
            **{
                name: when(checksum % 5 == 0, 1 - col(name))
                for name in ("quality", "toxic")
            },
        }
        updates = {
            name: wrong_labels[name].otherwise(col(name))
            for name in wrong_labels.keys() & df.columns
        }
        return df.withColumns(updates).toArrow()

    corrupted_source = rewrite_source(tiny_source, tmp_path, corrupt_held_out_labels)
    for job in (
        queries.document_languages,
        queries.document_quality,
        queries.document_toxicity,
    ):
        assert collect_sorted(job(spark, corrupted_source)) == collect_sorted(
            job(spark, tiny_source)
        )


@pytest.mark.parametrize("count", [0, 3])
def test_jobs_handle_empty_and_id_only_tables(spark, tiny_source, tmp_path, count):
    def make_id_only_table(table: pa.Table) -> pa.Table:
        id_rows = [{table.column_names[0]: row_id} for row_id in range(count)]
        return pa.Table.from_pylist(id_rows, table.schema)

    source = rewrite_source(tiny_source, tmp_path, make_id_only_table)
    jobs = [*JOBS, corpus_pipeline.run]
    actions = (lambda job=job: len(job(spark, source).collect()) for job in jobs)
    assert run_concurrently(spark, *actions) == [count] * len(JOBS) + [0]


def test_each_stage_drops_targeted_documents_and_retains_most_others(
    spark, small_source
):
    docs_df = queries.read_table(spark, small_source, "documents")
    high_quality_df = queries.read_table(spark, small_source, "labels").filter(
        "quality = 1"
    )
    original = (
        docs_df.join(high_quality_df, "doc_id")
        .filter("n_chars > 2000")
        .orderBy("doc_id")
        .first()
    )
    benchmark_text = queries.read_table(spark, small_source, "benchmark").first().text
    # Inject one synthetic document for each filter stage to remove, in stage order.
    spam_text = "!! ".join(original.text.upper().split())
    injected_texts = [
        "404 -- 1234",
        spam_text,
        replace_random_words(Random(0), original.text, 2),
        benchmark_text,
    ]
    injected_df = make_df(
        spark, "doc_id long, text string", enumerate(injected_texts, 10**6)
    )
    docs_df = with_clashing_columns(
        docs_df.unionByName(injected_df, allowMissingColumns=True)
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for stage_number, (_, stage) in enumerate(filter_stages, 1):
        filtered_df = materialize(stage(spark, docs_df, small_source))
        assert (
            filtered_df.columns == docs_df.columns
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        remaining = [
            doc_id - 10**6
            for (doc_id,) in collect_sorted(
                filtered_df.filter("doc_id >= 1e6"), "doc_id"
            )
        ]
        assert (
            remaining == list(range(stage_number, 4))
            and filtered_df.count() > 0.8 * docs_df.count()
        )
        docs_df = filtered_df
    total_words = docs_df.agg(F.sum(regexp_count("text", lit(r"\S+")))).first()[0]
    mixed_df = materialize(mix_stage(spark, docs_df, small_source))
    assert mixed_df.agg(F.sum("taken")).first()[0] == pytest.approx(
        1.5 * total_words, abs=20
    )
    assert mixed_df.join(docs_df, "doc_id", "left_anti").isEmpty()


def test_every_stage_handles_nulls_duplicates_and_invalid_utf8(spark, tiny_source):
    docs_df = queries.read_table(spark, tiny_source, "documents").filter("doc_id < 40")
    dirty_df = docs_df.union(docs_df.filter("doc_id < 5"))
    for name in docs_df.columns:
        dirty_df = dirty_df.union(
            docs_df.filter("doc_id = 7").withColumn(name, lit(None))
        )
    # Add a deliberately corrupted row whose text is not valid UTF-8.
    invalid_utf8_df = docs_df.filter("doc_id = 8").withColumn(
        "text", expr("string(X'61FF20C3')")
    )
    dirty_df = materialize(dirty_df.union(invalid_utf8_df))
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    actions = (
        lambda stage=stage: stage(spark, dirty_df, tiny_source).count()
        for stage in stages
    )
    assert min(run_concurrently(spark, *actions)) > 25


def test_cli_writes_job_output(spark, tiny_source, tmp_path, monkeypatch):
    monkeypatch.setattr("martflow.llm.__main__.build_session", lambda: spark)
    main(["page_texts", tiny_source, str(tmp_path / "texts")])
    assert pq.read_table(tmp_path / "texts").num_rows == 50


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; render = pickle.load(sys.stdin.buffer); "
        "print(render('<p>a')[1], 'martflow' in sys.modules)"
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(render_page),
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        capture_output=True,
        check=True,
    )
    assert result.stdout.split() == [b"a", b"False"]
