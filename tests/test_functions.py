"""Tests for column expressions and strict response body parsing. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from martflow.functions import films, lists, text
from martflow.functions.time import time_bucket_start
from martflow.sources.bodies import with_parsed_document
from martflow.sources.schemas import CREDITS_BODY, FILM_ID_BODY, prune_schema
from tests.comparison import collect_sorted
from tests.inputs import make_actor, make_director, make_df


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, "text string", [(value,) for value in texts])
    return dict(collect_sorted(df.select("text", column_fn(col("text")))))


def test_iso_date_parses_only_valid_dates_in_strict_format(spark):
    invalid_dates = [
        "2001-02-29",
        "2001-1-5",
        "2001",
        "",
        "2001-01-05\n",
        " 2001-01-05",
        "٢٠٠١-01-05",
    ]
    expected = {"2000-02-29": date(2000, 2, 29), **dict.fromkeys(invalid_dates)}
    assert apply_to_texts(spark, text.iso_date, expected) == expected


def test_normalised_title_lowercases_and_collapses_spaces_but_keeps_accents_and_tabs(
    spark,
):
    expected = {
        "  NIGHT   Train ": "night train",
        "CAFÉ": "café",
        "\ta": "\ta",
        None: None,
    }
    assert apply_to_texts(spark, text.normalised_title, expected) == expected


def test_words_tokenizes_unicode_and_long_text(spark):
    expected = {
        "Зима, 2 cafés!": ["зима", "2", "cafés"],
        "": [],
        "." * 30_000 + "End": ["end"],
    }
    assert apply_to_texts(spark, text.words, expected) == expected


def test_null_safe_concat_and_zip_treat_null_arrays_as_empty(spark):
    df = make_df(spark, "a array<int>, b array<int>", [([1, 2], None)])
    row = df.select(
        lists.null_safe_concat("b", "a"), lists.null_safe_zip(a="a", b="b")
    ).first()
    assert row == ([1, 2], [(1, None), (2, None)])


def test_first_lead_and_director_are_selected_by_position_even_with_null_names(spark):
    non_director = {**make_director(1, "Helper"), "job": "director"}
    rows = [
        (
            1,
            [make_actor(1, "Bo"), make_actor(2, "Zed", 0), make_actor(3, "Ann", 0)],
            [non_director, make_director(2, "Di")],
        ),
        (
            2,
            [None, make_actor(2, None, 0), make_actor(3, "Ann", 0)],
            [make_director(2), make_director(3, "Second")],
        ),
        (3, [make_actor(1, "Bo")], [non_director, None]),
        (4, None, []),
    ]
    credits_df = make_df(spark, CREDITS_BODY.toDDL(), rows)
    result_df = credits_df.select(
        "id", films.first_lead(), films.first_director(), films.lead_names()
    )
    assert collect_sorted(result_df) == [
        (1, "Zed", "Di", ["Zed", "Ann"]),
        (2, None, None, [None, "Ann"]),
        (3, None, None, []),
        (4, None, None, None),
    ]


def test_time_buckets_ignore_session_time_zone_dst_gap(spark):
    df = make_df(spark, "time timestamp_ntz", [(datetime(2024, 3, 10, 2, 30),)])
    assert collect_sorted(df.select(time_bucket_start("time", timedelta(hours=1)))) == [
        (datetime(2024, 3, 10, 2),)
    ]


def test_document_parsing_requires_single_complete_json_object(spark):
    valid = ['{"id": 1}', ' \n{"other": [1, {"id": 2}], "id": 1}\r\n', "{}"]
    invalid = [
        None,
        "",
        "null",
        "<html>",
        '{"id": 1',
        '{"id": 1}x',
        '[{"id": 1}]',
        "{'id': 1}",
    ]
    invalid += [
        '{"id": 1}{"id": 1}',
        '{"id": 1},{"id": 1}',
        '{"id": 1, "x": NaN}',
        '{"id": 1,}',
    ]
    invalid += [
        '{"id": 1}],"closed":true}',
        '{"id": 1}], "more": [1',
        '{"id": 1},null],"seal":1}',
    ]
    parsed_df = with_parsed_document(
        make_df(spark, "body string", zip(valid + invalid)), FILM_ID_BODY
    )
    assert collect_sorted(parsed_df.filter("document IS NOT NULL"), "body") == sorted(
        zip(valid)
    )


def test_prune_schema_keeps_only_requested_fields():
    schema = prune_schema(CREDITS_BODY, "cast.name", "id")
    assert schema.simpleString() == "struct<id:bigint,cast:array<struct<name:string>>>"
    with pytest.raises(ValueError, match="age"):
        prune_schema(CREDITS_BODY, "cast.age")
