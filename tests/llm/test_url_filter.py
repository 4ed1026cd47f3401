"""Tests for URL filter rules and the fallback classifier. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from martflow.llm.queries import URL_RULES
from martflow.llm.url_filter import (
    Rule,
    UrlModel,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.llm.corpus import prose, with_clashing_columns
from tests.probes import get_physical_plan

PAGES_SCHEMA = "page_id long, url string"

URL_RULE_CASES = {
    "https://A.Example.NET/en/X?q=/de/#top": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net?to=/en/": ("example.net", "", None, None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None, None),
    "http://example.com/de": ("example.com", "/de", None, None),
    "x://example.com/de/\ny://z": (
        "example.com",
        "/de/\ny://z",
        "example.com/de/",
        "block",
    ),
    "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
    "http://ÉCOLE.internet/": ("École.internet", "/", None, None),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_url(rng: Random, index: int) -> tuple[str, str]:
    """Return a URL and its verdict: block "bets" in the host or "pills" in the path, but not the reverse."""
    site, page = prose(rng, 2).split()
    host, path, verdict = [
        (f"{site}-bets", page, "block"),
        (site, f"{page}/pills", "block"),
        (f"pills{site}", page, "allow"),
        (site, f"bets-{page}", "allow"),
        (site, page, "allow"),
    ][index % 5]
    return f"https://{host}.example/{path}", verdict


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, enumerate(URL_RULE_CASES))
    )
    actual = collect_sorted(apply_rules(pages_df, URL_RULES))
    assert {url: tuple(rule_match) for _, url, *rule_match in actual} == URL_RULE_CASES
    with pytest.raises(ValueError, match="verdict"):
        apply_rules(pages_df, [Rule("deny", "net", "/")])


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    rng = Random(0)
    rows = [make_labelled_url(rng, index) for index in range(700)]
    edge_cases = [(None, "allow"), ("https://a.example/", None), rows[0]]
    model = fit_url_model(
        make_df(spark, "url string, verdict string", rows[:500] + edge_cases)
    )
    urls, labels = zip(*rows[500:])
    pages_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, enumerate(urls)))
    predictions = collect_sorted(filter_urls(pages_df, model), "page_id", "verdict")
    assert sum(verdict == labels[page_id] for page_id, verdict in predictions) >= 196
    overridden_df = filter_urls(pages_df, model, [Rule("allow", "example", "/")])
    assert set(collect_sorted(overridden_df, "rule", "verdict")) == {
        ("example/", "allow")
    }


def test_model_without_training_data_allows_unusual_and_long_urls(spark):
    model = fit_url_model(make_df(spark, "url string, verdict string", []))
    rows = [
        (None, None),
        (1, "https://🙂"),
        (1, "https://🙂"),
        (2, "https://a/" + "é" * 300_000),
    ]
    result_df = filter_urls(make_df(spark, PAGES_SCHEMA, rows), model)
    assert collect_sorted(result_df, "verdict", "score") == [("allow", 0.5)] * 4


def test_filter_prunes_html_column_and_avoids_python_udfs_and_shuffles(
    spark, small_source
):
    pages_df = spark.read.parquet(f"{small_source}/pages.parquet")
    plan = get_physical_plan(filter_urls(pages_df, UrlModel([0.5, -0.5], 0), URL_RULES))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )
