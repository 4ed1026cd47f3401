"""URL filtering with curated rules, falling back to a model trained on labelled URLs.

The model is a logistic regression on hashed character n-grams of host and path. Parsing, rules,
features, loss, gradients and scores are all Spark expressions, so no Python runs on executors, and
filtering needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from martflow.llm.optimize import minimize
from martflow.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
EXAMPLES_PER_TASK = 20_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """One weight per hash bucket, and the intercept. Positive values favour blocking."""

    weights: Sequence[float]
    intercept: float


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches,
    ``rule`` and ``verdict`` are null.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}")
    host, path = split_url("url")
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*matches, lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def fit_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 2_000,
    buckets: int = 1 << 14,
    penalty: float = 1e-4,
) -> UrlModel:
    """Fit on at most ``max_examples`` distinct rows of ``url`` and ``verdict``, sampled by hash.

    Verdicts other than allow and block, including null, are ignored. With no examples, the model
    gives every URL a score of 0.5.
    """
    host, path = split_url("url")
    blocked = (col("verdict") == BLOCK).cast("int")
    sampled = (
        labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        .select(host.alias("host"), path.alias("path"), blocked.alias("blocked"))
        .distinct()
        .orderBy(xxhash64("host", "path"), "blocked")
        .limit(max_examples)
    )
    examples = materialize(
        sampled.select("blocked", _hash_ngram_features(buckets).alias("features"))
    )
    n_examples = examples.count()
    examples = examples.coalesce(1 + n_examples // EXAMPLES_PER_TASK)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalty / 2 * (params @ params)
        gradient = penalty * params
        for row in _compute_loss_and_gradient(
            examples, UrlModel(params[:-1], params[-1])
        ).collect():
            loss += row.loss / n_examples
            gradient[row.bucket] += row.slope / n_examples
        return loss, gradient

    *weights, intercept = minimize(objective, buckets + 1, tolerance=1e-3).tolist()
    return UrlModel(weights, intercept)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` by the longest matching rule, falling back to the model.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``, which
    blocks when it is above ``threshold``. A null or malformed URL has an empty host and path, and
    is scored by the intercept alone. URLs are never truncated. Null and duplicate ids pass
    through, other columns are ignored, and empty input returns no rows.
    """
    featurized = apply_rules(pages, rules).withColumn(
        "features", _hash_ngram_features(len(model.weights))
    )
    scored = featurized.withColumn("score", _sigmoid(_margin(model)))
    verdict = coalesce("verdict", when(col("score") > threshold, BLOCK), lit(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def _hash_ngram_features(buckets: int) -> Column:
    """Return the hash buckets of all n-grams of ``^host$`` and ``^path$``, namespaced by column."""

    def hash_ngrams(column: str, length: int) -> Column:
        # Zipping shifted character arrays takes linear time; each substring call would rescan.
        chars = split(concat(lit("^"), column, lit("$")), "")
        count = greatest(F.length(column) + 3 - length, lit(0))
        ngrams = arrays_zip(
            *(F.slice(chars, 1 + shift, count) for shift in range(length))
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), buckets)
        )

    return concat(
        *(hash_ngrams(column, n) for column in ("host", "path") for n in NGRAM_LENGTHS)
    )


def _feature_value() -> Column:
    """Return the value of each n-gram, scaled so that long and short URLs have similar norms."""
    return 1 / sqrt(size("features") + 1)


def _margin(model: UrlModel) -> Column:
    def sum_weights(weights: Column) -> Column:
        return aggregate(
            "features", lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )

    # Passing the weights as one string takes a single JVM call. Spark constant-folds the parsing,
    # except over local relations; binding it outside the sum avoids reparsing per feature there.
    weights_col = split(lit(",".join(map(str, model.weights))), ",").cast(
        "array<double>"
    )
    return transform(array(weights_col), sum_weights)[0] * _feature_value() + float(
        model.intercept
    )


def _sigmoid(margin: Column) -> Column:
    return (1 + tanh(margin / 2)) / 2


def _compute_loss_and_gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the log-loss gradient per ``bucket``. Bucket -1 is the intercept and has the loss."""
    margin = col("margin")
    blocked = col("blocked")
    is_intercept = col("bucket") == -1
    loss = greatest(margin, lit(0)) + log1p(exp(-F.abs(margin))) - blocked * margin
    residuals = examples.withColumn("margin", _margin(model)).withColumns(
        {"loss": loss, "error": _sigmoid(margin) - blocked, "value": _feature_value()}
    )
    by_bucket = residuals.withColumn("bucket", explode(array_append("features", -1)))
    return by_bucket.groupBy("bucket").agg(
        F.sum(col("error") * when(is_intercept, 1).otherwise(col("value"))).alias(
            "slope"
        ),
        F.sum(when(is_intercept, col("loss")).otherwise(0)).alias("loss"),
    )
