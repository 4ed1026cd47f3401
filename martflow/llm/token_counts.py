"""Exact token counts that tokenize each distinct pre-token once and never store token ids.

A subword tokenizer first splits a text into pre-tokens, roughly words, and then tokenizes each one
independently. A corpus has far fewer distinct pre-tokens than words, so their token counts are
computed once and joined to each document's pre-token frequencies.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martflow.llm.arrays import (
    group_into_lists,
    count_pairs,
    find_indices,
    make_struct_array,
)
from martflow.llm.texts import iter_chunks, encode_words, map_texts, sanitize_text
from martflow.operators.joins import skew_join_materialized
from martflow.sources.scratch import materialize

TALLY_ENTRIES = 300_000
MAX_FREQUENT_PRETOKEN_LENGTH = 256

# The pre-tokens of byte-level BPE: contractions, words, numbers, punctuation and whitespace.
_BYTE_LEVEL_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BEFORE_SPACES = regex.compile(r"(?<=\S)(?= )")
_FIRST_INNER_SPACE = regex.compile(r"(?s)(?<=[^ ▁]) (?=.)")

# Synthetic text used to check that per-pre-token counts sum to the tokenizer's own count.
_VALIDATION_TEXT = (
    " It's one of the  2024 tests:\n\n\tin a naïve café, 東京 . x=(1+23) \n of the end "
)


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON file. Special tokens count as one each, as by default."""

    def __init__(self, path: Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._specials = [token["content"] for token in config["added_tokens"]]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._byte_level = (
            pre_tokenizer.get("use_regex", False) and not config["normalizer"]
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Split a text into pre-tokens, only at boundaries that the tokenizer also uses.

        Texts with special tokens, or with characters whose category depends on the Unicode version,
        are split on spaces only, which leaves any finer splits to the tokenizer.
        """
        all_assigned = text.isascii() or "Cn" not in map(
            unicodedata.category, set(text)
        )
        if (
            self._byte_level
            and all_assigned
            and not any(token in text for token in self._specials)
        ):
            return _BYTE_LEVEL_PATTERN.findall(text, concurrent=False)
        return _BEFORE_SPACES.split(text)

    def pieces(self, text: str) -> int:
        """Return the token count, without adding BOS or EOS tokens."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))


class SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model."""

    def __init__(self, path: Path) -> None:
        self._processor = SentencePieceProcessor(model_file=str(path))

    def pre_tokens(self, text: str) -> list[str]:
        """Split on spaces, dropping one per split because the model prepends it to any input."""
        return _FIRST_INNER_SPACE.split(text)

    def pieces(self, text: str) -> int:
        """Return the token count, without adding BOS or EOS tokens."""
        return len(self._processor.encode(text))


AnyTokenizer = JsonTokenizer | SentencePieceTokenizer


def load_tokenizer(name: str, directory: str | None = None) -> AnyTokenizer:
    """Load a ``.json`` or ``.model`` file from ``directory``, by default ``$TOKENIZER_DIR``.

    The tokenizer is shipped to executors with their tasks. Raises ``ValueError`` if its tokens
    span pre-token boundaries.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name
    tokenizer = (
        SentencePieceTokenizer(path) if path.suffix == ".model" else JsonTokenizer(path)
    )
    if sum(
        map(tokenizer.pieces, tokenizer.pre_tokens(_VALIDATION_TEXT))
    ) != tokenizer.pieces(_VALIDATION_TEXT):
        raise ValueError(
            f"The tokens of {path} can't be counted pre-token by pre-token"
        )
    return tokenizer


def count_tokens(
    documents: DataFrame, tokenizer: AnyTokenizer, *, frequent_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``.

    Both counts are 0 for null and empty texts. Rows are counted independently, even with null or
    duplicate ids. Other columns are ignored, and empty input returns no rows.

    The most frequent pre-tokens, up to ``frequent_bytes`` in total, are joined map-side. Only the
    rare ones are shuffled, which avoids hot keys.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_pretokens, tokenizer), "pre_token string, uses long"
    )
    token_count = map_texts(
        lambda pretokens: pa.array(
            map(tokenizer.pieces, pretokens.to_pylist()), pa.int64()
        ),
        "pre_token",
        "long",
    )
    pretoken_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("uses").alias("uses")
    )
    vocabulary = materialize(pretoken_counts.withColumn("pieces", token_count))

    counts_col = map_texts(
        partial(
            _join_frequent_pretokens,
            tokenizer,
            _select_frequent_pretokens(vocabulary, frequent_bytes),
        ),
        "text",
        "settled long, rare array<struct<pre_token: string, uses: long>>",
    )
    doc_counts = texts.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        counts_col.alias("counts"),
    )
    doc_counts = materialize(
        doc_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_pretokens = doc_counts.select("row", inline("counts.rare"))
    rare_totals = (
        skew_join_materialized(
            rare_pretokens,
            vocabulary.drop("uses"),
            ["pre_token"],
            "inner",
            spread_by=["row"],
        )
        .groupBy("row")
        .agg(F.sum(col("uses") * col("pieces")).alias("rest"))
    )
    return doc_counts.join(rare_totals, "row", "left").selectExpr(
        "doc_id", "n_bytes", "counts.settled + coalesce(rest, 0) AS n_tokens"
    )


def _count_pretokens(
    tokenizer: AnyTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count pre-tokens within a task, flushing whenever the counter exceeds ``TALLY_ENTRIES``."""
    counts = Counter()
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch["text"])):
        for text in chunk.to_pylist():
            counts.update(tokenizer.pre_tokens(text))
        if len(counts) > TALLY_ENTRIES:
            yield pa.record_batch(
                {"pre_token": list(counts), "uses": list(counts.values())}
            )
            counts.clear()
    if counts:
        yield pa.record_batch(
            {"pre_token": list(counts), "uses": list(counts.values())}
        )


def _select_frequent_pretokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent short, repeated pre-tokens that fit within ``max_bytes``."""
    size = octet_length("pre_token")
    candidates = vocabulary.filter(
        (col("uses") > 1) & (size <= MAX_FREQUENT_PRETOKEN_LENGTH)
    )
    candidates = candidates.withColumn("grade", floor(4 * log2("uses")))
    bucket_sizes = sorted(
        candidates.groupBy("grade").agg(F.sum(size + 8)).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([n_bytes for _, n_bytes in bucket_sizes])
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    frequent = candidates.filter(col("grade").isin(top_buckets))
    return (
        frequent.select("pre_token", col("pieces").cast("int"))
        .toArrow()
        .combine_chunks()
    )


def _join_frequent_pretokens(
    tokenizer: AnyTokenizer, frequent: pa.Table, texts: pa.Array
) -> pa.StructArray:
    """Return each text's token count from frequent pre-tokens, and the frequencies of the rest."""
    pretoken_lists = pa.array(
        map(tokenizer.pre_tokens, texts.to_pylist()), pa.list_(pa.string())
    )
    words = encode_words(pretoken_lists)
    vocab_indices = find_indices(frequent["pre_token"], words.vocabulary)
    token_counts = np.full(len(words.vocabulary), -1)
    token_counts[vocab_indices[vocab_indices >= 0]] = frequent["pieces"].to_numpy()[
        vocab_indices >= 0
    ]

    text_indices, codes, frequencies = count_pairs(words.owners(), words.codes)
    is_rare = token_counts[codes] < 0
    frequent_totals = np.bincount(
        text_indices, frequencies * np.maximum(token_counts[codes], 0), len(texts)
    )
    rare_pretokens = make_struct_array(
        pre_token=words.vocabulary.take(codes[is_rare]), uses=frequencies[is_rare]
    )
    return make_struct_array(
        settled=frequent_totals.astype(np.int64),
        rare=group_into_lists(text_indices[is_rare], rare_pretokens, len(texts)),
    )
