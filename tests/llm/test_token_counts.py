"""Compare pre-token-based counts with the tokenizer libraries' counts on full texts."""

from __future__ import annotations

import json
import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martflow.llm import token_counts
from martflow.llm.token_counts import count_tokens, load_tokenizer
from tests.comparison import collect_sorted
from tests.inputs import make_df
from tests.llm.corpus import make_documents_df, prose, with_clashing_columns

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

FRAGMENTS = [*" \n\t\r\xa0\x85\x1c\u2003\u0301\u088f▁'!1aÉ東🙂\0", "  ", "'s", "the"]
FRAGMENTS += ["<|endoftext|>", "<s>"]


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizer(request):
    return load_tokenizer(request.param)


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join))
def test_pre_token_counts_sum_to_full_text_count(tokenizer, text):
    assert sum(map(tokenizer.pieces, tokenizer.pre_tokens(text))) == tokenizer.pieces(
        text
    )


@pytest.mark.parametrize(
    ("name", "frequent_bytes"),
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 2_000),
        *((name, 1 << 20) for name in TOKENIZER_FILES),
    ],
)
def test_counts_match_reference_regardless_of_join_split(
    spark, as_if_large, monkeypatch, name, frequent_bytes
):
    monkeypatch.setattr(token_counts, "TALLY_ENTRIES", 50)
    rng = Random(0)
    texts = [None, "", " ", "ab" * 20_000, prose(rng, 80_000, "st")]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(300)]
    documents_df = with_clashing_columns(make_documents_df(spark, texts))
    counts_df = count_tokens(
        documents_df, load_tokenizer(name), frequent_bytes=frequent_bytes
    )
    filled_texts = [text or "" for text in texts]
    byte_counts = [len(text.encode()) for text in filled_texts]
    assert collect_sorted(counts_df) == list(
        zip(range(len(texts)), byte_counts, reference_token_counts(name, filled_texts))
    )


def test_rows_with_null_or_duplicate_ids_are_counted_separately(spark):
    documents_df = make_df(
        spark, "doc_id long, text string", [(None, "a b"), (1, "c d e"), (1, "c d e")]
    )
    counts_df = count_tokens(
        documents_df, load_tokenizer(TOKENIZER_FILES[0]), frequent_bytes=0
    )
    assert collect_sorted(counts_df) == [(None, 3, 2), (1, 5, 3), (1, 5, 3)]


def test_rejects_tokenizer_with_prepend_normalizer(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_text()
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "marked.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="pre-token by pre-token"):
        load_tokenizer("marked.json", str(tmp_path))
