"""Vectorized processing of text columns in size-bounded chunks of whole texts."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

CHUNK_BYTES = 1 << 20

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of sanitized text in an Arrow UDF, returning one value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return apply_in_chunks(sanitize_text(text))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts.take(np.arange(start, end))


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase ASCII letters and split on runs of whitespace and the ASCII ``separators``."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    *layout_buffers, data_buffer = texts.buffers()
    buffers = [
        *layout_buffers,
        pa.py_buffer(bytes(data_buffer or b"").translate(translation_table)),
    ]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    return encode_words(pc.ascii_split_whitespace(normalized))


def split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of letters and combining marks, in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]+", " ")
    words = split_words(cleaned, NOT_ALPHABETIC)
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.codes], words.offsets
    )


def encode_words(word_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode one list of words per text, dropping empty strings."""
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    offsets = np.r_[0, np.cumsum(is_non_empty)][word_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
