"""Helpers for building small test corpora. All words, languages and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random
from types import ModuleType

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from martflow.llm.groups import with_tiles
from tests.inputs import make_df

SYLLABLES = {
    "ka": "ka ko ku ta to na mi shi ra".split(),
    "st": "st sch ung ber ein ach lich ö tz".split(),
    "ζε": "ζε λα μο πι σου θα ρε να κι".split(),
}

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = """
    id size count label weight score row key cell block list found matches result sketch taken
    epoch pieces fingerprint host path rule verdict features draw bytes vector space
""".split()


def prose(random: Random, words: int, language: str = "ka") -> str:
    """Generate random words of one to four syllables, so some are frequent and most are rare."""
    syllables = SYLLABLES[language]
    tokens = (
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    )
    return " ".join(tokens)


def replace_random_words(random: Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new random tokens."""
    words = text.split()
    for index in random.sample(range(len(words)), num_replacements):
        words[index] = f"x{random.getrandbits(40)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def make_labels_df(
    spark: SparkSession, labels: Sequence[int | str | None]
) -> DataFrame:
    label_type = "string" if any(isinstance(label, str) for label in labels) else "int"
    return make_df(spark, f"doc_id long, label {label_type}", enumerate(labels))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in INTERNAL_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("?")))


def evaluate_on_texts(
    spark: SparkSession, struct_col: Column, texts: Iterable[str | None]
) -> list[dict]:
    """Evaluate a struct expression on the ``text`` column and return results in input order."""
    result_df = with_clashing_columns(make_documents_df(spark, texts)).select(
        "doc_id", struct_col.alias("value")
    )
    return result_df.toArrow().sort_by("doc_id")["value"].to_pylist()


def spy_on_tile_row_counts(
    operator_module: ModuleType, monkeypatch: pytest.MonkeyPatch
) -> list[int]:
    """Patch ``with_tiles`` and return a list that records the output row count of each call."""
    row_counts = []

    def with_tiles_spy(members: DataFrame, load: Column) -> DataFrame:
        row_counts.append((tiled_df := with_tiles(members, load)).count())
        return tiled_df

    monkeypatch.setattr(operator_module, "with_tiles", with_tiles_spy)
    return row_counts


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
