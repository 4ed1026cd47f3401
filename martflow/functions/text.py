"""Parse numbers, dates and titles from free text. Malformed input yields null, not an error.

Patterns end in ``\\z`` because ``$`` would also accept a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``, otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def four_digit_year(text: Column) -> Column:
    """Parse a year written as exactly four ASCII digits."""
    return cast_if_matches(text, "[0-9]{4}", "int")


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return cast_if_matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def empty_as_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def normalised_title(title: Column) -> Column:
    """Lowercase and trim a title and collapse repeated spaces. Accents are preserved."""
    return trim(regexp_replace(lower(title), " +", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving their order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
