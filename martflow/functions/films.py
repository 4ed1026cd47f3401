"""Column expressions that derive film attributes from details and credits documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, get, substring, when

from martflow.functions.lists import (
    all_matching_values,
    null_safe_concat,
    first_matching_value,
    sorted_distinct,
)
from martflow.functions.text import four_digit_year

# Field values the catalogue service uses to identify the lead actor and director in film credits.
LEAD_FILTER = {"order": 0}
DIRECTOR_FILTER = {"department": "Directing", "job": "Director"}

CREDIT_TYPES = ("cast", "crew")


def primary_studio() -> Column:
    """Return the first production company's name, with no fallback if that name is missing."""
    return get("production_companies.name", 0)


def genre_names() -> Column:
    """Return the film's sorted, distinct genre names, or an empty array if it has none."""
    return sorted_distinct("genres.name")


def release_year_text() -> Column:
    """Return the first four characters of the release date without validating them."""
    return substring("release_date", 1, 4)


def release_year() -> Column:
    """Return the release year, or null if the release date doesn't start with four digits."""
    return four_digit_year(release_year_text())


def rating() -> Column:
    """Return the average vote, or null if there are no votes (the service reports 0 for these)."""
    return when(col("vote_count") > 0, col("vote_average"))


def positive_or_null(col_name: str) -> Column:
    """Replace 0 (unknown) and negative values with null in a column such as budget or revenue."""
    return when(col(col_name) > 0, col(col_name))


def first_lead(field: str = "name") -> Column:
    """Return ``field`` from the first top-billed cast entry."""
    return first_matching_value("cast", field, LEAD_FILTER)


def first_director(field: str = "name") -> Column:
    """Return ``field`` from the first director's crew entry."""
    return first_matching_value("crew", field, DIRECTOR_FILTER)


def lead_names() -> Column:
    """Return the names of all top-billed cast entries in array order, including nulls."""
    return all_matching_values("cast", "name", LEAD_FILTER)


def director_ids() -> Column:
    """Return the distinct ids of all directors."""
    return sorted_distinct(all_matching_values("crew", "id", DIRECTOR_FILTER))


def all_credit_values(field: str) -> Column:
    """Return ``field`` from all cast entries followed by all crew entries, as one array."""
    return null_safe_concat(*(f"{credit_type}.{field}" for credit_type in CREDIT_TYPES))
