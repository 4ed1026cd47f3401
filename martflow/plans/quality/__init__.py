"""Data quality jobs that validate ingested data before downstream use."""

from martflow.plans.quality.coverage import listed_title_mismatches, source_coverage
from martflow.plans.quality.details import (
    detail_completeness_profile,
    detail_copy_conflicts,
    film_details_validation,
)
from martflow.plans.quality.drift import response_field_inventory
from martflow.plans.quality.listings import (
    film_list_lookup,
    list_count_reconciliation,
    paging_repeats,
)

__all__ = [
    "detail_completeness_profile",
    "detail_copy_conflicts",
    "film_details_validation",
    "film_list_lookup",
    "list_count_reconciliation",
    "listed_title_mismatches",
    "paging_repeats",
    "response_field_inventory",
    "source_coverage",
]
