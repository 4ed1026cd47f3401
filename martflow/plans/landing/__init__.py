"""Jobs that ingest raw responses and external files into the lake."""

from martflow.plans.landing.csv_tables import award_table_load, film_list_curation
from martflow.plans.landing.documents import (
    credits_dump_split,
    film_credits_landing,
    film_details_landing,
    undeclared_detail_fields,
)
from martflow.plans.landing.list_pages import (
    film_list_harvest,
    page_response_triage,
    page_results_expand,
)
from martflow.plans.landing.registration import catalog_registration
from martflow.plans.landing.response_log import response_log_compaction

__all__ = [
    "award_table_load",
    "catalog_registration",
    "credits_dump_split",
    "film_credits_landing",
    "film_details_landing",
    "film_list_curation",
    "film_list_harvest",
    "page_response_triage",
    "page_results_expand",
    "response_log_compaction",
    "undeclared_detail_fields",
]
