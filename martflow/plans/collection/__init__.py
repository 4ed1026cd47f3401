"""Jobs that plan the collector's requests and report on collection failures."""

from martflow.plans.collection.film_requests import (
    detail_refresh_queue,
    failed_request_log,
    harvest_to_requests,
    pending_film_requests,
)
from martflow.plans.collection.health import arrival_lateness, service_outages
from martflow.plans.collection.page_requests import (
    list_harvest_resume,
    oversized_listings,
    page_request_plan,
)

__all__ = [
    "arrival_lateness",
    "detail_refresh_queue",
    "failed_request_log",
    "harvest_to_requests",
    "list_harvest_resume",
    "oversized_listings",
    "page_request_plan",
    "pending_film_requests",
    "service_outages",
]
