"""Idempotent jobs that apply newly ingested data to stored tables."""

from martflow.plans.refresh.credits import credit_bridge_merge
from martflow.plans.refresh.details import film_details_upsert
from martflow.plans.refresh.film_list import film_list_merge
from martflow.plans.refresh.mart import film_mart_incremental
from martflow.plans.refresh.purge import withdrawn_film_purge
from martflow.plans.refresh.registered import registered_lake_refresh

__all__ = [
    "credit_bridge_merge",
    "film_details_upsert",
    "film_list_merge",
    "film_mart_incremental",
    "registered_lake_refresh",
    "withdrawn_film_purge",
]
