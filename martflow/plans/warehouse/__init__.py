"""Jobs that build and publish the dimensional model."""

from martflow.plans.warehouse.availability import availability_fact, provider_dimension
from martflow.plans.warehouse.build import lake_full_build
from martflow.plans.warehouse.export import film_document_export
from martflow.plans.warehouse.genres import genre_bridge, genres_per_film
from martflow.plans.warehouse.history import availability_snapshots, film_history
from martflow.plans.warehouse.mart import film_leads_all, film_mart, mart_step_counts
from martflow.plans.warehouse.people import credit_bridge, person_dimension
from martflow.plans.warehouse.prices import price_history
from martflow.plans.warehouse.studios import principal_studio_view, studio_dimension

__all__ = [
    "availability_fact",
    "availability_snapshots",
    "credit_bridge",
    "film_document_export",
    "film_history",
    "film_leads_all",
    "film_mart",
    "genre_bridge",
    "genres_per_film",
    "lake_full_build",
    "mart_step_counts",
    "person_dimension",
    "price_history",
    "principal_studio_view",
    "provider_dimension",
    "studio_dimension",
]
