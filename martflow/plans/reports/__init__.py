"""Read-only analytical reports over the model."""

from martflow.plans.reports.awards import (
    ambiguous_award_titles,
    award_match_by_year,
    award_title_near_match,
    person_awards,
)
from martflow.plans.reports.catalogue import (
    approx_provider_people,
    catalogue_cube,
    provider_top_films,
)
from martflow.plans.reports.genres import (
    approx_genre_quantiles,
    genre_affinity,
    genre_year_trends,
)
from martflow.plans.reports.harvests import (
    availability_spells,
    catalogue_churn,
    popularity_movers,
    provider_moves,
)
from martflow.plans.reports.makers import (
    director_lead_partnerships,
    director_records,
    studio_returns,
)
from martflow.plans.reports.providers import (
    provider_overlap,
    provider_scorecard,
    subscription_bundles,
)

__all__ = [
    "ambiguous_award_titles",
    "approx_genre_quantiles",
    "approx_provider_people",
    "availability_spells",
    "award_match_by_year",
    "award_title_near_match",
    "catalogue_churn",
    "catalogue_cube",
    "director_lead_partnerships",
    "director_records",
    "genre_affinity",
    "genre_year_trends",
    "person_awards",
    "popularity_movers",
    "provider_moves",
    "provider_overlap",
    "provider_scorecard",
    "provider_top_films",
    "studio_returns",
    "subscription_bundles",
]
