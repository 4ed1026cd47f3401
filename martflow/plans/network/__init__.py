"""Graph jobs: co-star network analysis and entity resolution for duplicate films."""

from martflow.plans.network.casts import (
    actor_separation,
    collaboration_communities,
    costar_pairs,
    person_influence,
    similar_films_by_cast,
)
from martflow.plans.network.identity import film_identity_clusters

__all__ = [
    "actor_separation",
    "collaboration_communities",
    "costar_pairs",
    "film_identity_clusters",
    "person_influence",
    "similar_films_by_cast",
]
