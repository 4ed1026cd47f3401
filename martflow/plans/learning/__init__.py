"""Jobs that train models on film data with Spark MLlib."""

from martflow.plans.learning.awards import award_win_prediction
from martflow.plans.learning.genres import genre_prediction
from martflow.plans.learning.revenue import revenue_estimation
from martflow.plans.learning.segments import film_segments
from martflow.plans.learning.themes import synopsis_themes

__all__ = [
    "award_win_prediction",
    "film_segments",
    "genre_prediction",
    "revenue_estimation",
    "synopsis_themes",
]
