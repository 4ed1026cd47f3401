"""Streaming jobs that incrementally update tables as responses arrive.

Late data is always processed, so no job uses a watermark. State is stored in tables rather than
on executors, and each micro-batch writes only the affected keys.

Each job is called like a batch job: it processes the available files and returns the table.
Calling it again with the same ``target`` resumes from its checkpoint.
"""

from martflow.streaming.availability import stream_availability
from martflow.streaming.collector import stream_request_health, stream_retry_sessions
from martflow.streaming.films import stream_current_details, stream_film_mart
from martflow.streaming.overdue import stream_credits_overdue

__all__ = [
    "stream_availability",
    "stream_credits_overdue",
    "stream_current_details",
    "stream_film_mart",
    "stream_request_health",
    "stream_retry_sessions",
]
