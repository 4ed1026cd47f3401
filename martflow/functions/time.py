"""Time expressions that don't depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import window


def time_bucket_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of each timestamp's tumbling window. Rows with a null timestamp are dropped.

    ``date_trunc`` would convert to the session time zone and shift times in a daylight-saving gap.
    """
    return window(time_col, f"{duration // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
