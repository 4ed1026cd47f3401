"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from martflow import streaming
from martflow.plans import (
    collection,
    landing,
    learning,
    network,
    quality,
    refresh,
    reports,
    warehouse,
)

JOB_MODULES = (
    collection,
    landing,
    warehouse,
    refresh,
    quality,
    reports,
    network,
    learning,
    streaming,
)

JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
