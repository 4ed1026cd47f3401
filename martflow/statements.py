"""Equivalent SQL for each exact job, used as a readable specification and a cross-check.

Each statement is stored next to its job as ``<job>.sql``. It runs on DuckDB against views named
after the input tables, and may use the shared CTEs in ``model/definitions.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the complete SQL statement for a job, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql" if package else None
    if sql_file is None or not sql_file.is_file():
        return None
    return prepend_definitions(sql_file.read_text(encoding="utf-8"))


def prepend_definitions(statement: str) -> str:
    """Prepend the model's shared CTEs to a SQL statement."""
    shared_ctes = (resources.files("martflow.model") / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{statement}\n)"
