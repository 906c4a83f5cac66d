"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file reads the tables registered as views under their own names
(``shop_orders``, ``export_lines``, ...) and returns the job's columns. The test suite
runs them in DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None when the job has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
