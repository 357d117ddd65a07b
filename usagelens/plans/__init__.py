"""The named jobs.  Each takes (spark, data_dir) plus keyword parameters.

``data_dir`` is a folder holding the Parquet tables (app_events,
usage_hourly, registrations, funnel_steps, ...).  Jobs that write tables
take output folders; when none is given they use a fresh folder below the
shared ``spark.checkpoint.dir``.  Timestamps in results are UTC wall-clock
values.

Several jobs have a DuckDB statement stating the same result in SQL; see
``duckdb_sql``.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str | None:
    """SQL (DuckDB dialect) computing the same result as job ``name``, if written."""
    path = resources.files("usagelens.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def duckdb_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    folder = resources.files("usagelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
