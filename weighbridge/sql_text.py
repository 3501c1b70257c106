"""Load the SQL files packaged alongside the jobs.

A ``{{buildings/name}}`` placeholder expands to the statement in ``plans/buildings/sql/name.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str:
    """Return the SQL equivalent of ``job``, which references the input tables by name.

    The batting queries run on both Spark and DuckDB; the others are written for DuckDB.
    """
    return _render_sql(_get_job_package(job), job.__name__)


def has_sql(job: Callable) -> bool:
    """Return whether the job has a SQL equivalent. Model fits and sketches cannot be expressed in SQL."""
    return _get_sql_path(_get_job_package(job), job.__name__).is_file()


def _get_job_package(job: Callable) -> str:
    return job.__module__.rpartition(".")[0]


def _get_sql_path(package: str, name: str):
    return files(package) / "sql" / f"{name}.sql"


def _render_sql(package: str, name: str) -> str:
    sql = _get_sql_path(package, name).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)/(\w+)\}\}",
        lambda match: "\n" + _render_sql(f"weighbridge.plans.{match[1]}", match[2]),
        sql,
    )
