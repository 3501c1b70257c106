"""Spark SQL access to the batting dataset."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from weighbridge.sources.files import Folder
from weighbridge.sources.outputs import Output
from weighbridge.sources.schemas import BATTING
from weighbridge.sources.tables import read_table
from weighbridge.sql_text import get_job_sql
from weighbridge.workspace import shared_folder

_ROWS_PER_SEASON_SQL = """
    SELECT yearid, count(*) AS n_rows, count(playerid) AS n_named FROM IDENTIFIER(:name) GROUP BY yearid
"""


def batting_sql_text(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query against ``batting``. The default query returns totals by league and season.

    ``parameters`` binds named markers such as ``:year``. ``batting`` is a CTE scoped to this query,
    so session views are unaffected and non-query statements fail to parse.
    """
    query = (
        (sql or get_job_sql(batting_sql_text))
        .strip()
        .rstrip(";")
        .replace("{", "{{")
        .replace("}", "}}")
    )
    return spark.sql(
        f"WITH batting AS (SELECT * FROM {{records}}) (\n{query}\n)",
        args=dict(parameters or {}),
        records=read_table(spark, data_dir, BATTING),
    )


def answer_by_sql(spark: SparkSession, data_dir: str, job: Callable) -> DataFrame:
    """Run the SQL equivalent of a standard batting job instead of its DataFrame implementation."""
    return batting_sql_text(spark, data_dir, get_job_sql(job))


def batting_table_name(spark: SparkSession, directory: str) -> str:
    """Return the default table name for a source or output directory: ``batting_<directory name>_<URI hash>``."""
    uri = Folder(spark, directory).uri()
    slug = re.sub("[^a-z0-9]+", "_", uri.rsplit("/", 1)[1].lower())[:60]
    return f"batting_{slug}_{hashlib.sha256(uri.encode()).hexdigest()[:10]}"


def batting_sql_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Materialize the batting data once as a catalog table and query its row counts per season.

    ``name`` defaults to :func:`batting_table_name` of ``output_dir``, falling back to ``data_dir``,
    so reruns reuse the table and different sources do not collide. The table is registered only after
    the write completes. An existing table with the same name but a different location is never replaced.
    """
    default_name = batting_table_name(spark, output_dir or data_dir)
    name = name or default_name
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
        raise ValueError(f"{name!r} is not a plain table name")
    if name == default_name and spark.catalog.tableExists(name):
        return spark.sql(_ROWS_PER_SEASON_SQL, args={"name": name})
    output = Output(
        spark, output_dir or f"{shared_folder(spark)}/{default_name}", "batting_table"
    )
    path = output.build_once(
        lambda path: read_table(spark, data_dir, BATTING).write.parquet(path)
    )
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", BATTING.schema)
    location = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
    )
    if location is None or not location.data_type.endswith(path.rsplit("/", 1)[1]):
        raise ValueError(f"table {name} already exists over other files")
    return spark.sql(_ROWS_PER_SEASON_SQL, args={"name": name})
