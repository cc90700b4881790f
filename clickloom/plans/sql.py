"""Run Spark SQL over named tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import bind_tables


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame | str] | Iterable[tuple[str, DataFrame | str]] = (),
) -> DataFrame:
    """Bind ``tables`` as views, then run one SQL statement over them.

    The text goes to Spark untouched (joins, windows, CTEs, grouping sets
    and every built-in function are available).  A trailing semicolon is
    accepted; a second statement is not.  DataFrames are never passed as
    ``spark.sql`` keyword arguments, since that turns on brace formatting and
    breaks SQL holding JSON literals.
    """
    bind_tables(spark, tables)
    return spark.sql(text)


def load_sql_file(path: str | Path) -> str:
    """Read a statement from a file (UTF-8)."""
    return Path(path).read_text(encoding="utf-8")


def run_sql_file(
    spark: SparkSession,
    path: str | Path,
    tables: Mapping[str, DataFrame | str] | Iterable[tuple[str, DataFrame | str]] = (),
) -> DataFrame:
    """:func:`run_sql` with the statement read from ``path``."""
    return run_sql(spark, load_sql_file(path), tables)


def bundled_sql(name: str) -> str:
    """Text of a statement shipped with the package (``plans/sql/<name>``)."""
    return resources.files("clickloom.plans").joinpath("sql", name).read_text(encoding="utf-8")


def bundled_sql_path(name: str) -> str:
    return str(resources.files("clickloom.plans").joinpath("sql", name))
