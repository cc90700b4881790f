"""Parquet sources and named-table binding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickloom.sources.schemas import SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory (partition folders become columns).

    With ``schema`` the scan uses it instead of inferring one from footers.
    Filters and projections applied later are pushed into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, with its declared schema when
    one is known and ``declared`` is true."""
    schema = SCHEMAS.get(name) if declared else None
    return read_parquet(spark, table_path(tables_dir, name), schema)


def bind_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | str] | Iterable[tuple[str, DataFrame | str]],
) -> dict[str, DataFrame]:
    """Make each dataset queryable under its name, in the given order.

    A value is a DataFrame or a Parquet path.  Binding a name again replaces
    the earlier view, so with repeated names the last one wins; binding stops
    at the first source that fails to load.  Views are session-scoped: a job
    that needs isolation from concurrent jobs runs on ``spark.newSession()``.
    """
    items = tables.items() if isinstance(tables, Mapping) else tables
    bound: dict[str, DataFrame] = {}
    for name, source in items:
        df = read_parquet(spark, source) if isinstance(source, str) else source
        df.createOrReplaceTempView(name)
        bound[name] = df
    return bound
