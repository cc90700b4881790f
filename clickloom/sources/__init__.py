"""Where data comes from: Parquet datasets, their declared schemas, and
binding them under table names for SQL."""

from clickloom.sources.parquet import bind_tables, read_parquet, read_table
from clickloom.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "bind_tables", "read_parquet", "read_table"]
