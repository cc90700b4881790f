"""Where results go: Parquet datasets and key-value stores."""

from clickloom.sinks.parquet import WriteReport, write_parquet

__all__ = ["WriteReport", "write_parquet"]
