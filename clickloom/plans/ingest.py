"""Event ingest: declared schema in, clean rows by date and a quarantine out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions import strict_json_object, utc_date
from clickloom.operators.events import EVENT_COLUMNS
from clickloom.sinks.parquet import write_parquet
from clickloom.sources import read_parquet
from clickloom.sources.schemas import RAW_EVENTS

INGESTED = T.StructType(RAW_EVENTS.fields + [T.StructField("event_date", T.DateType())])
STORED = T.StructType(INGESTED.fields + [T.StructField("reason", T.StringType())])


@dataclass(frozen=True)
class IngestReport:
    rows: int
    path: str | None

    @property
    def written(self) -> bool:
        return self.path is not None


def classify(events: DataFrame) -> DataFrame:
    """Add ``status`` (``clean`` or ``quarantine``), ``reason`` and
    ``event_date`` (UTC date of received_at).  A row is clean when its
    properties text is exactly one strict JSON object."""
    checked = events.withColumn("_json", strict_json_object("properties"))
    ok = F.col("properties").isNotNull() & F.col("_json.is_object")
    return checked.select(
        *EVENT_COLUMNS,
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
        F.when(F.col("properties").isNull(), F.lit("null properties")).otherwise(F.col("_json.reason")).alias("reason"),
        utc_date("received_at").alias("event_date"),
    )


def ingest_events(spark: SparkSession, source: str, target: str) -> IngestReport:
    """Read raw events at ``source`` with the declared schema and store them
    under ``target`` in one pass: ``status=clean/event_date=...`` for valid
    rows and ``status=quarantine/event_date=...`` (with ``reason``) for the
    rest, so clean plus quarantined rows equal the input.  The strict JSON
    check runs once per row and the input is never cached.  An empty input
    writes nothing."""
    events = read_parquet(spark, source, RAW_EVENTS)
    rep = write_parquet(
        classify(events), target, partition_by=("status", "event_date"), sources=[source]
    )
    return IngestReport(rep.rows, rep.path)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """Clean rows of an ingest with their event_date."""
    return read_parquet(spark, f"{target.rstrip('/')}/status=clean", STORED).select(
        *INGESTED.fieldNames()
    )


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Quarantined rows with the reason each was rejected."""
    return read_parquet(spark, f"{target.rstrip('/')}/status=quarantine", STORED)


# DuckDB statement stating which rows an ingest keeps as clean.
CLEAN_EVENTS_SQL = """
SELECT *, CAST(received_at AS DATE) AS event_date FROM raw_events
WHERE properties IS NOT NULL AND json_valid(properties)
  AND CASE WHEN json_valid(properties) THEN json_type(properties) = 'OBJECT' ELSE false END
"""
