"""Job runs over a folder of tables.

Each function runs one job or sink over the tables in ``tables_dir``,
writes below a fresh folder in the session's shared folder
(``spark.checkpoint.dir``), and returns what the target holds afterwards,
read back, so the write itself is what is checked.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions import utc_date
from clickloom.operators import kv as kvops
from clickloom.operators import pageviews as pv
from clickloom.operators.pageviews import PAGE_SETS_SQL as PV_PAGE_SETS_SQL, PAGE_VIEWS_SQL
from clickloom.operators.facts import PAGE_VIEW_FACTS
from clickloom.operators.profiles import STATE_COLUMNS
from clickloom.operators.stored_sets import latest_stored_sets
from clickloom.plans.jobs import (
    ParquetTarget,
    pageview_publish as publish_job,
    read_page_sets,
    read_page_stats,
    run_job,
    store_page_sets,
    store_page_view_facts,
    update_page_stats,
    upsert_current_state,
    upsert_page_sets,
)
from clickloom.plans.sql import bundled_sql, bundled_sql_path, run_sql
from clickloom.session import run_dir
from clickloom.sinks import buckets
from clickloom.sinks.kv import TableStore, publish
from clickloom.sinks.parquet import write_parquet
from clickloom.sources import read_parquet, read_table
from clickloom.sources.parquet import table_path
from clickloom.sources.schemas import PAGE_SETS, PRIOR_PAGE_SETS, PROFILE_UPDATES, RAW_EVENTS

CLICKSTREAM_TABLES = ["raw_events", "profile_updates", "site_pages", "prior_page_sets", "kv_records", "profile_labels"]


def page_sets_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one as a job: page sets stored as one Parquet file, read back."""
    out = run_dir(spark, "page_sets")
    events = read_table(spark, tables_dir, "raw_events")
    store_page_sets(events, ParquetTarget(out), sources=[table_path(tables_dir, "raw_events")])
    return read_page_sets(spark, out)


def result_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row count a page-set write reports, as a one-row table."""
    out = run_dir(spark, "page_sets_count")
    rep = store_page_sets(read_table(spark, tables_dir, "raw_events"), ParquetTarget(out))
    return spark.createDataFrame([(rep.rows,)], "rows bigint")


def pageview_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-stage job into a fresh store; returns the records published."""
    root = run_dir(spark, "pageview_publish")
    store = TableStore(f"{root}/store")
    publish_job(
        spark,
        read_table(spark, tables_dir, "raw_events"),
        ParquetTarget(f"{root}/page_sets"),
        store,
        sources=[table_path(tables_dir, "raw_events")],
    )
    return store.read(spark).select(F.col("store_key").alias("key"), "fields")


def _store_of_records(spark: SparkSession, tables_dir: str) -> TableStore:
    """A store of its own that holds the records of kv_records."""
    store = TableStore(f"{run_dir(spark, 'kv')}/store")
    store.write(read_table(spark, tables_dir, "kv_records"))
    return store


def _page_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kvops.kv_records(pv.page_counts(pv.page_sets(read_table(spark, tables_dir, "raw_events"))), "pageview", "profIsFirst")


def kv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page counts added to a store holding kv_records; whole store after."""
    store = _store_of_records(spark, tables_dir)
    publish(_page_count_records(spark, tables_dir), store, "pageview", mode="append")
    return store.read(spark).select("store_key", "fields")


def kv_overwrite_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page counts in place of the 'pageview' records of such a store."""
    store = _store_of_records(spark, tables_dir)
    publish(_page_count_records(spark, tables_dir), store, "pageview")
    return store.read(spark).select("store_key", "fields")


def kv_publish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records sent, skipped and deleted by an overwrite of the 'pageview'
    records of such a store, as a stored table."""
    report = publish(_page_count_records(spark, tables_dir), _store_of_records(spark, tables_dir), "pageview")
    path = run_dir(spark, "kv_report")
    write_parquet(spark.createDataFrame([(report.sent, report.skipped, report.deleted)], "sent bigint, skipped bigint, deleted bigint"), path)
    return read_parquet(spark, path)


def kv_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a publish of page counts in each save mode, always from
    the records of kv_records."""
    records = _page_count_records(spark, tables_dir)
    after = []
    for mode in ("overwrite", "append", "ignore", "error"):
        store = _store_of_records(spark, tables_dir)
        try:
            publish(records, store, "pageview", mode=mode)
        except FileExistsError:
            if mode != "error":
                raise
        after.append(store.read(spark).select(F.lit(mode).alias("mode"), "store_key", "fields"))
    return reduce(DataFrame.union, after)


def etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic job: the six clickstream tables bound by path, the
    section-audience statement from its file, one Parquet file out."""
    out = run_dir(spark, "etl_job")
    sources = {name: table_path(tables_dir, name) for name in CLICKSTREAM_TABLES}
    run_job(spark, sources, bundled_sql_path("section_audience.sql"), ParquetTarget(out))
    return read_parquet(spark, out)


def parquet_sink_compact(spark: SparkSession, tables_dir: str, num_files: int = 8) -> DataFrame:
    """Raw events rewritten as exactly ``num_files`` Parquet files."""
    out = run_dir(spark, "compact")
    write_parquet(read_table(spark, tables_dir, "raw_events"), out, num_files=num_files, merge_parts=True)
    return read_parquet(spark, out, RAW_EVENTS)


def parquet_sink_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events stored in event_date=/channel= folders, read back."""
    out = run_dir(spark, "partitioned")
    events = read_table(spark, tables_dir, "raw_events").withColumn("event_date", utc_date("received_at"))
    write_parquet(events, out, partition_by=("event_date", "channel"))
    schema = T.StructType(RAW_EVENTS.fields + [T.StructField("event_date", T.DateType())])
    return read_parquet(spark, out, schema).select(*schema.fieldNames())


def parquet_sink_save_modes(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """The earliest stored run written first, then the latest in ``mode``."""
    out = run_dir(spark, "save_modes")
    prior = read_table(spark, tables_dir, "prior_page_sets")
    first = prior.where(F.col("stored_at") == prior.select(F.min("stored_at")).scalar())
    last = prior.where(F.col("stored_at") == prior.select(F.max("stored_at")).scalar())
    write_parquet(first, out, mode="overwrite", num_files=None)
    write_parquet(last, out, mode=mode, num_files=None)
    return read_parquet(spark, out, PRIOR_PAGE_SETS)


def parquet_sink_skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page sets, then overwrite with an empty result: the first
    output stays because the empty run writes nothing."""
    out = run_dir(spark, "skip_empty")
    events = read_table(spark, tables_dir, "raw_events")
    store_page_sets(events, ParquetTarget(out))
    second = store_page_sets(events.where(F.col("profile_id") == ""), ParquetTarget(out))
    if second.written or second.path is not None:
        raise RuntimeError("an empty result must not be written")
    return read_page_sets(spark, out)


def snapshot_page_sets(
    spark: SparkSession,
    tables_dir: str,
    run_time: dt.datetime = dt.datetime(2026, 12, 1, 8, 30, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Page sets stored under the run minute's folder, read back with the
    folder name in ``snapshot``."""
    out = run_dir(spark, "snapshots")
    rep = store_page_sets(
        read_table(spark, tables_dir, "raw_events"),
        ParquetTarget(out, snapshot=True, run_time=run_time),
    )
    name = rep.path.rsplit("/", 1)[-1] if rep.path else None
    return read_parquet(spark, rep.path or out, PAGE_SETS).select(F.lit(name).alias("snapshot"), *PAGE_SETS.fieldNames())


def source_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value snapshot bound as ``store``, queried by that name."""
    kv = read_table(spark, tables_dir, "kv_records")
    return run_sql(
        spark,
        "SELECT store_key, fields FROM store WHERE startswith(store_key, 'pageview:')",
        [("store", kv.limit(0)), ("store", kv)],
    )


def multi_source_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views by reviewed bot verdict and catalog match, from three
    tables bound under their names."""
    tables = {n: read_table(spark, tables_dir, n) for n in ["raw_events", "profile_labels", "site_pages"]}
    return run_sql(spark, bundled_sql("views_by_bot_and_catalog.sql"), tables)


def cte_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run: groups, profiles, total pages and empty sets."""
    return run_sql(spark, bundled_sql("page_set_runs.sql"), {"prior_page_sets": read_table(spark, tables_dir, "prior_page_sets")})


def event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw events; returns the clean rows stored by date."""
    from clickloom.plans.ingest import ingest_events, read_clean

    out = run_dir(spark, "ingest")
    ingest_events(spark, table_path(tables_dir, "raw_events"), out)
    return read_clean(spark, out)


def page_sets_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page sets (the latest run of each group in prior_page_sets)
    upserted with page views from raw_events; returns the merged table."""
    path = f"{run_dir(spark, 'page_sets')}/table"
    buckets.upsert(spark, path, latest_stored_sets(read_table(spark, tables_dir, "prior_page_sets")), pv.GROUP)
    upsert_page_sets(spark, path, read_table(spark, tables_dir, "raw_events"))
    return buckets.read_table(spark, path, PRIOR_PAGE_SETS).select(*PAGE_SETS.fieldNames())


def profile_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """profile_updates merged into an empty current-state table, read back."""
    path = f"{run_dir(spark, 'current_state')}/table"
    upsert_current_state(spark, path, read_table(spark, tables_dir, "profile_updates"))
    return buckets.read_table(spark, path, PROFILE_UPDATES).select(*STATE_COLUMNS)


def page_view_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-view fact table, stored by date and read back."""
    path = f"{run_dir(spark, 'facts')}/page_views"
    tables = [read_table(spark, tables_dir, name) for name in ("raw_events", "site_pages", "profile_updates")]
    store_page_view_facts(spark, path, *tables, sources=[table_path(tables_dir, "raw_events")])
    return read_parquet(spark, path, PAGE_VIEW_FACTS).select(*PAGE_VIEW_FACTS.fieldNames())


def page_stats_backfill(
    spark: SparkSession,
    tables_dir: str,
    second_run: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Daily page statistics after two runs: one over what was received before
    ``second_run``, and one over the rest."""
    path = f"{run_dir(spark, 'page_stats')}/table"
    events = read_table(spark, tables_dir, "raw_events")
    update_page_stats(spark, path, events.where(F.col("received_at") < F.lit(second_run)))
    update_page_stats(spark, path, events, since=second_run)
    return read_page_stats(spark, path)


# DuckDB statements stating what the job runs above return, used to test them.
SAVE_MODES_APPEND_SQL = """
SELECT * FROM prior_page_sets WHERE stored_at = (SELECT min(stored_at) FROM prior_page_sets)
UNION ALL
SELECT * FROM prior_page_sets WHERE stored_at = (SELECT max(stored_at) FROM prior_page_sets)
"""

SNAPSHOT_PAGE_SETS_SQL = f"SELECT '202612010830' AS snapshot, * FROM ({PV_PAGE_SETS_SQL}) AS s"

PARTITIONED_EVENTS_SQL = "SELECT *, CAST(received_at AS DATE) AS event_date FROM raw_events"

VIEWS_BY_BOT_AND_CATALOG_SQL = f"""
SELECT l.is_bot, c.page_url IS NOT NULL AS in_catalog, count(*) AS views
FROM ({PAGE_VIEWS_SQL}) AS v
LEFT JOIN profile_labels l ON v.profile_id = l.profile_id
LEFT JOIN (SELECT DISTINCT page_url FROM site_pages) AS c ON v.pageUrl = c.page_url
GROUP BY 1, 2
"""
