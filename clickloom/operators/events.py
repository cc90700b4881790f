"""Event-level reports: delivery de-duplication, volumes, lateness and
property-text quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import json_literal, strict_json_object, utc_date, utc_floor
from clickloom.operators.pageviews import FLAG, PAGE_VIEWS_SQL, URL, is_pageview, page_view_fields

EVENT_COLUMNS = [
    "event_id",
    "received_at",
    "event_time",
    "profile_id",
    "anonymous_id",
    "name",
    "channel",
    "properties",
]


def first_delivery_key() -> Column:
    """Ordering key of the delivery kept for an event: earliest
    received_at, then event_time, profile_id, name, properties, then the
    remaining columns, each NULL last (a NULL flag sorts before each value),
    text in code-point order (Spark compares UTF-8 bytes)."""
    parts = [F.col("received_at")]
    for c in ["event_time", "profile_id", "name", "properties", "anonymous_id", "channel"]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def event_dedup(events: DataFrame, method: str = "aggregate") -> DataFrame:
    """One row per event_id: its first delivery (see :func:`first_delivery_key`).

    ``aggregate`` (``min_by`` per id) lets the map side drop exact copies
    that arrive together before the shuffle; ``window`` (rank 1 per id)
    sorts once and streams the rows on, which is cheaper when the next
    step re-partitions anyway.  Both shuffle on event_id, which has only a
    few deliveries per id, so no partition is hot."""
    cols = events.columns
    if method == "window":
        w = Window.partitionBy("event_id").orderBy(first_delivery_key())
        return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if method != "aggregate":
        raise ValueError(f"unknown method {method!r}")
    return events.groupBy("event_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != "event_id"]), first_delivery_key()).alias("_d")
    ).select(*[F.col("event_id") if c == "event_id" else F.col(f"_d.{c}").alias(c) for c in cols])


def event_name_counts(events: DataFrame) -> DataFrame:
    """Rows, distinct events and distinct profiles per exact event name."""
    return events.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("profile_id").alias("profiles"),
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Per UTC date of event_time: rows, rows received more than an hour
    late, rows received before their event_time, and the largest whole
    number of seconds of delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        events.where(F.col("event_time").isNotNull())
        .select(utc_date("event_time").alias("day"), delay_us.alias("_d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_d") > F.lit(3600 * 1_000_000), 1)).alias("late_rows"),
            F.count(F.when(F.col("_d") < 0, 1)).alias("early_rows"),
            F.max(F.when(F.col("_d") > 0, F.floor(F.col("_d") / F.lit(1_000_000)))).cast("bigint").alias("max_delay_seconds"),
        )
    )


def hourly_pageviews(events: DataFrame) -> DataFrame:
    """Distinct page-view events and profiles per UTC hour of event_time."""
    return (
        events.where(is_pageview() & F.col("event_time").isNotNull())
        .select(utc_floor("event_time", 3600).alias("hour_start"), "event_id", "profile_id")
        .groupBy("hour_start")
        .agg(
            F.count_distinct("event_id").alias("pageviews"),
            F.count_distinct("profile_id").alias("profiles"),
        )
    )


def daily_active_profiles(events: DataFrame) -> DataFrame:
    """Distinct active and page-viewing profiles per UTC day.

    Two aggregation steps instead of two distinct counts: first one row per
    (day, profile) with a page-view flag, then counts per day."""
    per_profile = (
        events.where(F.col("event_time").isNotNull() & F.col("profile_id").isNotNull())
        .select(utc_date("event_time").alias("day"), "profile_id", is_pageview().alias("_pv"))
        .groupBy("day", "profile_id")
        .agg(F.max(F.col("_pv").cast("int")).alias("_viewed"))
    )
    return per_profile.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_profiles"),
        F.sum("_viewed").cast("bigint").alias("viewing_profiles"),
    )


def hot_profiles(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Profiles sending more than ``share`` of all raw rows.

    The total is a scalar subquery, run once and inlined; rows per profile
    come from a partially aggregated count, so the hot profiles themselves
    cost no more than any other."""
    total = events.select(F.count(F.lit(1))).scalar()
    per_profile = events.where(F.col("profile_id").isNotNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_profile.where(F.col("rows") > F.lit(share) * total).select(
        "profile_id", "rows", (F.col("rows") / total).alias("share")
    )


def with_json_check(events: DataFrame) -> DataFrame:
    """Add ``_json`` = :func:`strict_json_object` of properties."""
    return events.withColumn("_json", strict_json_object("properties"))


def malformed_properties(events: DataFrame) -> DataFrame:
    """Rows whose non-NULL properties text is not exactly one strict JSON
    object (surrounding white space allowed)."""
    return (
        with_json_check(events.where(F.col("properties").isNotNull()))
        .where(~F.col("_json.is_object"))
        .select(*EVENT_COLUMNS)
    )


def property_key_inventory(events: DataFrame) -> DataFrame:
    """Top-level keys of strictly valid JSON objects: rows holding each key
    and rows where its first value is JSON null."""
    checked = with_json_check(events.select("properties").where(F.col("properties").isNotNull()))
    keys = checked.where(F.col("_json.is_object")).select(
        F.explode(F.arrays_zip(F.col("_json.keys").alias("k"), F.col("_json.null_first").alias("n"))).alias("kv")
    )
    return keys.groupBy(F.col("kv.k").alias("json_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("kv.n"), 1)).alias("null_rows"),
    )


KNOWN_PROPERTIES = [URL, FLAG, "referrer", "utm_source", "durationMs"]


def json_extract(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """event_id plus one text column per known property key."""
    keys = keys or KNOWN_PROPERTIES
    return events.select("event_id", *[json_literal("properties", k).alias(k) for k in keys])


def flag_value_counts(events: DataFrame) -> DataFrame:
    """Page-view rows and distinct profiles per first-entry flag text."""
    return page_view_fields(events).groupBy(FLAG).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("profile_id").alias("profiles"),
    )


EVENT_DEDUP_SQL = """
SELECT event_id, received_at, event_time, profile_id, anonymous_id, name, channel, properties
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, event_time NULLS LAST, profile_id NULLS LAST, name NULLS LAST,
             properties NULLS LAST, anonymous_id NULLS LAST, channel NULLS LAST) AS rn
  FROM raw_events) AS r
WHERE rn = 1
"""

EVENT_NAME_COUNTS_SQL = """
SELECT name, count(*) AS rows, count(DISTINCT event_id) AS events, count(DISTINCT profile_id) AS profiles
FROM raw_events GROUP BY name
"""

LATE_EVENT_REPORT_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE received_at < event_time) AS early_rows,
       max(CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT))
         FILTER (WHERE received_at > event_time) AS max_delay_seconds
FROM raw_events WHERE event_time IS NOT NULL GROUP BY 1
"""

HOURLY_PAGEVIEWS_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, count(DISTINCT event_id) AS pageviews,
       count(DISTINCT profile_id) AS profiles
FROM raw_events WHERE name = 'pageview' AND event_time IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_PROFILES_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT profile_id) AS active_profiles,
       count(DISTINCT profile_id) FILTER (WHERE name = 'pageview') AS viewing_profiles
FROM raw_events WHERE event_time IS NOT NULL AND profile_id IS NOT NULL GROUP BY 1
"""

HOT_PROFILES_SQL = """
SELECT profile_id, count(*) AS rows, count(*) / (SELECT count(*) FROM raw_events) AS share
FROM raw_events WHERE profile_id IS NOT NULL GROUP BY profile_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM raw_events)
"""

JSON_EXTRACT_SQL = """
SELECT event_id,
       json_extract_string(j, '$.pageUrl') AS pageUrl,
       json_extract_string(j, '$.pageIsFirstEntry') AS pageIsFirstEntry,
       json_extract_string(j, '$.referrer') AS referrer,
       json_extract_string(j, '$.utm_source') AS utm_source,
       json_extract_string(j, '$.durationMs') AS durationMs
FROM (
  SELECT event_id,
         CASE WHEN json_valid(properties) THEN properties
              WHEN json_valid(replace(properties, '''', '"')) THEN replace(properties, '''', '"')
              WHEN json_valid(regexp_extract(properties, '^\\s*(\\{.*\\})', 1))
                   THEN regexp_extract(properties, '^\\s*(\\{.*\\})', 1)
         END AS j
  FROM raw_events) AS r
"""


_STRICT_OBJECT = "json_valid(properties) AND CASE WHEN json_valid(properties) THEN json_type(properties) = 'OBJECT' ELSE false END"

MALFORMED_PROPERTIES_SQL = f"""
SELECT * FROM raw_events WHERE properties IS NOT NULL AND NOT ({_STRICT_OBJECT})
"""

PROPERTY_KEY_INVENTORY_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS rid, properties FROM raw_events
           WHERE properties IS NOT NULL AND {_STRICT_OBJECT}),
k AS (SELECT DISTINCT rid, properties, unnest(json_keys(properties)) AS json_key FROM v)
SELECT json_key, count(*) AS rows,
       count(*) FILTER (WHERE json_type(properties, '$."' || json_key || '"') = 'NULL') AS null_rows
FROM k GROUP BY json_key
"""

FLAG_VALUE_COUNTS_SQL = f"""
SELECT pageIsFirstEntry, count(*) AS rows, count(DISTINCT profile_id) AS profiles
FROM ({PAGE_VIEWS_SQL}) AS pv GROUP BY pageIsFirstEntry
"""
