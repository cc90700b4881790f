"""Profile attributes over time: current state, validity intervals, and
attaching the attributes valid at an event's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import utc_date
from clickloom.operators.asof import attach_nearest
from clickloom.operators.joins import small_enough
from clickloom.operators.pageviews import URL, is_pageview, with_page_fields

ATTRS = ["country", "plan", "locale"]
STATE_COLUMNS = ["profile_id", "update_id", "updated_at", *ATTRS]


def current_state(updates: DataFrame) -> DataFrame:
    """Latest update of each profile: greatest updated_at, then update_id.

    Arrival order is irrelevant."""
    latest = updates.groupBy("profile_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]]),
            F.struct("updated_at", "update_id"),
        ).alias("s")
    )
    return latest.select("profile_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def newer_states(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Latest updates of profiles that ``stored`` (one row for each profile)
    lacks or knows only from an earlier one."""
    order = F.struct("updated_at", "update_id")
    held = stored.select(F.col("profile_id").alias("_pid"), order.alias("_held"))
    latest = current_state(updates).join(held, F.col("profile_id").eqNullSafe(F.col("_pid")), "left")
    return latest.where(F.col("_held").isNull() | (order > F.col("_held"))).select(*STATE_COLUMNS)


def history_intervals(updates: DataFrame) -> DataFrame:
    """One row per update with ``valid_from`` (its updated_at), ``valid_to``
    (the next update's updated_at, NULL for the last) and ``is_current``.

    Updates of a profile are ordered by updated_at then update_id; the
    window is per profile, and a profile has few updates."""
    w = Window.partitionBy("profile_id").orderBy("updated_at", "update_id")
    nxt = F.lead(F.struct("updated_at", "update_id")).over(w)
    return updates.select(
        "update_id",
        "profile_id",
        F.col("updated_at").alias("valid_from"),
        nxt.getField("updated_at").alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *ATTRS,
    )


def events_with_profile_asof(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each page-view row with the country and plan valid at its event_time."""
    views = events.where(is_pageview()).select("event_id", "received_at", "profile_id", "event_time")
    met = attach_nearest(views, updates, "profile_id", "event_time", "updated_at", ["country", "plan"], ties=["update_id"])
    return met.select("event_id", "received_at", "profile_id", "country", "plan")


def _views_with_state(events: DataFrame, updates: DataFrame, *cols: str) -> DataFrame:
    state = current_state(updates).select(
        F.col("profile_id").alias("_pid"), *[F.col(c) for c in cols]
    )
    views = with_page_fields(events.where(is_pageview())).select("event_id", "profile_id", "channel")
    if small_enough(updates):
        state = F.broadcast(state)
    return views.join(state, F.col("profile_id") == F.col("_pid"), "left").drop("_pid")


def pageviews_by_country(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Page views and viewing profiles per current country (trimmed,
    upper-cased; NULL when unknown)."""
    joined = _views_with_state(events, updates, "country")
    return (
        joined.withColumn("country", F.upper(F.trim(F.col("country"))))
        .groupBy("country")
        .agg(
            F.count_distinct("event_id").alias("views"),
            F.count_distinct("profile_id").alias("profiles"),
        )
    )


def pageviews_segment_cube(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct page-view events by channel and current plan with every
    subtotal; ``*_all`` tell a rolled-up column from a real NULL."""
    joined = _views_with_state(events, updates, "plan")
    return joined.cube("channel", "plan").agg(
        (F.grouping("channel") == 1).alias("channel_all"),
        (F.grouping("plan") == 1).alias("plan_all"),
        F.count_distinct("event_id").alias("views"),
    ).select("channel", "plan", "channel_all", "plan_all", "views")


def profile_activity_stats(events: DataFrame) -> DataFrame:
    """Per profile: distinct events, page-view events and pages, first and
    last event_time, and distinct active UTC days."""
    rows = with_page_fields(events.where(F.col("profile_id").isNotNull())).select(
        "profile_id",
        "event_id",
        "event_time",
        F.when(is_pageview(), F.col("event_id")).alias("_pv"),
        F.when(is_pageview(), F.col(URL)).alias("_url"),
        utc_date("event_time").alias("_day"),
    )
    return rows.groupBy("profile_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("_pv").alias("pageviews"),
        F.count_distinct("_url").alias("pages"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("_day").alias("active_days"),
    )


_LATEST = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, update_id DESC) AS rn
               FROM profile_updates) AS u WHERE rn = 1
"""

PROFILE_CURRENT_STATE_SQL = f"""
SELECT profile_id, update_id, updated_at, country, plan, locale FROM ({_LATEST}) AS l
"""

PROFILE_HISTORY_SCD2_SQL = """
SELECT update_id, profile_id, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       lead(update_id) OVER w IS NULL AS is_current,
       country, plan, locale
FROM profile_updates
WINDOW w AS (PARTITION BY profile_id ORDER BY updated_at, update_id)
"""

EVENTS_WITH_PROFILE_ASOF_SQL = """
SELECT e.event_id, e.received_at, e.profile_id,
       (SELECT u.country FROM profile_updates u WHERE u.profile_id = e.profile_id AND u.updated_at <= e.event_time
        ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1) AS country,
       (SELECT u.plan FROM profile_updates u WHERE u.profile_id = e.profile_id AND u.updated_at <= e.event_time
        ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1) AS plan
FROM raw_events e WHERE e.name = 'pageview'
"""

PAGEVIEWS_BY_COUNTRY_SQL = f"""
SELECT upper(trim(l.country)) AS country, count(DISTINCT e.event_id) AS views, count(DISTINCT e.profile_id) AS profiles
FROM raw_events e LEFT JOIN ({_LATEST}) AS l ON e.profile_id = l.profile_id
WHERE e.name = 'pageview' GROUP BY 1
"""

PAGEVIEWS_SEGMENT_CUBE_SQL = f"""
SELECT e.channel, l.plan, grouping(e.channel) = 1 AS channel_all, grouping(l.plan) = 1 AS plan_all,
       count(DISTINCT e.event_id) AS views
FROM raw_events e LEFT JOIN ({_LATEST}) AS l ON e.profile_id = l.profile_id
WHERE e.name = 'pageview' GROUP BY CUBE (e.channel, l.plan)
"""

PROFILE_ACTIVITY_STATS_SQL = """
SELECT profile_id, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE name = 'pageview') AS pageviews,
       count(DISTINCT pageUrl) FILTER (WHERE name = 'pageview') AS pages,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM (SELECT *, json_extract_string(
        CASE WHEN json_valid(properties) THEN properties
             WHEN json_valid(replace(properties, '''', '"')) THEN replace(properties, '''', '"')
             WHEN json_valid(regexp_extract(properties, '^\\s*(\\{.*\\})', 1))
                  THEN regexp_extract(properties, '^\\s*(\\{.*\\})', 1) END, '$.pageUrl') AS pageUrl
      FROM raw_events) AS r
WHERE profile_id IS NOT NULL GROUP BY profile_id
"""
