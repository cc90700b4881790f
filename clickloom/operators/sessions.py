"""Sessions: a profile's events split wherever the gap to the previous
event exceeds the inactivity limit (30 minutes by default).

Events are rows with a profile and an event_time, each event_id taken once
from its first delivery.  A profile's events are ordered by event_time then
event_id; a gap equal to the limit stays in the session.

Skew-safe plan.  A window partitioned by profile alone would put a profile
that sends a third of all rows into one task.  Instead every window runs
per (profile, time bucket), one hour by default:

1. inside a bucket, ``lag``/``lead`` give each event its neighbours;
2. a per-bucket summary (first and last time, last session start seen
   inside) is small, one row per active profile-hour, so a window over it
   per profile is cheap even for the hottest profile; it carries the
   previous bucket's last time and last session start across the edge;
3. the summary joins back on (profile, bucket), which is how the events
   are already partitioned.

Every event ends with ``session_start`` (the session's first event_time),
``session_key`` (time and id of that first event) and ``next_time`` (the
next event's time within the same session, NULL at the end).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import json_field, utc_date
from clickloom.operators.events import event_dedup
from clickloom.operators.pageviews import URL, is_pageview
from clickloom.session import stored

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600


def session_events(raw: DataFrame) -> DataFrame:
    """Events eligible for sessions: profile and event_time present, one
    row per event_id (its first delivery), with the page-view url.

    Finding first deliveries moves whole events, and sessions read the result
    several times, so it is stored."""
    present = raw.where(F.col("profile_id").isNotNull() & F.col("event_time").isNotNull())
    events = event_dedup(present, method="window").select(
        "profile_id",
        "event_id",
        "event_time",
        "name",
        F.when(is_pageview(), json_field("properties", URL)).alias(URL),
    )
    return stored(events, "session_events")


def _session_views(raw: DataFrame, gap_seconds: int) -> DataFrame:
    """Page views with a url and the session of each, stored for several reads."""
    s = sessionize(session_events(raw), gap_seconds)
    views = s.where(is_pageview() & F.col(URL).isNotNull())
    return stored(views.select("profile_id", "_b", "_us", "event_id", URL, "session_key"), "session_views")


def sessionize(events: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add session_start, session_key and next_time to each event (see module doc)."""
    gap = gap_seconds * 1_000_000
    us = F.unix_micros("event_time")
    ev = events.withColumns(
        {"_us": us, "_b": F.floor(us / F.lit(bucket_seconds * 1_000_000))}
    ).withColumn("_key", F.struct(F.col("event_time"), F.col("event_id")))

    inb = Window.partitionBy("profile_id", "_b").orderBy("_us", "event_id")
    ev = ev.withColumns(
        {
            "_prev": F.lag("_us").over(inb),
            "_next": F.lead("_us").over(inb),
        }
    ).withColumn("_inner_start", F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > F.lit(gap)))

    summary = ev.groupBy("profile_id", "_b").agg(
        F.min("_key").alias("_first_key"),
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.max(F.when(F.col("_inner_start"), F.col("_key"))).alias("_last_inner_start"),
    )
    byb = Window.partitionBy("profile_id").orderBy("_b")
    before = byb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_first_is_start",
        F.lag("_last_us").over(byb).isNull() | ((F.col("_first_us") - F.lag("_last_us").over(byb)) > F.lit(gap)),
    ).withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_inner_start"), F.when(F.col("_first_is_start"), F.col("_first_key"))),
    ).select(
        "profile_id",
        "_b",
        "_first_key",
        "_first_is_start",
        F.last("_bucket_last_start", ignorenulls=True).over(before).alias("_carry_start"),
        F.lead("_first_us").over(byb).alias("_next_first"),
    )

    joined = ev.join(summary, ["profile_id", "_b"])
    is_start = F.col("_inner_start") | ((F.col("_key") == F.col("_first_key")) & F.col("_first_is_start"))
    running = inb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = F.coalesce(F.col("_next"), F.col("_next_first"))
    out = joined.withColumn("_is_start", is_start).withColumn(
        "session_key",
        F.coalesce(F.last(F.when(F.col("_is_start"), F.col("_key")), ignorenulls=True).over(running), F.col("_carry_start")),
    )
    return out.select(
        *events.columns,
        F.col("session_key.event_time").alias("session_start"),
        "session_key",
        F.when((nxt - F.col("_us")) <= F.lit(gap), F.timestamp_micros(nxt)).alias("next_time"),
        "_b",
        "_us",
    )


def sessions(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session: start, end, events and page-view events."""
    s = sessionize(session_events(raw), gap_seconds)
    return s.groupBy("profile_id", "session_key").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_pageview(), 1)).alias("pageviews"),
    ).drop("session_key")


def _per_session(raw: DataFrame, gap_seconds: int) -> DataFrame:
    s = sessionize(session_events(raw), gap_seconds)
    return s.groupBy("profile_id", "session_key").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_pageview(), 1)).alias("pageviews"),
        F.min_by(F.col(URL), F.when(is_pageview() & F.col(URL).isNotNull(), F.struct("event_time", "event_id"))).alias("entry_url"),
    )


def session_summary(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per UTC day of session start: sessions, mean events, mean duration
    in seconds, and bounces (a single event, a page view)."""
    per = _per_session(raw, gap_seconds)
    secs = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return per.groupBy(utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("events").alias("avg_events"),
        F.avg(secs).alias("avg_seconds"),
        F.count(F.when((F.col("events") == 1) & (F.col("pageviews") == 1), 1)).alias("bounces"),
    )


def bounce_rate(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per entry page: sessions, bounces (one page-view event) and rate."""
    per = _per_session(raw, gap_seconds).where(F.col("entry_url").isNotNull())
    return per.groupBy(F.col("entry_url").alias(URL)).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("pageviews") == 1, 1)).alias("bounces"),
    ).withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def dwell_time(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Mean seconds from a page view to the next event of its session."""
    s = sessionize(session_events(raw), gap_seconds)
    views = s.where(is_pageview() & F.col(URL).isNotNull() & F.col("next_time").isNotNull())
    secs = (F.unix_micros("next_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return views.groupBy(URL).agg(F.count(F.lit(1)).alias("views"), F.avg(secs).alias("avg_seconds"))


def page_transitions(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Counts of consecutive page-view pairs (from_url, to_url) within
    sessions, over page views with a url.

    The previous page view comes from the same bucket when there is one,
    else from the bucket summary's last page view carried forward; a pair
    counts only inside one session."""
    views = _session_views(raw, gap_seconds)
    inb = Window.partitionBy("profile_id", "_b").orderBy("_us", "event_id")
    views = views.withColumn("_prev", F.lag(F.struct(F.col(URL).alias("u"), F.col("session_key").alias("s"))).over(inb))
    last = views.groupBy("profile_id", "_b").agg(
        F.max_by(F.struct(F.col(URL).alias("u"), F.col("session_key").alias("s")), F.struct("_us", "event_id")).alias("_last")
    )
    byb = Window.partitionBy("profile_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("profile_id", "_b", F.last("_last", ignorenulls=True).over(byb).alias("_carry"))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    pairs = views.join(carry, ["profile_id", "_b"]).where(prev.isNotNull() & (prev.getField("s") == F.col("session_key")))
    return pairs.groupBy(prev.getField("u").alias("from_url"), F.col(URL).alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def page_view_paths(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Three pages viewed in a row within a session, ranked by how often.

    Overlapping paths all count, and paths that occur equally often share a
    rank.  A session can be as long as the whole history of a busy profile, so
    its views stay in their time buckets, and each bucket also gets the last
    views before it."""
    views = _session_views(raw, gap_seconds)
    inb = Window.partitionBy("profile_id", "_b").orderBy("_us", "event_id")
    byb = Window.partitionBy("profile_id").orderBy("_b")
    ends = (
        views.withColumn("_later", F.lead("_us", 2).over(inb)).where("_later IS NULL")
        .groupBy("profile_id", "_b").agg(F.collect_list(F.struct("_us", "event_id", URL, "session_key")).alias("_last"))
    )
    before = [F.coalesce(F.lag("_last", k).over(byb), F.slice("_last", 1, 0)) for k in (1, 2)]
    carried = ends.select("profile_id", "_b", F.concat(*before).alias("_before")).select("profile_id", "_b", F.inline("_before"))
    ordered = views.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)))
    back = lambda column, k: F.lag(column, k).over(inb)
    paths = ordered.select(
        "profile_id", "_own", back(URL, 2).alias("page_1"), back(URL, 1).alias("page_2"), F.col(URL).alias("page_3"),
        (back("session_key", 2) == F.col("session_key")).alias("_same"),
    ).where("_own AND _same")

    pages = ["page_1", "page_2", "page_3"]
    counted = (
        paths.groupBy(*pages, "profile_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*pages).agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("profiles"))
    )
    # Many paths occur equally often, so the ranks come from a short list of counts.
    more = Window.orderBy(F.desc("occurrences")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("occurrences").agg(F.count(F.lit(1)).alias("n")).select(
        "occurrences", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("rank")
    )
    return counted.join(F.broadcast(ranks), "occurrences").select("rank", *pages, "occurrences", "profiles")


# DuckDB statements stating what the session reports return: a plain window
# over each whole profile, used to test the bucketed plan above.
_SESSIONIZED_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY received_at, event_time NULLS LAST, profile_id NULLS LAST, name NULLS LAST,
               properties NULLS LAST, anonymous_id NULLS LAST, channel NULLS LAST) AS rn
    FROM raw_events WHERE profile_id IS NOT NULL AND event_time IS NOT NULL) AS x
  WHERE rn = 1),
u AS (
  SELECT *, CASE WHEN name = 'pageview' THEN json_extract_string(
      CASE WHEN json_valid(properties) THEN properties
           WHEN json_valid(replace(properties, '''', '"')) THEN replace(properties, '''', '"')
           WHEN json_valid(regexp_extract(properties, '^\\s*(\\{.*\\})', 1))
                THEN regexp_extract(properties, '^\\s*(\\{.*\\})', 1) END, '$.pageUrl') END AS pageUrl
  FROM d),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st,
            lead(event_time) OVER w AS nxt
  FROM u WINDOW w AS (PARTITION BY profile_id ORDER BY event_time, event_id)),
s AS (
  SELECT *, sum(st) OVER (PARTITION BY profile_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM g)
"""

_PER_SESSION_SQL = _SESSIONIZED_SQL + """,
p AS (
  SELECT profile_id, sid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
         count(*) FILTER (WHERE name = 'pageview') AS pageviews,
         arg_min(pageUrl, (event_time, event_id)) FILTER (WHERE name = 'pageview' AND pageUrl IS NOT NULL) AS entry_url
  FROM s GROUP BY profile_id, sid)
"""

SESSIONS_SQL = _PER_SESSION_SQL + """
SELECT profile_id, session_start, session_end, events, pageviews FROM p
"""

SESSION_SUMMARY_SQL = _PER_SESSION_SQL + """
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, avg(events) AS avg_events,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_seconds,
       count(*) FILTER (WHERE events = 1 AND pageviews = 1) AS bounces
FROM p GROUP BY 1
"""

BOUNCE_RATE_SQL = _PER_SESSION_SQL + """
SELECT entry_url AS pageUrl, count(*) AS sessions, count(*) FILTER (WHERE pageviews = 1) AS bounces,
       count(*) FILTER (WHERE pageviews = 1) / count(*) AS bounce_rate
FROM p WHERE entry_url IS NOT NULL GROUP BY 1
"""

DWELL_TIME_SQL = _SESSIONIZED_SQL + """,
n AS (SELECT *, lead(sid) OVER (PARTITION BY profile_id ORDER BY event_time, event_id) AS nsid FROM s)
SELECT pageUrl, count(*) AS views, avg((epoch_us(nxt) - epoch_us(event_time)) / 1000000.0) AS avg_seconds
FROM n WHERE name = 'pageview' AND pageUrl IS NOT NULL AND nsid = sid GROUP BY pageUrl
"""

PAGE_TRANSITIONS_SQL = _SESSIONIZED_SQL + """,
v AS (SELECT profile_id, sid, pageUrl,
             lag(pageUrl) OVER (PARTITION BY profile_id, sid ORDER BY event_time, event_id) AS prev
      FROM s WHERE name = 'pageview' AND pageUrl IS NOT NULL)
SELECT prev AS from_url, pageUrl AS to_url, count(*) AS transitions FROM v WHERE prev IS NOT NULL GROUP BY 1, 2
"""

PAGE_VIEW_PATHS_SQL = _SESSIONIZED_SQL + """,
v AS (
  SELECT profile_id, lag(pageUrl, 2) OVER w AS page_1, lag(pageUrl) OVER w AS page_2, pageUrl AS page_3, row_number() OVER w AS place
  FROM s WHERE name = 'pageview' AND pageUrl IS NOT NULL
  WINDOW w AS (PARTITION BY profile_id, sid ORDER BY event_time, event_id))
SELECT rank() OVER (ORDER BY count(*) DESC) AS rank, page_1, page_2, page_3, count(*) AS occurrences,
       count(DISTINCT profile_id) AS profiles
FROM v WHERE place > 2 GROUP BY page_1, page_2, page_3
"""
