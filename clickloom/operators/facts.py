"""The page-view fact table: every view once, with all that reports join to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions import utc_date
from clickloom.operators.asof import attach_nearest
from clickloom.operators.events import event_dedup
from clickloom.operators.joins import small_enough
from clickloom.operators.pageviews import FLAG, PAGE_VIEWS_SQL, URL, is_pageview, with_page_fields
from clickloom.operators.sessions import sessionize
from clickloom.session import shared_dir

PAGE_VIEW_FACTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField(URL, T.StringType()),
        T.StructField(FLAG, T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("plan", T.StringType()),
    ]
)


def page_view_facts(events: DataFrame, site_pages: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each page-view event, from its first delivery.

    ``session_start`` is that of the session the view lies in, ``page_id`` and
    ``section`` come from the first catalog page with exactly its url, ``plan``
    from the profile's latest update until then.  Views without a profile or
    time have no session and no plan.

    The events are de-duplicated once, into the shared folder: sessions need
    all kinds of events, the views lacking a session are only a few of them."""
    shared_dir(events.sparkSession)
    once = event_dedup(events.select("event_id", "received_at", "event_time", "profile_id", "anonymous_id", "name", "channel", "properties"))
    # Only page views carry their properties on.
    once = once.select("event_id", "event_time", "profile_id", "name", F.when(is_pageview(), F.col("properties")).alias("properties")).checkpoint()
    timed = F.col("profile_id").isNotNull() & F.col("event_time").isNotNull()
    columns = ["event_id", "event_time", "profile_id", "properties"]
    in_sessions = sessionize(once.where(timed)).where(is_pageview()).select(*columns, "session_start")
    others = once.where(is_pageview() & ~timed).select(*columns, F.lit(None).cast("timestamp"))
    views = with_page_fields(in_sessions.union(others)).drop("properties")

    pages = site_pages.groupBy("page_url").agg(F.min_by(F.struct("page_id", "section"), "page_id").alias("page"))
    pages = F.broadcast(pages) if small_enough(site_pages) else pages
    listed = views.join(pages, F.col(URL) == F.col("page_url"), "left").select(*views.columns, "page.page_id", "page.section")
    planned = attach_nearest(listed, updates, "profile_id", "event_time", "updated_at", ["plan"], ties=["update_id"])
    return planned.withColumn("event_date", utc_date("event_time")).select(*PAGE_VIEW_FACTS.fieldNames())


PAGE_VIEW_FACTS_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY received_at, event_time NULLS LAST, profile_id NULLS LAST, name NULLS LAST,
               properties NULLS LAST, anonymous_id NULLS LAST, channel NULLS LAST) AS rn
    FROM raw_events) AS x WHERE rn = 1),
g AS (
  SELECT event_id, profile_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN event_time END AS begins
  FROM d WHERE profile_id IS NOT NULL AND event_time IS NOT NULL WINDOW w AS (PARTITION BY profile_id ORDER BY event_time, event_id)),
s AS (
  SELECT event_id, max(begins) OVER (PARTITION BY profile_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session_start FROM g),
v AS ({PAGE_VIEWS_SQL.replace("FROM raw_events", "FROM d")}),
p AS (SELECT page_url, min(page_id) AS page_id, arg_min(coalesce(section, ''), page_id) AS section FROM site_pages GROUP BY page_url)
SELECT v.event_id, CAST(v.event_time AS DATE) AS event_date, v.event_time, v.profile_id, s.session_start, v.pageUrl, v.pageIsFirstEntry,
       p.page_id, nullif(p.section, '') AS section,
       (SELECT u.plan FROM profile_updates u WHERE u.profile_id = v.profile_id AND u.updated_at <= v.event_time
        ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1) AS plan
FROM v LEFT JOIN s ON v.event_id = s.event_id LEFT JOIN p ON v.pageUrl = p.page_url
"""
