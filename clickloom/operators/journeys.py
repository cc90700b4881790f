"""Profile journeys: funnel, weekly retention, first campaign touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import json_field, utc_week_start

FUNNEL = ["pageview", "click", "signup", "purchase"]


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("profile_id").isNotNull() & F.col("event_time").isNotNull())


def conversion_funnel(events: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Profiles reaching each funnel step in order.

    Step 1 is reached at a profile's earliest event of the first kind; step
    k+1 at its earliest event of the next kind at or after the time step k
    was reached.  Each step is one join of that kind's events with the
    previous step's per-profile time (one row per profile) and a min; AQE
    broadcasts the per-profile side when its runtime size is small."""
    steps = steps or FUNNEL
    timed = _timed(events).select("profile_id", "name", "event_time")
    reached = (
        timed.where(F.col("name") == steps[0])
        .groupBy("profile_id")
        .agg(F.min("event_time").alias("t1"))
    )
    for i, step in enumerate(steps[1:], start=2):
        prev = reached.select("profile_id", F.col(f"t{i - 1}").alias("_t")).where(F.col("_t").isNotNull())
        hit = (
            timed.where(F.col("name") == step)
            .join(prev, "profile_id")
            .where(F.col("event_time") >= F.col("_t"))
            .groupBy("profile_id")
            .agg(F.min("event_time").alias(f"t{i}"))
        )
        reached = reached.join(hit, "profile_id", "left")
    counts = reached.agg(*[F.count(f"t{i}").alias(f"c{i}") for i in range(1, len(steps) + 1)])
    stack = ", ".join(f"{i}, '{s}', c{i}" for i, s in enumerate(steps, start=1))
    return counts.select(
        F.expr(f"stack({len(steps)}, {stack}) AS (step, step_name, profiles)")
    ).select(F.col("step").cast("int"), "step_name", F.coalesce(F.col("profiles"), F.lit(0)).cast("bigint").alias("profiles"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Cohort (week of first activity, Monday UTC) by week offset: active
    cohort profiles and cohort size."""
    active = (
        _timed(events)
        .select("profile_id", utc_week_start("event_time").alias("week"))
        .distinct()
    )
    cohort = active.groupBy("profile_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "profile_id")
    return (
        joined.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("profiles"))
        .join(sizes, "cohort_week")
    )


def campaign_first_touch(events: DataFrame) -> DataFrame:
    """Each profile's first event (by event_time, then event_id) carrying a
    non-empty utm_source, any event kind."""
    touches = _timed(events).select(
        "profile_id", "event_id", "event_time", json_field("properties", "utm_source").alias("utm_source")
    ).where(F.col("utm_source").isNotNull() & (F.col("utm_source") != ""))
    first = touches.groupBy("profile_id").agg(
        F.min_by(F.struct("utm_source", "event_time"), F.struct("event_time", "event_id")).alias("f")
    )
    return first.select("profile_id", F.col("f.utm_source").alias("utm_source"), F.col("f.event_time").alias("touched_at"))


CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT profile_id, name, event_time FROM raw_events WHERE profile_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT profile_id, min(event_time) AS t FROM e WHERE name = 'pageview' GROUP BY 1),
s2 AS (SELECT e.profile_id, min(e.event_time) AS t FROM e JOIN s1 USING (profile_id) WHERE name = 'click' AND e.event_time >= s1.t GROUP BY 1),
s3 AS (SELECT e.profile_id, min(e.event_time) AS t FROM e JOIN s2 USING (profile_id) WHERE name = 'signup' AND e.event_time >= s2.t GROUP BY 1),
s4 AS (SELECT e.profile_id, min(e.event_time) AS t FROM e JOIN s3 USING (profile_id) WHERE name = 'purchase' AND e.event_time >= s3.t GROUP BY 1)
SELECT 1 AS step, 'pageview' AS step_name, (SELECT count(*) FROM s1) AS profiles
UNION ALL SELECT 2, 'click', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'signup', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT profile_id, CAST(date_trunc('week', event_time) AS DATE) AS week
           FROM raw_events WHERE profile_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT profile_id, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       count(*) AS profiles, s.cohort_size
FROM a JOIN c USING (profile_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

CAMPAIGN_FIRST_TOUCH_SQL = """
WITH t AS (
  SELECT profile_id, event_id, event_time, json_extract_string(
      CASE WHEN json_valid(properties) THEN properties
           WHEN json_valid(replace(properties, '''', '"')) THEN replace(properties, '''', '"')
           WHEN json_valid(regexp_extract(properties, '^\\s*(\\{.*\\})', 1))
                THEN regexp_extract(properties, '^\\s*(\\{.*\\})', 1) END, '$.utm_source') AS utm_source
  FROM raw_events WHERE profile_id IS NOT NULL AND event_time IS NOT NULL)
SELECT profile_id, arg_min(utm_source, (event_time, event_id)) AS utm_source, min(event_time) AS touched_at
FROM t WHERE utm_source IS NOT NULL AND utm_source <> '' GROUP BY profile_id
"""
