"""Events of unidentified visitors, given to a profile of the same device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.asof import attach_nearest

DEVICE = "anonymous_id"


def attribute_anonymous(events: DataFrame) -> DataFrame:
    """All ``events``, those without a profile filled where their device tells.

    A row takes the profile that used its ``anonymous_id`` next, at the same
    time included, or else the one that used it last before; the smallest
    profile wins a tie.  ``attributed`` marks filled rows, which never stand for
    others.  Only the rows to fill, and the identified ones of their devices,
    are shuffled."""
    open_rows = F.col("profile_id").isNull() & F.col(DEVICE).isNotNull() & F.col("event_time").isNotNull()
    to_fill = events.where(open_rows)
    identified = events.where(F.col("profile_id").isNotNull() & F.col(DEVICE).isNotNull() & F.col("event_time").isNotNull())
    seen = identified.groupBy(DEVICE, F.col("event_time").alias("seen_at")).agg(F.min("profile_id").alias("next"))
    seen = seen.join(to_fill.select(DEVICE).distinct(), DEVICE, "left_semi")
    met = attach_nearest(to_fill, seen, DEVICE, "event_time", "seen_at", ["next"], after=True)
    met = attach_nearest(met, seen.withColumnRenamed("next", "last"), DEVICE, "event_time", "seen_at", ["last"])
    profile = F.coalesce("next", "last")
    filled = met.select(*[profile.alias(c) if c == "profile_id" else F.col(c) for c in events.columns], profile.isNotNull().alias("attributed"))
    return events.where(~open_rows).withColumn("attributed", F.lit(False)).union(filled)


# DuckDB statement stating the same with two lookups for each row.
ANONYMOUS_EVENT_ATTRIBUTION_SQL = """
WITH c AS (SELECT anonymous_id, event_time, min(profile_id) AS profile_id FROM raw_events
           WHERE anonymous_id IS NOT NULL AND profile_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT *, CASE WHEN profile_id IS NULL THEN coalesce(
      (SELECT arg_min(c.profile_id, c.event_time) FROM c WHERE c.anonymous_id = r.anonymous_id AND c.event_time >= r.event_time),
      (SELECT arg_max(c.profile_id, c.event_time) FROM c WHERE c.anonymous_id = r.anonymous_id AND c.event_time < r.event_time)) END AS found
  FROM raw_events r)
SELECT event_id, received_at, event_time, coalesce(profile_id, found) AS profile_id, anonymous_id, name, channel, properties,
       found IS NOT NULL AS attributed
FROM f
"""
