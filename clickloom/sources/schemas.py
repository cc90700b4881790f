"""Declared schemas of the clickstream tables.

Reading with a declared schema skips inference, keeps types stable when a
dataset is empty or partitioned, and makes a drifted file fail loudly at the
scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("properties", T.StringType()),
    ]
)

PROFILE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

SITE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
        T.StructField("is_landing", T.BooleanType()),
    ]
)

PAGE_SETS = T.StructType(
    [
        T.StructField("profile_id", T.StringType()),
        T.StructField("pageIsFirstEntry", T.StringType()),
        T.StructField("page_set", T.ArrayType(T.StringType(), True)),
    ]
)

PRIOR_PAGE_SETS = T.StructType(
    PAGE_SETS.fields + [T.StructField("stored_at", T.TimestampType())]
)

PAGE_STATS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("pageUrl", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("profiles", T.LongType()),
    ]
)

KV_RECORDS = T.StructType(
    [
        T.StructField("store_key", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType(), True)),
        T.StructField("written_at", T.TimestampType()),
    ]
)

PROFILE_LABELS = T.StructType(
    [
        T.StructField("profile_id", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_events": RAW_EVENTS,
    "profile_updates": PROFILE_UPDATES,
    "site_pages": SITE_PAGES,
    "prior_page_sets": PRIOR_PAGE_SETS,
    "kv_records": KV_RECORDS,
    "profile_labels": PROFILE_LABELS,
}
