"""Page views, page sets and page counts.

A page view is a raw event whose ``name`` is exactly ``pageview``.  Its URL
and first-entry flag are the texts at the top-level ``pageUrl`` and
``pageIsFirstEntry`` keys of ``properties`` (see
:func:`clickloom.functions.json_field`).  Profiles, flags and URLs are
compared exactly: no trimming, case folding or Unicode normalisation.

Skew: one profile can send a third of all rows.  Every aggregation here is
laid out so that such a profile is spread over many tasks: de-duplication
shuffles on the full (profile, flag, url) triple, and only the already
distinct triples move to the per-group stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import composite_key, json_field, utc_date

PAGEVIEW = "pageview"
URL = "pageUrl"
FLAG = "pageIsFirstEntry"
GROUP = ["profile_id", FLAG]


def is_pageview(name: Column | str = "name") -> Column:
    col = F.col(name) if isinstance(name, str) else name
    return col == F.lit(PAGEVIEW)


def page_views(events: DataFrame) -> DataFrame:
    """Raw events whose name is exactly ``pageview``; all columns kept.

    The equality reaches the Parquet scan as a pushed filter."""
    return events.where(is_pageview())


def with_page_fields(events: DataFrame) -> DataFrame:
    """Add ``pageUrl`` and ``pageIsFirstEntry`` extracted from properties."""
    return events.withColumns(
        {URL: json_field("properties", URL), FLAG: json_field("properties", FLAG)}
    )


def page_view_fields(events: DataFrame, *extra: str) -> DataFrame:
    """Page views projected to profile, url, flag and ``extra`` columns."""
    cols = ["profile_id", *extra]
    return with_page_fields(page_views(events).select(*cols, "properties")).select(
        *cols, URL, FLAG
    )


def distinct_visits(events: DataFrame) -> DataFrame:
    """Distinct (profile_id, pageUrl, pageIsFirstEntry) triples of page views.

    NULLs compare equal.  The shuffle is on all three columns, so a hot
    profile's rows spread over as many tasks as it has distinct pages."""
    return page_view_fields(events).select("profile_id", URL, FLAG).distinct()


def page_sets(events: DataFrame) -> DataFrame:
    """Distinct pages each profile viewed, split by the first-entry flag.

    One row per (profile_id, pageIsFirstEntry) group of page views; NULL
    profile or flag forms its own group.  ``page_set`` holds the group's
    distinct non-NULL URLs; a group whose URLs are all NULL keeps an empty
    array.  Element order is not fixed.

    Plan: distinct triples (hash aggregate, shuffle on the triple), then a
    list per group of the already-distinct URLs.  A single ``collect_set``
    would shuffle once but would send one partial set per map task for a hot
    group to a single reducer; this way that reducer gets each URL once.
    """
    return (
        distinct_visits(events)
        .groupBy(*GROUP)
        .agg(F.array_sort(F.collect_list(URL)).alias("page_set"))
    )


def page_counts(sets: DataFrame) -> DataFrame:
    """Size of each page set under the key ``<profile_id>_<flag>``.

    One row per input row.  The key is NULL when either part is NULL, and
    keys need not be unique: (``a_b``, ``c``) and (``a``, ``b_c``) collide."""
    return sets.select(
        composite_key("profile_id", FLAG).alias("profIsFirst"),
        F.size("page_set").cast("int").alias("size"),
    )


def page_counts_direct(events: DataFrame) -> DataFrame:
    """Distinct pages per (profile, flag) group, counted without arrays."""
    return (
        distinct_visits(events)
        .groupBy(*GROUP)
        .agg(F.count(URL).alias("pages"))
    )


def daily_page_stats(events: DataFrame) -> DataFrame:
    """Distinct page-view events and profiles for each UTC day of event_time
    and url; views without a url or time are left out."""
    views = page_view_fields(events, "event_id", "event_time").where(F.col(URL).isNotNull() & F.col("event_time").isNotNull())
    return views.groupBy(utc_date("event_time").alias("day"), URL).agg(
        F.count_distinct("event_id").alias("views"), F.count_distinct("profile_id").alias("profiles")
    )


def group_collect(events: DataFrame) -> DataFrame:
    """All page URLs per (profile, flag) group, repeats kept.

    Repeats are pre-counted per (profile, flag, url) so the per-group stage
    moves one row per distinct URL, then expanded to their multiplicity.
    The resulting array itself has one element per page view of the group."""
    counted = (
        page_view_fields(events)
        .groupBy("profile_id", URL, FLAG)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy(*GROUP).agg(
        F.flatten(
            F.collect_list(F.when(F.col(URL).isNotNull(), F.array_repeat(F.col(URL), F.col("n").cast("int"))))
        ).alias("urls")
    )


# DuckDB statements stating what the page-view operators return, used to
# test them.  DuckDB rejects single-quoted JSON and text after an object,
# which Spark's reading tolerates, so the page-view relation first repairs
# those two shapes before extracting the fields.
PAGE_VIEWS_SQL = """
SELECT *,
       json_extract_string(props_json, '$.pageUrl')          AS pageUrl,
       json_extract_string(props_json, '$.pageIsFirstEntry') AS pageIsFirstEntry
FROM (
  SELECT *,
         CASE WHEN json_valid(properties) THEN properties
              WHEN json_valid(replace(properties, '''', '"')) THEN replace(properties, '''', '"')
              WHEN json_valid(regexp_extract(properties, '^\\s*(\\{.*\\})', 1))
                   THEN regexp_extract(properties, '^\\s*(\\{.*\\})', 1)
         END AS props_json
  FROM raw_events
  WHERE name = 'pageview'
) AS v
"""

DISTINCT_VISITS_SQL = f"""
SELECT DISTINCT profile_id, pageUrl, pageIsFirstEntry FROM ({PAGE_VIEWS_SQL}) AS pv
"""

PAGE_SETS_SQL = f"""
SELECT profile_id, pageIsFirstEntry,
       coalesce(list(pageUrl ORDER BY pageUrl) FILTER (WHERE pageUrl IS NOT NULL), []) AS page_set
FROM ({DISTINCT_VISITS_SQL}) AS t
GROUP BY profile_id, pageIsFirstEntry
"""

PAGE_COUNTS_SQL = f"""
SELECT profile_id || '_' || pageIsFirstEntry AS profIsFirst, CAST(len(page_set) AS INTEGER) AS size
FROM ({PAGE_SETS_SQL}) AS s
"""

PAGE_COUNTS_DIRECT_SQL = f"""
SELECT profile_id, pageIsFirstEntry, count(pageUrl) AS pages
FROM ({DISTINCT_VISITS_SQL}) AS t
GROUP BY profile_id, pageIsFirstEntry
"""

DAILY_PAGE_STATS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, pageUrl, count(DISTINCT event_id) AS views, count(DISTINCT profile_id) AS profiles
FROM ({PAGE_VIEWS_SQL}) AS pv WHERE pageUrl IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

GROUP_COLLECT_SQL = f"""
SELECT profile_id, pageIsFirstEntry,
       coalesce(list(pageUrl ORDER BY pageUrl) FILTER (WHERE pageUrl IS NOT NULL), []) AS urls
FROM ({PAGE_VIEWS_SQL}) AS pv
GROUP BY profile_id, pageIsFirstEntry
"""

FILTER_EVENTS_SQL = "SELECT * FROM raw_events WHERE name = 'pageview'"
