"""Page sets stored by earlier runs: latest version, changes, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import composite_key
from clickloom.operators.pageviews import FLAG, GROUP, PAGE_SETS_SQL as _SETS


def latest_stored_sets(stored: DataFrame) -> DataFrame:
    """Per (profile_id, flag) group, NULLs equal, its row with the greatest
    stored_at.  A group has one row per kept run, so the window is small."""
    w = Window.partitionBy(*GROUP).orderBy(F.col("stored_at").desc())
    return stored.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _null_safe_on(left: DataFrame, right: DataFrame):
    return left["profile_id"].eqNullSafe(right["profile_id"]) & left[FLAG].eqNullSafe(right[FLAG])


def page_set_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per group present on either side with different sets: urls gained
    (in ``current`` only) and lost (in the latest stored set only)."""
    old = latest_stored_sets(stored).select(
        F.col("profile_id").alias("o_pid"), F.col(FLAG).alias("o_flag"), F.col("page_set").alias("old")
    )
    new = current.select(
        F.col("profile_id").alias("n_pid"), F.col(FLAG).alias("n_flag"), F.col("page_set").alias("new")
    )
    joined = old.join(
        new,
        old["o_pid"].eqNullSafe(new["n_pid"]) & old["o_flag"].eqNullSafe(new["n_flag"]),
        "full",
    )
    empty = F.array().cast("array<string>")
    o = F.coalesce(F.col("old"), empty)
    n = F.coalesce(F.col("new"), empty)
    return (
        joined.select(
            F.when(F.col("new").isNotNull(), F.col("n_pid")).otherwise(F.col("o_pid")).alias("profile_id"),
            F.when(F.col("new").isNotNull(), F.col("n_flag")).otherwise(F.col("o_flag")).alias(FLAG),
            F.array_sort(F.array_except(n, o)).alias("added"),
            F.array_sort(F.array_except(o, n)).alias("removed"),
        )
        .where((F.size("added") > 0) | (F.size("removed") > 0))
    )


def changed_page_sets(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Groups that ``fresh`` page sets add to ``stored`` ones (one row for each
    group), with the union of both sets.  A group whose stored set already
    holds every fresh url is left out."""
    old = stored.select(F.col("profile_id").alias("o_pid"), F.col(FLAG).alias("o_flag"), F.col("page_set").alias("old"))
    same = F.col("profile_id").eqNullSafe(F.col("o_pid")) & F.col(FLAG).eqNullSafe(F.col("o_flag"))
    return (
        fresh.join(old, same, "left")
        .where(F.col("old").isNull() | (F.size(F.array_except("page_set", "old")) > 0))
        .select(*GROUP, F.when(F.col("old").isNull(), F.col("page_set")).otherwise(F.array_sort(F.array_union("old", "page_set"))).alias("page_set"))
    )


def stored_set_sizes(stored: DataFrame) -> DataFrame:
    """Composite key, set size and stored_at for every stored row."""
    return stored.select(
        composite_key("profile_id", FLAG).alias("profIsFirst"),
        F.size("page_set").cast("int").alias("size"),
        "stored_at",
    )


LATEST_PRIOR_PAGE_SETS_SQL = """
SELECT profile_id, pageIsFirstEntry, page_set, stored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id, pageIsFirstEntry ORDER BY stored_at DESC) AS rn
  FROM prior_page_sets) AS p WHERE rn = 1
"""

PROJECT_ALIAS_SQL = """
SELECT profile_id || '_' || pageIsFirstEntry AS profIsFirst, CAST(len(page_set) AS INTEGER) AS size, stored_at
FROM prior_page_sets
"""

PAGE_SET_RUNS_SQL = """
SELECT stored_at, count(*) AS groups, count(DISTINCT profile_id) AS profiles,
       CAST(sum(len(page_set)) AS BIGINT) AS total_pages, count(*) FILTER (WHERE len(page_set) = 0) AS empty_sets
FROM prior_page_sets GROUP BY stored_at
"""

_LATEST = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id, pageIsFirstEntry ORDER BY stored_at DESC) AS rn
               FROM prior_page_sets) AS p WHERE rn = 1
"""

PAGE_SET_CHANGES_SQL = f"""
WITH o AS ({_LATEST}), n AS ({_SETS})
SELECT CASE WHEN n.page_set IS NOT NULL THEN n.profile_id ELSE o.profile_id END AS profile_id,
       CASE WHEN n.page_set IS NOT NULL THEN n.pageIsFirstEntry ELSE o.pageIsFirstEntry END AS pageIsFirstEntry,
       list_sort(list_distinct(list_filter(coalesce(n.page_set, []), lambda x: NOT list_contains(coalesce(o.page_set, []), x)))) AS added,
       list_sort(list_distinct(list_filter(coalesce(o.page_set, []), lambda x: NOT list_contains(coalesce(n.page_set, []), x)))) AS removed
FROM o FULL OUTER JOIN n
  ON o.profile_id IS NOT DISTINCT FROM n.profile_id AND o.pageIsFirstEntry IS NOT DISTINCT FROM n.pageIsFirstEntry
WHERE len(list_filter(coalesce(n.page_set, []), lambda x: NOT list_contains(coalesce(o.page_set, []), x))) > 0
   OR len(list_filter(coalesce(o.page_set, []), lambda x: NOT list_contains(coalesce(n.page_set, []), x))) > 0
"""

PAGE_SETS_INCREMENTAL_SQL = f"""
WITH o AS ({_LATEST}), n AS ({_SETS})
SELECT CASE WHEN n.page_set IS NOT NULL THEN n.profile_id ELSE o.profile_id END AS profile_id,
       CASE WHEN n.page_set IS NOT NULL THEN n.pageIsFirstEntry ELSE o.pageIsFirstEntry END AS pageIsFirstEntry,
       list_sort(list_distinct(list_concat(coalesce(o.page_set, []), coalesce(n.page_set, [])))) AS page_set
FROM o FULL OUTER JOIN n
  ON o.profile_id IS NOT DISTINCT FROM n.profile_id AND o.pageIsFirstEntry IS NOT DISTINCT FROM n.pageIsFirstEntry
"""
