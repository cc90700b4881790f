"""Page-level reports: reach, top pages, catalog matching, referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import json_field, normalized_url, plain_url, referrer_host
from clickloom.operators.joins import small_enough
from clickloom.operators.pageviews import FLAG, PAGE_VIEWS_SQL as _PV, URL, page_view_fields


def _viewed(events: DataFrame, *extra: str) -> DataFrame:
    """Page views with a non-NULL url."""
    return page_view_fields(events, *extra).where(F.col(URL).isNotNull())


def page_reach(events: DataFrame) -> DataFrame:
    """Distinct profiles and distinct events per (url, flag)."""
    return _viewed(events, "event_id").groupBy(URL, FLAG).agg(
        F.count_distinct("profile_id").alias("profiles"),
        F.count_distinct("event_id").alias("views"),
    )


def _top(df: DataFrame, measure: str, n: int) -> DataFrame:
    """First ``n`` rows by ``measure`` desc then url asc, ranked 1..n.

    ``orderBy().limit()`` plans a per-partition top-n and a merge of at most
    ``n`` rows per partition; the rank is numbered over those ``n`` rows."""
    top = df.orderBy(F.col(measure).desc(), F.col(URL).asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col(URL).asc())
    return top.select(F.row_number().over(w).alias("rank"), URL, measure)


def top_pages(events: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` urls by distinct page-view events."""
    views = _viewed(events, "event_id").groupBy(URL).agg(F.count_distinct("event_id").alias("views"))
    return _top(views, "views", n)


def first_entry_pages(events: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` urls by distinct profiles viewing them on first entry."""
    firsts = _viewed(events).where(
        (F.col(FLAG) == F.lit("true")) & F.col("profile_id").isNotNull()
    )
    reach = firsts.groupBy(URL).agg(F.count_distinct("profile_id").alias("profiles"))
    return _top(reach, "profiles", n)


def _catalog_urls(site_pages: DataFrame, *cols: str) -> DataFrame:
    """Distinct catalog urls (with ``cols``), broadcast when the catalog
    table itself passes the size check."""
    urls = site_pages.select("page_url", *cols).distinct()
    return F.broadcast(urls) if small_enough(site_pages) else urls


def pages_by_section(events: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Page views and matched pages per catalog section (exact url match).

    A url listed under two sections counts in each; listed twice in one
    section it counts once."""
    catalog = _catalog_urls(site_pages, "section")
    matched = _viewed(events, "event_id").join(catalog, F.col(URL) == F.col("page_url"))
    return matched.groupBy("section").agg(
        F.count_distinct("event_id").alias("views"),
        F.count_distinct(URL).alias("pages"),
    )


def unknown_pages(events: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Viewed urls missing from the catalog, with distinct events and profiles."""
    catalog = _catalog_urls(site_pages)
    unknown = _viewed(events, "event_id").join(catalog, F.col(URL) == F.col("page_url"), "left_anti")
    return unknown.groupBy(URL).agg(
        F.count_distinct("event_id").alias("views"),
        F.count_distinct("profile_id").alias("profiles"),
    )


def unviewed_catalog_pages(events: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Catalog rows whose url no page view reached.

    The viewed urls are first cut down to those in the catalog (a semi join
    against the small catalog), so the anti join at the end pairs two
    catalog-sized tables instead of shuffling every viewed url."""
    small = small_enough(site_pages)
    catalog = site_pages.select("page_url").distinct()
    catalog = F.broadcast(catalog) if small else catalog
    reached = (
        _viewed(events)
        .select(URL)
        .join(catalog, F.col(URL) == F.col("page_url"), "left_semi")
        .distinct()
    )
    # ``reached`` holds catalog urls only, so the catalog's size bounds it.
    reached = F.broadcast(reached) if small else reached
    return site_pages.join(reached, F.col("page_url") == F.col(URL), "left_anti").select(
        "page_id", "page_url", "section"
    )


def referrer_domains(events: DataFrame) -> DataFrame:
    """Distinct page-view events and profiles per lower-cased referrer host."""
    views = page_view_fields(events, "event_id", "properties")
    hosts = views.select(
        "event_id",
        "profile_id",
        referrer_host(json_field("properties", "referrer")).alias("host"),
    ).where(F.col("host").isNotNull())
    return hosts.groupBy("host").agg(
        F.count_distinct("event_id").alias("views"),
        F.count_distinct("profile_id").alias("profiles"),
    )


def url_case_variants(events: DataFrame) -> DataFrame:
    """Groups of viewed urls equal after trimming, NFC and lower-casing.

    Normalisation runs once per distinct url.  Groups are counted with a
    window over the distinct urls, not a join on the normalised text, so
    no filter on the helper's output can be pushed below the de-duplication
    and make it run once per event; only urls of groups with two or more
    variants are joined back to their events, on the url itself."""
    views = _viewed(events, "event_id").select(URL, "event_id")
    urls = views.select(URL).distinct().withColumn("norm_url", normalized_url(URL))
    members = (
        urls.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("norm_url")))
        .where(F.col("_n") >= 2)
        .select(URL, "norm_url")
    )
    return (
        views.join(members, URL)
        .groupBy("norm_url")
        .agg(
            F.count_distinct(URL).alias("variants"),
            F.count_distinct("event_id").alias("views"),
        )
    )


def page_url_resolution(events: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Catalog page of every viewed url, with its distinct views.

    ``match`` is ``exact`` if a catalog url equals the viewed one, else
    ``plain`` if both have the same plain form (see
    :func:`clickloom.functions.plain_url`), else ``none``.  The smallest
    ``page_id`` that matches in this way is given.  Plain forms are computed
    once for each distinct url: views are counted by url first."""
    views = _viewed(events, "event_id").groupBy(URL).agg(F.count_distinct("event_id").alias("views"))
    exact = site_pages.groupBy("page_url").agg(F.min("page_id").alias("exact_id"))
    plain = exact.select(plain_url("page_url").alias("catalog_form"), "exact_id").groupBy("catalog_form").agg(F.min("exact_id").alias("plain_id"))
    if small_enough(site_pages):
        exact, plain = F.broadcast(exact), F.broadcast(plain)
    met = (
        views.join(exact, F.col(URL) == F.col("page_url"), "left")
        .withColumn("form", plain_url(URL))
        .join(plain, F.col("form") == F.col("catalog_form"), "left")
    )
    match = F.when(F.col("exact_id").isNotNull(), "exact").when(F.col("plain_id").isNotNull(), "plain").otherwise("none")
    return met.select(URL, match.alias("match"), F.coalesce("exact_id", "plain_id").alias("page_id"), "views")


def first_entry_conflicts(events: DataFrame) -> DataFrame:
    """(profile, url) pairs seen with flag 'true' and with flag 'false'."""
    views = _viewed(events, "event_id").where(
        F.col("profile_id").isNotNull() & F.col(FLAG).isin("true", "false")
    )
    counts = views.groupBy("profile_id", URL).agg(
        F.count_distinct(F.when(F.col(FLAG) == "true", F.col("event_id"))).alias("true_views"),
        F.count_distinct(F.when(F.col(FLAG) == "false", F.col("event_id"))).alias("false_views"),
    )
    return counts.where((F.col("true_views") > 0) & (F.col("false_views") > 0))


def pages_per_profile(events: DataFrame) -> DataFrame:
    """Distinct non-NULL urls per non-NULL profile, ignoring the flag."""
    return (
        _viewed(events)
        .where(F.col("profile_id").isNotNull())
        .select("profile_id", URL)
        .distinct()
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pages_per_profile_quantiles(events: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 and max of pages per profile.

    Works on the histogram of ``n`` (one row per distinct value), whose
    running total gives each value's rank; the histogram is as small as the
    number of distinct page counts, not the number of profiles."""
    hist = pages_per_profile(events).groupBy("n").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select("n", F.sum("c").over(w).alias("cum"), F.sum("c").over(Window.partitionBy()).alias("total"))

    def pct(p: int):
        return F.min(F.when(F.col("cum") * F.lit(100) >= F.col("total") * F.lit(p), F.col("n")))

    return ranked.agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("profiles"),
        pct(50).cast("bigint").alias("p50"),
        pct(90).cast("bigint").alias("p90"),
        pct(99).cast("bigint").alias("p99"),
        F.max("n").cast("bigint").alias("max_pages"),
    )


# DuckDB statements stating what the page reports return, used to test them.

_REF = """json_extract_string(props_json, '$.referrer')"""

PAGE_REACH_SQL = f"""
SELECT pageUrl, pageIsFirstEntry, count(DISTINCT profile_id) AS profiles, count(DISTINCT event_id) AS views
FROM ({_PV}) AS pv WHERE pageUrl IS NOT NULL GROUP BY pageUrl, pageIsFirstEntry
"""

TOP_PAGES_SQL = f"""
WITH v AS (SELECT pageUrl, count(DISTINCT event_id) AS views FROM ({_PV}) AS pv
           WHERE pageUrl IS NOT NULL GROUP BY pageUrl)
SELECT CAST(row_number() OVER (ORDER BY views DESC, pageUrl) AS INTEGER) AS rank, pageUrl, views
FROM v ORDER BY views DESC, pageUrl LIMIT 20
"""

FIRST_ENTRY_PAGES_SQL = f"""
WITH v AS (SELECT pageUrl, count(DISTINCT profile_id) AS profiles FROM ({_PV}) AS pv
           WHERE pageUrl IS NOT NULL AND profile_id IS NOT NULL AND pageIsFirstEntry = 'true'
           GROUP BY pageUrl)
SELECT CAST(row_number() OVER (ORDER BY profiles DESC, pageUrl) AS INTEGER) AS rank, pageUrl, profiles
FROM v ORDER BY profiles DESC, pageUrl LIMIT 20
"""

PAGES_BY_SECTION_SQL = f"""
SELECT s.section, count(DISTINCT pv.event_id) AS views, count(DISTINCT pv.pageUrl) AS pages
FROM ({_PV}) AS pv JOIN (SELECT DISTINCT page_url, section FROM site_pages) AS s ON pv.pageUrl = s.page_url
GROUP BY s.section
"""

UNKNOWN_PAGES_SQL = f"""
SELECT pageUrl, count(DISTINCT event_id) AS views, count(DISTINCT profile_id) AS profiles
FROM ({_PV}) AS pv
WHERE pageUrl IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_pages s WHERE s.page_url = pv.pageUrl)
GROUP BY pageUrl
"""

UNVIEWED_CATALOG_PAGES_SQL = f"""
SELECT page_id, page_url, section FROM site_pages s
WHERE NOT EXISTS (SELECT 1 FROM ({_PV}) AS pv WHERE pv.pageUrl = s.page_url)
"""

REFERRER_DOMAINS_SQL = f"""
SELECT lower(regexp_extract({_REF}, '^.*?://([^/?]*)', 1)) AS host,
       count(DISTINCT event_id) AS views, count(DISTINCT profile_id) AS profiles
FROM ({_PV}) AS pv WHERE strpos({_REF}, '://') > 0 GROUP BY 1
"""

_PLAIN = """lower(nfc_normalize(CASE WHEN trim(regexp_replace({0}, '(?s)[?#].*$', ''), ' ') = '/' THEN '/'
  ELSE regexp_replace(trim(regexp_replace({0}, '(?s)[?#].*$', ''), ' '), '/$', '') END))"""

PAGE_URL_RESOLUTION_SQL = f"""
WITH v AS (SELECT pageUrl, count(DISTINCT event_id) AS views FROM ({_PV}) AS pv WHERE pageUrl IS NOT NULL GROUP BY pageUrl),
f AS (SELECT {_PLAIN.format("page_url")} AS form, min(page_id) AS page_id FROM site_pages GROUP BY 1),
e AS (SELECT page_url, min(page_id) AS page_id FROM site_pages GROUP BY 1)
SELECT v.pageUrl, CASE WHEN e.page_id IS NOT NULL THEN 'exact' WHEN f.page_id IS NOT NULL THEN 'plain' ELSE 'none' END AS match,
       coalesce(e.page_id, f.page_id) AS page_id, views
FROM v LEFT JOIN e ON v.pageUrl = e.page_url LEFT JOIN f ON {_PLAIN.format("v.pageUrl")} = f.form
"""

URL_CASE_VARIANTS_SQL = f"""
WITH v AS (SELECT pageUrl, event_id FROM ({_PV}) AS pv WHERE pageUrl IS NOT NULL),
     n AS (SELECT pageUrl, lower(nfc_normalize(trim(pageUrl, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))) AS norm_url
           FROM (SELECT DISTINCT pageUrl FROM v) AS d)
SELECT norm_url, count(DISTINCT v.pageUrl) AS variants, count(DISTINCT event_id) AS views
FROM v JOIN n USING (pageUrl) GROUP BY norm_url HAVING count(DISTINCT v.pageUrl) >= 2
"""

FIRST_ENTRY_CONFLICTS_SQL = f"""
SELECT profile_id, pageUrl,
       count(DISTINCT event_id) FILTER (WHERE pageIsFirstEntry = 'true') AS true_views,
       count(DISTINCT event_id) FILTER (WHERE pageIsFirstEntry = 'false') AS false_views
FROM ({_PV}) AS pv WHERE profile_id IS NOT NULL AND pageUrl IS NOT NULL
GROUP BY profile_id, pageUrl
HAVING count(*) FILTER (WHERE pageIsFirstEntry = 'true') > 0
   AND count(*) FILTER (WHERE pageIsFirstEntry = 'false') > 0
"""

PAGES_PER_PROFILE_QUANTILES_SQL = f"""
WITH n AS (SELECT profile_id, count(DISTINCT pageUrl) AS n FROM ({_PV}) AS pv
           WHERE profile_id IS NOT NULL AND pageUrl IS NOT NULL GROUP BY profile_id),
     h AS (SELECT n, count(*) AS c FROM n GROUP BY n),
     r AS (SELECT n, sum(c) OVER (ORDER BY n) AS cum, sum(c) OVER () AS total FROM h)
SELECT CAST(coalesce(max(total), 0) AS BIGINT) AS profiles,
       CAST(min(n) FILTER (WHERE cum * 100 >= total * 50) AS BIGINT) AS p50,
       CAST(min(n) FILTER (WHERE cum * 100 >= total * 90) AS BIGINT) AS p90,
       CAST(min(n) FILTER (WHERE cum * 100 >= total * 99) AS BIGINT) AS p99,
       CAST(max(n) AS BIGINT) AS max_pages
FROM r
"""


def retired_page_views(events: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Page views that reached a catalog page at or after its retirement:
    stale links still sending visitors.  One row per retired catalog page
    with such views: distinct events, distinct profiles and the last view
    time.  Urls match exactly; views without an event_time are left out."""
    small = small_enough(site_pages)
    retired = site_pages.where(F.col("retired_at").isNotNull()).select("page_id", "page_url", "retired_at")
    retired = F.broadcast(retired) if small else retired
    views = _viewed(events, "event_id", "event_time").where(F.col("event_time").isNotNull())
    hits = views.join(retired, (F.col(URL) == F.col("page_url")) & (F.col("event_time") >= F.col("retired_at")))
    return hits.groupBy("page_id", "page_url", "retired_at").agg(
        F.count_distinct("event_id").alias("views"),
        F.count_distinct("profile_id").alias("profiles"),
        F.max("event_time").alias("last_view"),
    )


RETIRED_PAGE_VIEWS_SQL = f"""
SELECT s.page_id, s.page_url, s.retired_at, count(DISTINCT pv.event_id) AS views,
       count(DISTINCT pv.profile_id) AS profiles, max(pv.event_time) AS last_view
FROM ({_PV}) AS pv JOIN site_pages s ON pv.pageUrl = s.page_url
WHERE s.retired_at IS NOT NULL AND pv.event_time IS NOT NULL AND pv.event_time >= s.retired_at
GROUP BY s.page_id, s.page_url, s.retired_at
"""
