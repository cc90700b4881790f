"""Catalog pages that the same profiles view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import small_enough
from clickloom.operators.pageviews import PAGE_VIEWS_SQL, URL, page_view_fields
from clickloom.session import shared_dir

# Pages of a profile that meet in one row.
BLOCK = 64


def page_affinity(events: DataFrame, site_pages: DataFrame, least_profiles: int = 2) -> DataFrame:
    """Pairs of different catalog pages that at least ``least_profiles``
    profiles both viewed, with support and lift.

    ``profiles_a``, ``profiles_b`` and ``profiles_both`` count distinct
    profiles; ``lift`` compares ``profiles_both`` with what independent views
    would give.  Pages are urls, matched and ordered exactly.

    A profile's pages, never more than the catalog has, are cut into blocks.
    Each pair of blocks is a row of its own and goes to any task, so a profile
    with thousands of pages is spread like thousands of small ones; pairs are
    added up before they are shuffled."""
    shared_dir(events.sparkSession)
    # The least id of a url stands for it in the pairs.
    pages = site_pages.groupBy("page_url").agg(F.min("page_id").alias("page"))
    pages = F.broadcast(pages) if small_enough(site_pages) else pages
    viewed = page_view_fields(events).where("profile_id IS NOT NULL").select("profile_id", URL).distinct()
    visits = viewed.join(pages, F.col(URL) == F.col("page_url")).select("profile_id", "page").checkpoint()

    several = visits.groupBy("profile_id").agg(F.array_sort(F.collect_list("page")).alias("pages")).where(F.size("pages") > 1)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("pages") - 1) / BLOCK)), lambda i: F.slice("pages", i * BLOCK + 1, BLOCK))
    pairs = (
        several.select("profile_id", blocks.alias("blocks"))
        .select("profile_id", "blocks", F.posexplode("blocks").alias("i", "left"))
        .select("profile_id", "i", "left", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "right"))
        .repartition("profile_id", "i", "j")
        .select("right", F.explode("left").alias("p"))
        .select("p", F.explode("right").alias("q"))
        .where("p < q")
    )
    both = pairs.groupBy("p", "q").agg(F.count(F.lit(1)).alias("profiles_both")).where(F.col("profiles_both") >= least_profiles)

    reach = visits.groupBy("page").agg(F.count(F.lit(1)).alias("profiles")).join(pages, "page")
    side = lambda page, name: reach.select(F.col("page").alias(page), F.struct(F.col("page_url").alias("url"), "profiles").alias(name))
    ordered = both.join(side("p", "x"), "p").join(side("q", "y"), "q").select("profiles_both", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    profiles = visits.agg(F.count_distinct("profile_id")).first()[0]
    return ordered.select(
        F.col("a.url").alias("page_a"),
        F.col("b.url").alias("page_b"),
        F.col("a.profiles").alias("profiles_a"),
        F.col("b.profiles").alias("profiles_b"),
        "profiles_both",
        (F.col("profiles_both") * F.lit(float(profiles)) / (F.col("a.profiles").cast("double") * F.col("b.profiles"))).alias("lift"),
    )


PAGE_AFFINITY_SQL = f"""
WITH v AS (SELECT DISTINCT profile_id, pageUrl FROM ({PAGE_VIEWS_SQL}) AS pv
           WHERE profile_id IS NOT NULL AND pageUrl IN (SELECT page_url FROM site_pages)),
n AS (SELECT pageUrl, count(*) AS profiles FROM v GROUP BY pageUrl),
b AS (SELECT x.pageUrl AS page_a, y.pageUrl AS page_b, count(*) AS profiles_both
      FROM v x JOIN v y ON x.profile_id = y.profile_id AND x.pageUrl < y.pageUrl GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT page_a, page_b, na.profiles AS profiles_a, nb.profiles AS profiles_b, profiles_both,
       CAST(profiles_both AS DOUBLE) * (SELECT count(DISTINCT profile_id) FROM v) / (CAST(na.profiles AS DOUBLE) * nb.profiles) AS lift
FROM b JOIN n na ON na.pageUrl = page_a JOIN n nb ON nb.pageUrl = page_b
"""
