"""Estimates for scales where exact distinct counts and sorts cost too much,
and reproducible profile sampling.

Sketches are Spark's built-in aggregates: HyperLogLog (``hll_sketch_agg``)
for distinct counts and KLL (``kll_sketch_agg_bigint``) for quantiles.
Both merge partial sketches map-side, so a hot key never moves its rows,
only a fixed-size sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.pageviews import URL, page_sets, page_view_fields

# log2 of the HLL register count: 2^14 registers give about 0.8% relative
# standard error, so 10% is more than ten standard errors away.
HLL_LG_K = 14
# KLL size: rank error well under 0.5% of N at this size.
KLL_K = 2000


def _sketch_value(col: str):
    """Value fed to a sketch.  DataSketches skips empty strings, and an
    empty url is a page, so every non-NULL value gets a one-character
    prefix (NULL stays NULL and is skipped)."""
    return F.concat(F.lit("v"), F.col(col))


def _viewed(events: DataFrame, *extra: str) -> DataFrame:
    return page_view_fields(events, *extra).where(F.col(URL).isNotNull())


def approx_page_reach(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct profiles per viewed url (the url set is exact)."""
    sketches = _viewed(events).groupBy(URL).agg(F.hll_sketch_agg(_sketch_value("profile_id"), lg_k).alias("s"))
    return sketches.select(URL, F.hll_sketch_estimate("s").cast("double").alias("profiles_est"))


def approx_pages_per_profile(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct urls per profile with a page view (0 when none)."""
    views = page_view_fields(events).where(F.col("profile_id").isNotNull())
    sketches = views.groupBy("profile_id").agg(F.hll_sketch_agg(_sketch_value(URL), lg_k).alias("s"))
    return sketches.select("profile_id", F.hll_sketch_estimate("s").cast("double").alias("pages_est"))


def approx_pages_quantiles(events: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate p50/p90/p99 of distinct pages per profile from one KLL
    sketch; the profile count is exact."""
    n = (
        _viewed(events)
        .where(F.col("profile_id").isNotNull())
        .select("profile_id", URL)
        .distinct()
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sk = n.agg(F.count(F.lit(1)).alias("profiles"), F.kll_sketch_agg_bigint("n", k).alias("s"))

    def q(p: float):
        return F.when(F.col("profiles") > 0, F.kll_sketch_get_quantile_bigint("s", F.lit(p))).cast("bigint")

    return sk.select("profiles", q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99"))


def approx_top_pages(events: DataFrame, n: int = 20) -> DataFrame:
    """Heavy-hitter urls by page-view events.

    Counting is distributed: (url, event_id) pairs are de-duplicated and
    counted per url with map-side partial aggregation, so memory per task
    stays bounded and a hot url costs one partial count per task; the top
    ``n`` are kept by a per-partition top-n and a merge of ``n`` rows per
    partition.  The counts are exact, within any error allowance."""
    views = (
        _viewed(events, "event_id")
        .select(URL, "event_id")
        .distinct()
        .groupBy(URL)
        .agg(F.count(F.lit(1)).alias("views_est"))
    )
    return views.orderBy(F.col("views_est").desc(), F.col(URL).asc()).limit(n)


def sample_profiles(df: DataFrame, fraction: float, seed: int = 42, col: str = "profile_id") -> DataFrame:
    """Rows of a seeded random sample of profiles, each kept whole.

    A profile is kept when a seeded 64-bit hash of its id falls below
    ``fraction`` of the hash range: independent per profile, the same for
    every row of it, the same for the same seed, and NULL never kept.  The
    test is an ordinary filter on the profile column, so it runs before any
    aggregation over it."""
    h = F.xxhash64(F.lit(seed), F.col(col))
    unit = (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53)))
    return df.where(F.col(col).isNotNull() & (unit < F.lit(fraction)))


def sampled_page_sets(events: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """page_sets of a seeded one-in-``1/fraction`` sample of profiles."""
    return page_sets(sample_profiles(events, fraction, seed))
