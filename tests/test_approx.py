import math

import pytest
from pyspark.sql import functions as F

from clickloom.operators import approx as ap
from clickloom.operators import pages as pg
from clickloom.operators import pageviews as pv


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/raw_events.parquet")


def test_reach_within_ten_percent(raw):
    exact = {
        r[0]: r[1]
        for r in pv.page_view_fields(raw).where("pageUrl IS NOT NULL").groupBy("pageUrl").agg(F.count_distinct("profile_id")).collect()
    }
    est = {r[0]: r[1] for r in ap.approx_page_reach(raw).collect()}
    assert est.keys() == exact.keys()
    for url, n in exact.items():
        assert abs(est[url] - n) <= 0.1 * n, url


def test_pages_per_profile_within_ten_percent(raw):
    exact = {
        r[0]: r[1]
        for r in pv.page_view_fields(raw).where("profile_id IS NOT NULL").groupBy("profile_id").agg(F.count_distinct("pageUrl")).collect()
    }
    est = {r[0]: r[1] for r in ap.approx_pages_per_profile(raw).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert (est[p] == 0) if n == 0 else abs(est[p] - n) <= 0.1 * n


def test_quantile_ranks_within_one_percent(raw):
    ns = sorted(r[1] for r in pg.pages_per_profile(raw).collect())
    got = ap.approx_pages_quantiles(raw).first()
    assert got.profiles == len(ns)
    for p, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
        lo = sum(1 for x in ns if x < v)
        hi = sum(1 for x in ns if x <= v)
        target = p * len(ns)
        assert lo - 0.01 * len(ns) <= target <= hi + 0.01 * len(ns)


def test_top_pages_match_exact_counts(raw):
    exact = {r.pageUrl: r.views for r in pg.top_pages(raw).collect()}
    got = {r.pageUrl: r.views_est for r in ap.approx_top_pages(raw).collect()}
    assert got == exact


def test_sample_is_seeded_whole_and_near_fraction(spark, raw):
    profiles = raw.select("profile_id").where("profile_id IS NOT NULL").distinct()
    n = profiles.count()
    kept = ap.sample_profiles(profiles, 0.1, seed=7)
    k = kept.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    again = sorted(r[0] for r in ap.sample_profiles(profiles, 0.1, seed=7).collect())
    assert sorted(r[0] for r in kept.collect()) == again
    sets = ap.sampled_page_sets(raw, 0.1, seed=7)
    full = {(r[0], r[1]): list(r[2]) for r in pv.page_sets(raw).collect()}
    got = {(r[0], r[1]): list(r[2]) for r in sets.collect()}
    assert all(full[k] == v for k, v in got.items())
    kept_ids = set(again)
    assert {k for k in full if k[0] in kept_ids} == set(got)
