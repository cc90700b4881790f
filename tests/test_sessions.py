import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickloom.operators import journeys as jr
from clickloom.operators import sessions as se
from clickloom.plans import reports
from clickloom.sources.schemas import RAW_EVENTS
from tests.helpers import assert_same

CASES = [
    (reports.sessions, se.SESSIONS_SQL),
    (reports.session_summary, se.SESSION_SUMMARY_SQL),
    (reports.bounce_rate, se.BOUNCE_RATE_SQL),
    (reports.dwell_time, se.DWELL_TIME_SQL),
    (reports.page_transitions, se.PAGE_TRANSITIONS_SQL),
    (reports.page_view_paths, se.PAGE_VIEW_PATHS_SQL),
    (reports.conversion_funnel, jr.CONVERSION_FUNNEL_SQL),
    (reports.weekly_retention, jr.WEEKLY_RETENTION_SQL),
    (reports.campaign_first_touch, jr.CAMPAIGN_FIRST_TOUCH_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("report, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, sf, report, sql):
    tables = f"{data_dir}/{sf}"
    assert_same(report(spark, tables), tables, sql)


def _ev(spark, rows):
    t0 = dt.datetime(2026, 9, 1, 23, 50)
    data = [
        (f"e{i}", t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m), p, None, name, "web",
         '{"pageUrl":"%s"}' % url if url else None)
        for i, (p, m, name, url) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "event_id string, received_at timestamp, event_time timestamp, profile_id string, anonymous_id string, "
        "name string, channel string, properties string",
    )


def test_gap_rules_across_bucket_edges(spark):
    rows = [
        ("p", 0, "pageview", "/a"),
        ("p", 30, "pageview", "/b"),   # exactly 30 minutes: same session, next hour bucket
        ("p", 61, "click", None),      # 31 minutes: new session
        ("p", 200, "pageview", "/c"),  # hours later, several empty buckets between
        ("p", 229, "pageview", "/c"),
    ]
    got = sorted((r.events, r.pageviews) for r in se.sessions(_ev(spark, rows)).collect())
    assert got == [(1, 0), (2, 2), (2, 2)]
    pairs = {(r.from_url, r.to_url): r.transitions for r in se.page_transitions(_ev(spark, rows)).collect()}
    assert pairs == {("/a", "/b"): 1, ("/c", "/c"): 1}
    dwell = {r.pageUrl: (r.views, r.avg_seconds) for r in se.dwell_time(_ev(spark, rows)).collect()}
    assert dwell == {"/a": (1, 1800.0), "/c": (1, 1740.0)}


@pytest.mark.parametrize("bucket", [60, 600, 3600, 86400])
def test_bucket_size_does_not_change_sessions(spark, data_dir, bucket):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_events.parquet")
    ev = se.session_events(raw)
    base = se.sessionize(ev).select("event_id", "session_start").collect()
    other = se.sessionize(ev, bucket_seconds=bucket).select("event_id", "session_start").collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, other))


def test_paths_over_several_hours(spark):
    # Made-up views, one in each half hour, so that a path spans three time buckets or two; the last starts a new session.
    views = [("u", 29 * k, "pageview", f"/{k % 2}") for k in range(9)] + [("u", 29 * 8 + 31, "pageview", "/1")]
    views += [("u", 29 * 3 + 1, "click", None), ("v", 0, "pageview", "/0"), ("v", 1, "pageview", "/1"), ("v", 2, "pageview", "/0")]
    got = sorted(tuple(r) for r in se.page_view_paths(_ev(spark, views)).collect())
    assert got == [(1, "/0", "/1", "/0", 5, 2), (2, "/1", "/0", "/1", 3, 1)]


def test_paths_read_the_events_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    # Made-up visits: one profile views five pages, a minute apart.
    rows = [(f"e{i}", dt.datetime(2026, 9, 1) + dt.timedelta(minutes=i), dt.datetime(2026, 9, 1) + dt.timedelta(minutes=i), "u1", None, "pageview", "web", f'{{"pageUrl":"/p{i}"}}') for i in range(5)]
    raw = spark.createDataFrame(rows, RAW_EVENTS).withColumn("properties", F.udf(count, "string").asNondeterministic()("properties"))
    paths = se.page_view_paths(raw).collect()
    assert sorted((r.page_1, r.page_2, r.page_3) for r in paths) == [(f"/p{i}", f"/p{i + 1}", f"/p{i + 2}") for i in range(3)]
    assert seen.value == 5
