"""Sessions from the bucketed plan equal a plain per-profile scan, on small
generated inputs with exact-gap boundaries, ties, NULLs and redeliveries."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickloom.operators import sessions as se
from clickloom.sources.schemas import RAW_EVENTS

T0 = dt.datetime(2026, 9, 1, 23, 0)  # naive UTC, as the UTC session returns

# Made-up events: minutes chosen so gaps of exactly 30 minutes and hour
# edges occur often.
event = st.tuples(
    st.sampled_from(["p1", "p2", None]),
    st.sampled_from([0, 10, 29, 30, 31, 59, 60, 61, 90, 120, 121, 300]),
    st.sampled_from(["pageview", "click"]),
    st.integers(0, 3),
)


def brute_sessions(rows):
    first = {}
    for r in rows:
        eid, received, etime, pid, name = r[0], r[1], r[2], r[3], r[5]
        if pid is None or etime is None:
            continue
        key = (received, etime, pid, name)
        if eid not in first or key < first[eid][0]:
            first[eid] = (key, (pid, etime, eid, name))
    by_profile = {}
    for _, (pid, etime, eid, name) in first.values():
        by_profile.setdefault(pid, []).append((etime, eid, name))
    out = set()
    for pid, evs in by_profile.items():
        evs.sort()
        cur = None
        for etime, eid, name in evs:
            if cur is None or (etime - cur[1]) > dt.timedelta(minutes=30):
                if cur:
                    out.add((pid, cur[0], cur[1], cur[2], cur[3]))
                cur = [etime, etime, 0, 0]
            cur[1] = etime
            cur[2] += 1
            cur[3] += name == "pageview"
        out.add((pid, cur[0], cur[1], cur[2], cur[3]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=14))
def test_bucketed_sessions_match_scan(spark, events):
    rows = []
    for i, (pid, minute, name, redeliver) in enumerate(events):
        t = T0 + dt.timedelta(minutes=minute)
        eid = f"e{i % 9}"  # repeated ids model redeliveries
        received = t + dt.timedelta(seconds=redeliver)
        rows.append((eid, received, t, pid, None, name, "web", None))
    df = spark.createDataFrame(rows, RAW_EVENTS)
    got = {
        (r.profile_id, r.session_start, r.session_end, r.events, r.pageviews)
        for r in se.sessions(df).collect()
    }
    want = brute_sessions(rows)
    assert got == want
