"""As-of joins against a search through all states."""

import datetime as dt
import random
from clickloom.operators.attribution import attribute_anonymous
from clickloom.sources.schemas import RAW_EVENTS

T0 = dt.datetime(2026, 9, 1)


def test_anonymous_events(spark):
    rng = random.Random(3)
    device = lambda: rng.choice(["d1"] * 6 + ["d2", "d3", None])
    event = lambda i: (f"e{i}", T0, rng.choice([None] + [T0 + dt.timedelta(hours=rng.randrange(900)) for _ in range(9)]), rng.choice([None, None, "u1", "u2", "u3"]), device(), "click", None, str(i))
    rows = [event(i) for i in range(500)]
    rows += rows[:50]
    got = attribute_anonymous(spark.createDataFrame(rows, RAW_EVENTS)).collect()
    want = []
    for row in rows:
        _, _, time, profile, anonymous, *_ = row
        found = None
        if profile is None and anonymous and time:
            seen = [(r[2], r[3]) for r in rows if r[4] == anonymous and r[3] and r[2]]
            later = [(t, p) for t, p in seen if t >= time]
            last = max((t for t, _ in seen), default=None)
            found = min(later)[1] if later else min((p for t, p in seen if t == last), default=None)
        want.append((*row[:3], profile or found, *row[4:], found is not None))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
