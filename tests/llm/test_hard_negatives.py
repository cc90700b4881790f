import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.hard_negatives import hard_negatives, multiply


def brute_force(rows, is_anchor):
    """Every score computed with Python's whole numbers."""
    kept = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, vector)
        kept[vec_id] = min(kept.get(vec_id, row), row)
    whole = {i: [math.floor(256 * x) for x in v] for i, (_, v) in kept.items()}
    out = []
    for anchor in filter(is_anchor, kept):
        scores = sorted((-sum(map(int.__mul__, whole[anchor], v)), i) for i, v in whole.items() if i != anchor)
        positives = [(s, i) for s, i in scores if kept[i][0] == kept[anchor][0]][:5]
        for ps, positive in positives:
            inside = [(s, i) for s, i in scores if kept[i][0] != kept[anchor][0] and 30 * -ps <= 100 * -s <= 90 * -ps]
            out += [(anchor, positive, rank, i, -ps, -s) for rank, (s, i) in enumerate(inside[:10], 1)]
    return sorted(out)


def mined(frame):
    return sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))


SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank string"


def test_multiply():
    rng = np.random.default_rng(1)
    for shape in [(1, 64, 500), (70, 33, 129), (200, 64, 65), (0, 64, 9), (40, 0, 40)]:
        a, b = rng.integers(-(2**28), 2**28, shape[:2]), rng.integers(-(2**28), 2**28, shape[1:])
        assert (multiply(a, b) == a @ b).all()


def test_made_up_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=12))], int(rng.integers(3))) for i in range(300)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(30)]  # ties
    rows += rows[:40]  # repeated rows
    rows += [(11, [1.0] * 12, 0), (50, [0.5] * 12, 1)]  # ids with two vectors
    rows += [(2000, None, 1), (2001, [None] * 12, 1), (2010, [float("nan")] * 12, 1), (2020, [1.0] * 12, None), (None, [1.0] * 12, 1), (2030, [math.inf] * 12, 2)]
    rows += [(3000, [0.0] * 12, 1), (3010, [2.0, 1.0], 1), (3020, [], 2), (3030, [-3.0] * 12, 99)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert mined(frame.repartition(5)) == brute_force(rows, lambda i: i % 10 == 0)


def test_empty_table_and_large_components(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    with pytest.raises(Exception, match="too large"):
        mined(spark.createDataFrame([(10, [1e30], 1, "", ""), (20, [1e30], 1, "", "")], SCHEMA))
