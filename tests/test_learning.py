import numpy as np
import pytest
from pyspark.sql import functions as F
from clickloom.operators import recommend


@pytest.fixture(scope="module")
def small_raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet")


@pytest.fixture()
def vectors(spark):
    """Made-up profiles and pages: few long page vectors, many short ones and
    some equal ones.  Profile 0 has seen nearly all pages."""
    rng = np.random.default_rng(5)
    pages = rng.normal(size=(600, 4)) / np.arange(1, 601)[:, None] ** 0.7
    pages[300:320] = pages[300]
    profiles = np.abs(rng.normal(size=(90, 4)))
    seen = [list(range(595))] + [sorted({int(i) for i in rng.integers(0, 60, 8)}) for _ in range(89)]
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    yield (
        spark.createDataFrame([(i, v.tolist(), s) for i, (v, s) in enumerate(zip(profiles, seen))], "uid int, vector array<float>, seen array<int>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pages)], "iid int, vector array<float>"),
        (profiles.astype("f4").astype(float) @ pages.astype("f4").astype(float).T).astype("f4"),
        seen,
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_best_unseen_pages_equal_those_of_a_full_comparison(vectors):
    profiles, pages, scores, seen = vectors
    found = {(r.uid, r["rank"]): r.iid for r in recommend.best_unseen(profiles, pages, 7).collect()}
    expected = {}
    for uid, row in enumerate(scores):
        fresh = sorted(set(range(600)) - set(seen[uid]), key=lambda iid: (-row[iid], iid))
        expected |= {(uid, rank): iid for rank, iid in enumerate(fresh[:7], 1)}
    assert found == expected


def test_profiles_meet_only_pages_that_can_be_better(vectors):
    profiles, pages, scores, _ = vectors
    rows = [(uid, iid, float(row[iid])) for uid, row in enumerate(scores) if uid for iid in np.argsort(-row)[:7].tolist()]
    found = profiles.sparkSession.createDataFrame(rows, "uid int, iid int, score float")
    blocks = recommend.page_blocks(pages)
    waiting = recommend.with_floor(profiles.withColumn("length", recommend._length()), found, 7)
    met = recommend.comparisons(waiting, blocks, 1e9).select((F.size("profiles") * F.size("pages")).alias("n")).agg(F.sum("n")).first()[0]
    assert 600 <= met < 90 * 600 / 2
