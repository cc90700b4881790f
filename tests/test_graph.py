import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.operators import graph as gr


def brute_rank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n
    a = np.eye(n) - d * m
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {nodes[i]: r[i] for i in range(n)}


def test_page_rank_matches_linear_solve(spark):
    # Made-up transitions with a self-loop, a dangling page and parallel weights.
    edges = [("/a", "/b", 3), ("/b", "/a", 1), ("/b", "/c", 2), ("/c", "/c", 1), ("/a", "/d", 1), ("/e", "/a", 5)]
    df = spark.createDataFrame(edges, "from_url string, to_url string, transitions bigint")
    got = {r.pageUrl: r.rank for r in gr.page_rank(df).collect()}
    want = brute_rank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_components_match_union_find(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_events.parquet")
    rows = raw.select("profile_id", "anonymous_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, a in rows:
        if p is not None:
            find(("p", p))
            if a is not None:
                ra, rb = find(("p", p)), find(("a", a))
                if ra != rb:
                    parent[ra] = rb
    groups = {}
    for p, _ in rows:
        if p is not None:
            groups.setdefault(find(("p", p)), set()).add(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.profile_id: (r.person_id, r.profiles) for r in gr.identity_stitching(raw).collect()}
    assert got == want


def test_long_chain_with_shuffled_ids_is_one_person(spark):
    # Made-up chain of 2,000 profiles, each sharing a device with the next, ids in random order.
    ids = np.random.default_rng(5).permutation(2000)
    rows = [(f"p{ids[i + step]:04d}", f"a{i:04d}") for i in range(1999) for step in (0, 1)]
    df = spark.createDataFrame(rows, "profile_id string, anonymous_id string")
    got = {r.profile_id: (r.person_id, r.profiles) for r in gr.identity_stitching(df).collect()}
    assert len(got) == 2000
    assert set(got.values()) == {("p0000", 2000)}


def test_components_raise_at_the_cap(spark):
    # Made-up chain that needs more than one round.
    df = spark.createDataFrame([(i, i + 1) for i in range(50)], "a bigint, b bigint")
    with pytest.raises(RuntimeError):
        gr.connected_components(df, max_rounds=1)


def test_page_rank_computes_its_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(weight):
        seen.add(1)
        return weight

    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("b", "c", 1)], "from_url string, to_url string, w int")
    edges = edges.withColumn("transitions", F.udf(count, "int").asNondeterministic()("w"))
    assert gr.page_rank(edges).count() == 3
    assert seen.value == 3
