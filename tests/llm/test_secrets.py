"""Credentials against a plain search with Python's ``re``.  All of them are
made up for the test."""

import random
import re
import time

from clickloom.llm.secrets import KINDS, SCOPE, STRONG, WEAK, find_secrets


def plain_search(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate((STRONG | WEAK).items()):
        for match in re.finditer(pattern, text or ""):
            if len(match[group]) >= least:
                found.append((match.start(), rank, match.end(), kind))
    near = lambda s, kinds: any(o[3] in kinds and o[0] <= s[2] + SCOPE and o[2] >= s[0] - SCOPE for o in found)
    identified = lambda s: near(s, ("access", "login"))
    secret = lambda s: near(s, ("assign", "hex", "key"))
    complete = {"key": identified, "login": secret, "endpoint": lambda s: identified(s) and secret(s)}
    return sorted(s for s in found if s[3] in STRONG or complete[s[3]](s))


def made_up_texts(rng, n):
    letters = lambda k, of: "".join(rng.choices(of, k=k))
    pieces = [
        lambda: "password = " + letters(rng.randint(5, 12), "ab1_"), lambda: "AKIA" + letters(rng.randint(10, 20), "AZ09"),
        lambda: letters(rng.choice([31, 32, 64]), "0af"), lambda: letters(40, "aB3/"), lambda: "username: joe", lambda: "https://host.example/x",
        lambda: "é日🙂 " * rng.randint(1, 40), lambda: "some words " * rng.randint(1, 20), lambda: "\n", lambda: 'API_KEY":"' + letters(9, "xyz"),
    ]
    return [" ".join(rng.choice(pieces)() for _ in range(rng.randint(0, 25))) for _ in range(n)]


def test_equals_a_plain_search(spark):
    texts = made_up_texts(random.Random(5), 400) + [None, "", "password=" + "x" * 100_000]
    rows = [(i if i % 50 else None, t, "a", "b", "c") for i, t in enumerate(texts + texts[:30])]
    got = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, doc string, row string, spans string"))
    assert got.columns == ["doc_id", "text", "doc", "row", "strong", "spans"]
    found = [(r.doc_id, r.text, [tuple(s) for s in r.spans]) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(((i, t, plain_search(t)) for i, t, *_ in rows), key=repr)
    assert {s[3] for _, _, spans in found for s in spans} == set(KINDS)
    assert all([tuple(s) for s in r.strong] == [tuple(s) for s in r.spans if s.kind in STRONG] for r in got.collect())


def test_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    want = {r.doc_id: plain_search(r.text) for r in documents.collect()}
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents).collect()} == want


def test_many_parts_in_one_text_and_none(spark):
    text = "token=abcdefgh1 user: me https://h.example " * 20_000
    start = time.time()
    (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert len(row.spans) == 60_000 and time.time() - start < 60
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
