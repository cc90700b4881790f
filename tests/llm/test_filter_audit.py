"""The audit against applying the filters one after another."""

import re
from itertools import permutations

from clickloom.llm.filter_audit import audit, failure_counts, removal_runs, text_failures
from pyspark.sql import functions as F


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy,
    }


def one_by_one(documents, labels):
    """Rows of the audit, from each order applied to each document."""
    quality, toxic = {}, {}
    for doc_id, q, t in labels:
        quality[doc_id] = quality.get(doc_id) == 1 or q == 1
        toxic[doc_id] = toxic.get(doc_id) == 1 or t == 1
    smallest = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    parts = {}
    for doc_id, text, lang in documents:
        copy = doc_id is not None and smallest[text or ""] < doc_id
        parts.setdefault(lang or "", []).append((failures(text or "", copy), bool(quality.get(doc_id)), bool(toxic.get(doc_id))))
    out = {}
    for part, rows in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[0][f]]
                kept = [r for r in left if not r[0][f]]
                fails = [r for r in rows if r[0][f]]
                alone = sum(sum(r[0].values()) == 1 for r in fails)
                out[part, "".join(order), step] = [
                    len(kept), len(gone), len(fails) - len(gone), alone, sum(r[1] for r in gone), sum(r[2] for r in gone)
                ]  # one list for each step
                shapley[f] += len(gone)
                left = kept
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audited(documents, labels):
    counts = failure_counts(documents, labels, text_failures(F.col("_text")), part=F.coalesce("lang", F.lit("")))
    rows = audit(counts, "ABCDE").collect()
    assert len({(r.part, r.filter_order, r.step) for r in rows}) == len(rows)
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in rows}


def test_made_up_documents(spark):
    plain = " ".join(f"word{i}" for i in range(250))
    texts = [
        plain, plain, plain + " $", plain.upper(), "a " * 300, "A " * 300, "", None, "short & sweet", "a b\x1cc " * 70,
        " ".join(f"w{i % 99}" for i in range(198)), " ".join(f"w{i % 100}" for i in range(200)), "\n\t " + plain, plain * 40,
    ]
    documents = [(i, t, ["en", "fr", None, ""][i % 4]) for i, t in enumerate(texts * 2)]
    documents += [(3, plain, "en"), (0, plain, "de"), (0, plain, "en"), (None, plain, "en"), (None, "alone", None), (900, "alone", "en")]
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 28, 2)] + [(4, None, None), (4, 1, 1), (777, 1, 1), (6, None, 0)]
    got = audited(
        spark.createDataFrame([(*d, "x", "x") for d in documents], "doc_id bigint, text string, lang string, mask string, digest string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    )
    assert got == one_by_one(documents, labels)


def test_tables(spark, data_dir):
    for size in ("sf0.001", "odd"):
        documents = spark.read.parquet(f"{data_dir}/{size}/documents.parquet")
        labels = spark.read.parquet(f"{data_dir}/{size}/labels.parquet")
        want = one_by_one(documents.select("doc_id", "text", "lang").collect(), labels.select("doc_id", "quality", "toxic").collect())
        assert audited(documents, labels) == want


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert audited(documents, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")) == {}


def test_runs_cover_every_order_once():
    places = [0] * 32
    for mask, _, first, end in removal_runs(5):
        places[mask] += end - first
    assert places == [0] + [120] * 31
