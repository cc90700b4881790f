import random

import numpy as np
from pyspark.sql import functions as F

from clickloom.llm.decontamination import benchmark_leaks
from clickloom.llm.nearest import nearest
from clickloom.llm.repeated_lines import repeated_lines, within_one_edit, without_repeated_lines
from clickloom.llm.secrets import find_secrets


def test_secrets_and_linked_parts(spark):
    # Made-up credentials.
    access, key, url = "AKIA" + "Q7" * 8, "aB3/" * 10, "db://host.example:99/x"
    rows = [
        (1, "é PassWord = 'hunter2hunter2' and token=short"),
        (2, f"id {access} key {key} at {url}"),
        (3, f"{key} alone, {url} alone"),
        (4, f"{access} {'word ' * 100} {key}"),
        (5, "0123456789abcdef" * 2), (6, None), (7, ""),
    ]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, spans string")).collect()}
    kinds = {i: [s.kind for s in r.spans] for i, r in got.items()}
    assert kinds == {1: ["assign"], 2: ["access", "key", "endpoint"], 3: [], 4: ["access"], 5: ["hex"], 6: [], 7: []}
    assert (got[1].spans[0].start, got[1].spans[0].end) == (2, 28)
    assert [rows[1][1][s.start : s.end] for s in got[2].spans] == [access, key, url]


def test_leaks_with_other_values(spark):
    # Made-up question, copied with other names and numbers, once consistently and once not.
    question = "how many apples has Alice left if Bob takes 3 of them and Alice eats 3 more while Bob sleeps and Alice sings to Bob"
    other = question.replace("Alice", "Carol").replace("Bob", "Dave").replace("3", "8")
    mixed = iter(["Ann", "Ben", "Cid", "Dan", "Eve", "Fay"])
    spoiled = " ".join(next(mixed) if w in ("Alice", "Bob") else w for w in question.split())
    documents = [(1, f"Intro. {question}. End"), (2, other), (3, spoiled), (4, "how many apples"), (5, None), (6, "")]
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id bigint, text string")
    got = benchmark_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 1)]


def _leaked(spark, question, *texts):
    """Places of the texts that hold the question."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    return sorted(r.doc_id for r in benchmark_leaks(documents, items).collect())


def test_leaks_in_other_case(spark):
    # Made-up question.
    question = "Wie groß ist der Garten von Anna, wenn Ben 3 Beete zu je 4 Metern neben dem alten Haus anlegt?"
    other = question.replace("3", "5").replace("4", "9")
    texts = [question.lower(), question.upper(), f"so: {other.lower()}", other.upper(), other.title(), "wie groß ist der garten"]
    assert _leaked(spark, question, *texts) == [0, 1, 2, 3, 4]


def test_leaks_of_short_questions_and_of_many_values(spark):
    # Made-up questions.
    capital = "What is the capital of France?"
    texts = [f"Quiz. {capital} Paris.", capital.upper(), "What is the capital of Spain?", "Madrid is the capital of Spain.", "What is the capital"]
    assert _leaked(spark, capital, *texts) == [0, 1, 2]
    assert _leaked(spark, "Who sings?", "who sings", "Who runs?", "who", "") == [0]
    shares = "Anna, Ben, Carl and Dora have 3, 5, 7 and 9 Euros."
    assert _leaked(spark, shares, f"Now {shares} Then", shares.lower(), "Emil, Finn, Gina and Hans had 1, 2, 3 and 4 Euros.") == [0, 1]
    table = "3 4 5 6 7 8 9 10 11 12"
    assert _leaked(spark, table, f"a {table} b", "13 14 15 16 17 18 19 20 21 22") == [0]


def test_leaks_with_other_prices(spark):
    # Made-up questions, copied with other amounts.
    price = "a shop sells one lamp for $120 and one chair for $45 so what do both cost together"
    assert _leaked(spark, price, price.replace("$120", "$310").replace("$45", "€7"), price.replace("$120", "95")) == [0, 1]
    sums = "find the value of the term when x=5 and the other side of it is -3 or less"
    assert _leaked(spark, sums, sums.replace("x=5", "x=12").replace("-3", "+8")) == [0]


def test_repeated_lines_match_brute_force(spark):
    # Made-up lines of 2 to 12 words, repeated with up to one word changed, added or dropped.
    rng = random.Random(8)
    base = [[f"w{rng.randrange(50)}" for _ in range(rng.choice([2, 3, 7, 8, 9, 12]))] for _ in range(25)]
    documents = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(base))
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [f"w{rng.randrange(50)}"] * rng.randrange(2)
            lines.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
        documents.append((i, "\n".join(lines)))
    seen, firsts, want = set(), [], set()
    for i, text in documents:
        for k, line in enumerate(text.split("\n")):
            words = tuple(line.lower().split())
            if len(words) < 3:
                continue
            if words in seen or (len(words) >= 8 and any(within_one_edit(line, f) for f in firsts)):
                want.add((i, k))
            elif len(words) >= 8:
                firsts.append(line)
            seen.add(words)
    table = spark.createDataFrame([*documents, (None, "a b c"), (99, None)], "doc_id bigint, text string")
    assert {(r.doc_id, r.line) for r in repeated_lines(table).collect()} == want
    kept = {r.doc_id: r.text for r in without_repeated_lines(table).collect()}
    assert kept[None] == "a b c" and kept[99] is None
    assert all(kept.get(i, "").split("\n") == ([x for k, x in enumerate(t.split("\n")) if (i, k) not in want] or [""]) for i, t in documents if i in kept)


def test_lines_near_a_removed_line_stay(spark):
    # Made-up lines, each one word from the line before.
    lines = ["a b c d e f g h", "a b c d e f g x", "a b c d e f y x", "a b c d e z y x"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.kept_doc_id) for r in repeated_lines(table).collect()) == [(1, 0), (3, 2)]


def test_long_chains_of_near_lines(spark):
    # Made-up lines, each one word from the line before.
    words = [f"w{i}" for i in range(8)]
    lines = []
    for i in range(60):
        words[i % 8] = f"x{i}"
        lines.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.kept_doc_id) for r in repeated_lines(table).collect()) == [(i, i - 1) for i in range(1, 60, 2)]


def test_nearest_returns_exact_scores_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8)).astype(np.float32)
    x[50:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [1.0]), (1400, [None] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [0, 100, 200, 300]
    assert [i for i, _ in got[0]] == list(range(50, 60))
    found = 0
    for q, near in got.items():
        away = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        assert all(abs(away[i] - s) < 1e-12 for i, s in near) and len(near) == 10
        away[q] = np.inf
        found += len({i for i, _ in near} & set(np.lexsort((np.arange(400), away))[:10].tolist()))
    assert found >= 36
    few = nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest(table.where("vec_id > 900 AND vec_id != 1300"), F.lit(True)).count() == 0
