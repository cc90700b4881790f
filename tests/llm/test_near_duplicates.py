import random
import re

import numpy as np

from clickloom.llm.near_duplicates import near_duplicates, signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=5):
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    place = list(range(len(rows)))

    def root(i):
        while place[i] != i:
            i = place[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * max(1, len(sets[i] | sets[j])):
                place[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def found(spark, rows, schema="doc_id bigint, text string"):
    return sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())


def test_matches_brute_force_around_the_threshold(spark):
    # Made-up texts of 1 to 300 words, copied with a few words changed or cut, and one passage shared by many.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(70):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 8, 9, 12, 20, 40, 80, 150, 300]))
        if rng.random() < 0.4:
            words = passage + words
        rows.append(" ".join(words))
        for _ in range(rng.randrange(6)):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy[rng.randrange(2) :]))
    rows = list(enumerate(rows, 5))
    assert found(spark, rows) == brute_force(rows)


def test_long_texts_right_at_the_threshold(spark):
    # Made-up texts of 45 words for each changed one: one more word links them, one word less does not.
    rows, want = [], []
    for i, (changes, extra) in enumerate([(30, 0), (30, -1), (60, 0), (60, -1), (110, 1), (110, -1)]):
        words = [f"d{i}w{k}" for k in range(45 * changes + 4 + extra)]
        other = list(words)
        for k in range(changes):
            other[20 + 40 * k] = "changed"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
        want += [(2 * i, len(words) - 4, 2 * i), (2 * i + 1, len(words) - 4, 2 * i + (extra < 0))]
    assert found(spark, rows) == want == brute_force(rows)


def test_linked_sets_of_any_size_always_meet():
    # Of the signatures they have in common, linked sets keep at least one, whichever each leaves out.
    rng = np.random.default_rng(5)
    for size in [4, 5, 9, 10, 23, 24, 60, 139, 400, 1000, 3000, 20000]:
        for grown in (1.0, 1.1, 1.25):
            other = int(size * grown)
            common = -(-80 * (size + other) // 180)
            if common > size:
                continue
            shingles = rng.integers(0, 2**64, size + other - common, np.uint64)
            a, b = np.sort(shingles[:size]), np.sort(shingles[size - common :])
            of_b = {band: (spare, set(found.tolist())) for band, spare, found in signatures(b, 80)}
            assert any(
                len(of_b[band][1].intersection(found.tolist())) > max(spare, of_b[band][0], 0)
                for band, spare, found in signatures(a, 80) if band in of_b
            ), (size, other)


def test_odd_rows(spark):
    rows = [(9, None), (8, ""), (7, " \n\t "), (6, "One"), (5, "one"), (4, "a b c d"), (3, "A  b\nc d"), (2, "a b c"), (2, "a b c"), (1, "é É")]
    assert found(spark, rows) == sorted(
        [(9, 0, 9), (8, 0, 8), (7, 0, 7), (6, 1, 5), (5, 1, 5), (4, 1, 3), (3, 1, 3), (2, 1, 2), (2, 1, 2), (1, 1, 1)]
    )
    assert found(spark, []) == []


def test_null_ids_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, set_key string, centre int, node int"
    rows = [(None, "a b c d e f g", "x", 1, 1), (4, "a b c d e f g", "y", 2, 2), (5, "z", None, None, None)]
    got = [tuple(r) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == [(4, 3, 4), (5, 1, 5), (None, 3, 4)]
