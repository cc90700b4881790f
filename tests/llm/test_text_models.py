"""Models on made-up texts: two invented languages of a family and one apart,
invented insults, and shouted junk."""

import random

import pytest
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.language import fit_languages, identify_languages
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"fr": ["eau", "ion", "que", "ou"], "es": ["cion", "ado", "que", "os"], "en": ["th", "ing", "the", "er"]}


def sentence(rng, lang="en", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


ODD = [(901, None), (902, ""), (903, "12 %% --"), (904, "the ing " * 60000), (905, "é")]


def test_languages(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    documents = spark.createDataFrame([*rows, *((i, t, None, "x") for i, t in ODD)], "doc_id bigint, text string, lang string, score string")
    model = fit_languages(documents.where("doc_id < 120"))
    got = {r.doc_id: r for r in identify_languages(documents, model).collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows if i >= 120)
    assert [got[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3
    assert got[904].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())
    with pytest.raises(ValueError):
        fit_languages(documents.where("lang IS NULL"))


def test_toxicity_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(4)
    insults = ["blorgface", "snarkwit", "grumblatt"]
    rows = []
    for i in range(600):
        words = sentence(rng, words=rng.choice([20, 80, 400])).split()
        for _ in range(6 * (i % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame([*rows, *ODD], "doc_id bigint, text string")
    toxic = documents.where("doc_id < 400 AND doc_id % 5 = 0")
    model = fit_toxicity(documents.where("doc_id < 400"), toxic, prior=0.2)
    got = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    right = [(got[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 195
    assert all(0 <= got[i] < 0.7 for i, _ in ODD)


def test_quality(spark):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        text = sentence(rng, words=rng.choice([40, 200]))
        rows.append((i, text if i % 2 else text + " " + text[:300].upper().replace(" ", "!! "), i % 2))
    documents = spark.createDataFrame([*rows, *((i, t, None) for i, t in ODD)], "doc_id bigint, text string, quality int")
    network = fit_quality(documents, documents.where(F.col("doc_id") < 350).select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in score_quality(documents, network).collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(350, 500)) >= 140
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in got.values())


@pytest.mark.parametrize("rows", [[], [(1, "some text", None), (2, None, None)]])
def test_nothing_to_learn_from(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for query, score in ((queries.document_languages, 0), (queries.toxic_documents, 0), (queries.document_quality, 1)):
        assert [r.score for r in query(spark, scratch).collect()] == [score] * len(rows)
