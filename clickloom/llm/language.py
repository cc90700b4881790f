"""Language identification in two steps: the family, then the language.

A text is the distribution of its letter trigrams.  Linear support vector
machines pick the language family first (one against the rest), and within the
family one machine for each pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.llm.labels import NothingToLearnFrom
from clickloom.llm.hashing import text_bytes

ship_with_tasks(__name__)

UNKNOWN = "und"
BUCKETS = 4096
# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sk": "slavic",
}


def _fold_table() -> np.ndarray:
    """Lower-cases A-Z and makes every other ASCII character a space."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


FOLD = _fold_table()


def trigram_vectors(texts: pa.Array) -> np.ndarray:
    """A row for each text: roots of its trigram frequencies by hash bucket."""
    data, bounds = text_bytes(texts)
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (a, b) in zip(rows, zip(bounds, bounds[1:])):
        if b - a >= 3:
            c = FOLD[data[a:b]]
            grams = ((c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(9)) % np.uint32(BUCKETS)
            row[:] = np.sqrt(np.bincount(grams, minlength=BUCKETS) / (b - a - 2))
    return rows


def _machine(vectors: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine with squared
    hinge loss; both sides count equally."""
    x = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        slope = penalty * w - 2 * ((share * y * np.maximum(0, 1 - y * (x @ w))) @ x)
        speed = 0.9 * speed - 0.2 * slope
        w = w + speed
    return w


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    family_machines: dict[str, np.ndarray]
    pair_machines: dict[tuple[str, str], np.ndarray]

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score of every vector.  The score is the chance of
        the least certain decision on the way."""
        x = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
        names = list(self.families)
        margins = x @ np.stack([self.family_machines[n] for n in names], 1)
        chosen = margins.argmax(1)
        surest = np.sort(np.hstack([margins, np.full((len(x), 1), -1.0)]), axis=1)
        margin = (surest[:, -1] - surest[:, -2]) if len(names) > 1 else np.full(len(x), 2.0)
        languages = np.empty(len(x), object)
        for f, name in enumerate(names):
            own = np.flatnonzero(chosen == f)
            members = self.families[name]
            votes = np.zeros((len(own), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                side = x[own] @ self.pair_machines[a, b]
                votes[:, i] += np.tanh(side)
                votes[:, j] -= np.tanh(side)
            best = votes.argmax(1)
            languages[own] = np.array(members, object)[best]
            if len(members) > 1:
                ranked = np.sort(votes, axis=1)
                margin[own] = np.minimum(margin[own], ranked[:, -1] - ranked[:, -2])
        return languages.tolist(), 1 / (1 + np.exp(-2.0 * margin))


def fit_languages(documents: DataFrame, per_language: int = 800, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Learn from ``text`` and ``lang``, from about ``per_language`` documents
    of each language.  Rows without either are left out."""
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        raise NothingToLearnFrom("no document with a text and a language to learn from")
    sample = labelled.select("lang", "text").sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed=7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() for v in trigram_vectors(batch["text"]).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(vectors, pa.binary())], ["lang", "vector"])

    rows = sorted((r.lang, bytes(r.vector)) for r in sample.mapInArrow(run, "lang string, vector binary").collect())
    langs = np.array([lang for lang, _ in rows], object)
    vectors = np.stack([np.frombuffer(v, np.float16) for _, v in rows]).astype(np.float32)
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        members.setdefault(families.get(lang, lang), []).append(lang)
    family = np.array([families.get(lang, lang) for lang in langs], object)
    pairs = {}
    for group in members.values():
        for a, b in combinations(group, 2):
            either = (langs == a) | (langs == b)
            pairs[a, b] = _machine(vectors[either], langs[either] == a)
    return LanguageModel(members, {f: _machine(vectors, family == f) for f in members}, pairs)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole
    ``text`` alone.  A text that is NULL or has no letter is ``und`` with score
    0.  Columns of these names are replaced; all others stay."""
    kept = documents.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                languages, scores = model.predict(trigram_vectors(batch["text"]))
                columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double").withColumns(
        {"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(lettered, F.col("score")).otherwise(0.0)}
    )
