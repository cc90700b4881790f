"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

No text has to be confirmed as clean.  The classifier minimises the
non-negative risk estimate of positive-unlabelled learning: unlabelled texts
count as clean, and the share of toxic ones among them (the class prior) is
taken off again through the confirmed ones, but never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.llm.labels import NothingToLearnFrom
from clickloom.llm.hashing import IS_SPACE, chunks, text_bytes
from clickloom.llm.language import FOLD

ship_with_tasks(__name__)

BITS = 20
FEATURES = 2000
# Lengths in bytes of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6, 8)


def word_beginnings(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, hash buckets of the beginnings of its words, in order."""
    data, bounds = text_bytes(texts)
    for first, last in chunks(bounds):
        start, stop = bounds[first], bounds[last]
        part = FOLD[data[start:stop]].astype(np.uint64)
        space = np.concatenate(([True], part == 32, np.ones(max(BEGINNINGS), bool)))
        edges = bounds[first:last] - start
        space[edges] = True
        begins = np.flatnonzero(space[: len(part)] & ~space[1 : len(part) + 1])
        padded = np.concatenate((part, np.full(max(BEGINNINGS), 32, np.uint64)))
        code, grams = np.zeros(len(begins), np.uint64), []
        going = np.ones(len(begins), bool)
        for k in range(max(BEGINNINGS)):
            going &= ~space[begins + k + 1]
            code = code * np.uint64(257) + np.where(going, padded[begins + k], np.uint64(32))
            if k + 1 in BEGINNINGS:
                grams.append((code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)) >> np.uint64(64 - BITS))
        grams = np.stack(grams, 1).astype(np.int64) if len(begins) else np.zeros((0, len(BEGINNINGS)), np.int64)
        cuts = np.searchsorted(begins, bounds[first : last + 1] - start)
        for a, b in zip(cuts, cuts[1:]):
            yield grams[a:b].ravel()


@dataclass
class ToxicityModel:
    slots: np.ndarray  # for each hash bucket, the number of its feature or -1
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic."""
        sums = []
        for grams in word_beginnings(texts):
            found = self.slots[grams]
            sums.append(self.weights[np.unique(found[found >= 0])].sum())
        return sigmoid(np.array(sums, np.float64) + self.bias)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def nonnegative_risk_weights(x: np.ndarray, confirmed: np.ndarray, prior: float, steps: int = 400, penalty: float = 1e-4):
    """Weights and bias of a logistic classifier with the least non-negative
    positive-unlabelled risk.  ``confirmed`` marks the positives in ``x``."""
    positive, unlabelled = x[confirmed], x[~confirmed]
    w, bias = np.zeros(x.shape[1]), 0.0
    mean, square = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for step in range(1, steps + 1):
        of_p, of_u = positive @ w + bias, unlabelled @ w + bias
        clean_risk = np.logaddexp(0, of_u).mean() - prior * np.logaddexp(0, of_p).mean()
        g_p = -prior * sigmoid(-of_p) / len(of_p)
        g_u = sigmoid(of_u) / len(of_u)
        if clean_risk >= 0:
            g_p = g_p - prior * sigmoid(of_p) / len(of_p)
        else:
            # The estimate has gone below zero: step back from fitting the unlabelled texts as clean.
            g_p, g_u = prior * sigmoid(of_p) / len(of_p), -g_u
        slope = np.append(g_p @ positive + g_u @ unlabelled + penalty * w, g_p.sum() + g_u.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return w, float(bias)


def fit_toxicity(documents: DataFrame, toxic_ids: DataFrame, prior: float, confirmed: int = 1500, unlabelled: int = 6000) -> ToxicityModel:
    """Learn from at most ``confirmed`` documents named in ``toxic_ids``
    (column ``doc_id``) and ``unlabelled`` others of ``documents``, both taken
    by a hash of their id.  ``prior`` is the share of toxic documents."""
    order = F.xxhash64("doc_id")
    toxic = toxic_ids.select("doc_id").distinct().orderBy(order).limit(confirmed).withColumn("confirmed", F.lit(True))
    others = documents.select("doc_id").distinct().orderBy(order, "doc_id").limit(unlabelled).withColumn("confirmed", F.lit(False))
    chosen = toxic.union(others).groupBy("doc_id").agg(F.max("confirmed").alias("confirmed"))
    # At most confirmed + unlabelled rows.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("confirmed", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(g).astype(np.int32).tobytes() for g in word_beginnings(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["confirmed"], pa.array(found, pa.binary())], ["confirmed", "grams"])

    rows = sorted((r.confirmed, bytes(r.grams)) for r in sample.mapInArrow(run, "confirmed boolean, grams binary").collect())
    marked = np.array([c for c, _ in rows], bool)
    if not marked.any() or marked.all():
        raise NothingToLearnFrom("both confirmed toxic and other documents are needed to learn from")
    grams = [np.frombuffer(g, np.int32) for _, g in rows]
    toxic_in, other_in = (np.bincount(np.concatenate([g for g, m in zip(grams, marked) if m == side]), minlength=1 << BITS) for side in (True, False))
    rate = (toxic_in + 0.5) / (marked.sum() + 1)
    odds = np.where(toxic_in >= 3, np.log(rate * (1 - prior) / ((other_in + 0.5) / ((~marked).sum() + 1))), 0) * np.sqrt(rate)
    chosen_grams = np.argsort(-odds, kind="stable")[:FEATURES]
    slots = np.full(1 << BITS, -1, np.int32)
    slots[chosen_grams] = np.arange(FEATURES)
    x = np.zeros((len(rows), FEATURES), np.float32)
    for row, g in zip(x, grams):
        found = slots[g]
        row[found[found >= 0]] = 1
    return ToxicityModel(slots, *nonnegative_risk_weights(x, marked, prior))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from the whole ``text``
    alone.  NULL counts as empty; an empty text has the score of no evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
