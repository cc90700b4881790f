"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of the whole document.  Their responses
are averaged within overlapping chunks, a second layer looks for chunks of bad
text, each of its units keeps its strongest chunk, and one logistic unit turns
them into a probability.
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
from clickloom.llm.hashing import text_bytes

ship_with_tasks(__name__)

WIDTH = 8
STRIDE = 4
FILTERS = 16
UNITS = 12
# Filter positions in a chunk (256 bytes) and between the starts of two chunks.
CHUNK = 64
STEP = 32
BLOCK_BYTES = STRIDE * STEP * 4096


@dataclass
class QualityNetwork:
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    units: np.ndarray  # (FILTERS + 1) x UNITS, bias last
    output: np.ndarray  # UNITS + 1, bias last

    def chunk_means(self, data: np.ndarray) -> np.ndarray:
        """Mean filter responses of every chunk of ``data``."""
        places = max(1, -(-(len(data) - WIDTH) // STRIDE) + 1)
        padded = np.zeros(places * STRIDE + WIDTH, np.uint8)
        padded[: len(data)] = data[: len(padded)]
        responses = self.filters[0][padded[0 : places * STRIDE : STRIDE]]
        for k in range(1, WIDTH):
            responses += self.filters[k][padded[k : k + places * STRIDE : STRIDE]]
        np.maximum(responses, 0, out=responses)
        starts = np.arange(0, max(1, places - STEP), STEP)
        halves = np.add.reduceat(responses, np.arange(0, places, STEP), axis=0)
        sums = halves[: len(starts)].copy()
        sums[: len(halves) - 1] += halves[1 : len(starts) + 1]
        return sums / np.minimum(CHUNK, places - starts)[:, None]

    def strongest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each unit its largest response and chunk; and all chunk means."""
        means = self.chunk_means(data)
        responses = np.maximum(means @ self.units[:-1] + self.units[-1], 0)
        return responses.max(0), responses.argmax(0), means

    def score(self, data: np.ndarray) -> float:
        """Chance that the text is good.  Long texts go block by block, and
        blocks overlap by a chunk."""
        best = np.zeros(UNITS, np.float32)
        for start in range(0, max(1, len(data)), BLOCK_BYTES):
            block = data[start : start + BLOCK_BYTES + STRIDE * CHUNK]
            best = np.maximum(best, self.strongest(block)[0])
        return float(1 / (1 + np.exp(-np.clip(best @ self.output[:-1] + self.output[-1], -30, 30))))


def train_network(texts: list[np.ndarray], good: np.ndarray, epochs: int = 7, batch: int = 32, seed: int = 1) -> QualityNetwork:
    """Fit all layers by gradient descent on the log loss; both classes count
    equally.  Only the strongest chunk of each unit passes its error back."""
    rng = np.random.default_rng(seed)
    net = QualityNetwork(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.vstack([rng.normal(0, 0.5, (FILTERS, UNITS)), np.zeros((1, UNITS))]).astype(np.float32),
        np.append(rng.normal(0, 0.3, UNITS), 0).astype(np.float32),
    )
    layers = [net.filters, net.units, net.output]
    means, squares = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            slopes = [np.zeros_like(p) for p in layers]
            for i in chosen:
                _add_slopes(net, texts[i], float(good[i]), weight[i] / len(chosen), slopes)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for p, slope, mean, square in zip(layers, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return net


def _add_slopes(net: QualityNetwork, data: np.ndarray, target: float, weight: float, slopes: list[np.ndarray]) -> None:
    best, where, means = net.strongest(data)
    chance = 1 / (1 + np.exp(-np.clip(best @ net.output[:-1] + net.output[-1], -30, 30)))
    error = np.float32(weight * (chance - target))
    slopes[2] += error * np.append(best, 1)
    back = error * net.output[:-1] * (best > 0)
    for chunk in np.unique(where[best > 0]):
        own = np.where((where == chunk) & (best > 0), back, 0)
        slopes[1] += np.outer(np.append(means[chunk], 1), own)
        of_means = net.units[:-1] @ own
        part = data[chunk * STEP * STRIDE :][: (CHUNK - 1) * STRIDE + WIDTH]
        places = max(1, min(CHUNK, -(-(len(part) - WIDTH) // STRIDE) + 1))
        padded = np.zeros(places * STRIDE + WIDTH, np.uint8)
        padded[: len(part)] = part
        seen = padded[np.arange(places)[:, None] * STRIDE + np.arange(WIDTH)]
        active = net.filters[np.arange(WIDTH), seen].sum(1) > 0
        passed = active * (of_means / places)
        np.add.at(slopes[0], (np.arange(WIDTH), seen), passed[:, None, :])


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 700) -> QualityNetwork:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), from at most
    ``per_class`` documents of each class, taken by a hash of their id."""
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("quality") == value).select("doc_id", "quality").orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class rows.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    rows = sorted((r.doc_id, r.quality, r.text) for r in sample.select("doc_id", "quality", "text").collect())
    good = np.array([quality == 1 for _, quality, _ in rows], bool)
    if not good.any() or good.all():
        raise NothingToLearnFrom("labelled documents of both classes are needed to learn from")
    return train_network([np.frombuffer(text.encode(), np.uint8) for _, _, text in rows], good)


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from
    the whole ``text`` alone.  NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            scores = [network.score(data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
