"""Hard negatives: rows of another label that score nearly as high for an
anchor as its positives do.

Scores are exact integers: components times 256, rounded down, multiplied as
``int64`` matrices by Strassen's recursion.  Anchors and candidates meet in
tiles, each anchor block with each candidate block once.  A tile keeps a few
best rows for each anchor, and what tiles keep merges into what the whole table
would give: first the best positives, then, for the score window that each
positive opens, the best negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom._tasks import ship_with_tasks
from clickloom.session import shared_dir

ship_with_tasks(__name__)

SCALE = 256.0
# Sides of a product from which Strassen's recursion goes on.
SMALL = 32
# Rows that one tile holds about, and blocks of candidates at least.
ANCHORS = 4_096
CANDIDATES = 32_768
LEAST_BLOCKS = 48
# Candidates that are scored at a time.
STRIP = 2_048
POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of ``int64`` arrays with seven half-size products for
    each eight.  Odd sides are padded with zeros.  Sums that overflow on the
    way come out right, as long as the result fits."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= SMALL:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :j], out[i:, j:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def _whole_numbers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled vectors, one in a row, padded with zeros to ``width``."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    scaled = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
    if len(scaled) and np.abs(scaled).max() >= 2.0**62:
        raise ValueError("a component is too large for exact scores")
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = scaled.astype(np.int64)
    return out


def _scores(anchors: pa.Table, candidates: pa.Table):
    """Strips of the tile: the places of some candidates, and every anchor's
    scores for them.  Candidates come in order of their ids."""
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates))
    a, b = _whole_numbers(anchors["vector"], width), _whole_numbers(candidates["vector"], width)
    if width * max(-int(a.min(initial=0)), int(a.max(initial=0))) * max(-int(b.min(initial=0)), int(b.max(initial=0))) >= 2**63:
        raise ValueError("components are too large for exact scores")
    for start in range(0, len(b), STRIP):
        yield start, multiply(a, np.ascontiguousarray(b[start : start + STRIP].T))


def _one_of_each(rows: pa.Table) -> pa.Table:
    """Rows in order of their ids, repeated ids once: with the least label,
    then the least vector."""
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        labels, vectors = rows["label"].to_pylist(), rows["vector"].to_pylist()
        order = np.array(sorted(order.tolist(), key=lambda i: (ids[i], labels[i], vectors[i])))
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return rows.take(order)


def _merge(held: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of two lists: higher scores, then smaller ids."""
    ids, scores = np.concatenate([held[0], ids]), np.concatenate([held[1], scores])
    if len(ids) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[enough], scores[enough]
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


NONE = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _usable(vectors: DataFrame) -> DataFrame:
    numbers = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast(numbers).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  A row's score is its inner product with the
    anchor; higher scores come first and ties go to the smaller id.  Positives
    are the anchor's best other rows of the same label.  Negatives have another
    label and a score of ``least`` to ``most`` percent of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; with too few rows, all there are.

    Rows with a NULL id, label or vector, or with a NULL or non-finite
    component, take no part.  Shorter vectors count as padded with zeros.  Rows
    that repeat an id count once, with their least label and vector.
    """
    shared_dir(vectors.sparkSession)
    usable = _usable(vectors)
    size = vectors.count()
    candidate_blocks = max(LEAST_BLOCKS, -(-size // CANDIDATES))
    # One more count, of ids only, bounds the anchors that a tile holds.
    anchor_blocks = max(1, -(-vectors.where(is_anchor).count() // ANCHORS))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.withColumns({"a": every(anchor_blocks), "c": block(candidate_blocks)}).groupBy("a", "c")

    def in_tiles(anchors: DataFrame, search, schema: str) -> DataFrame:
        return anchors.withColumns({"a": block(anchor_blocks), "c": every(candidate_blocks)}).groupBy("a", "c").cogroup(candidates).applyInArrow(search, schema)

    def best_positives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and others.num_rows:
            anchors, others = _one_of_each(anchors), _one_of_each(others)
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            own = list(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist()))
            best = [NONE] * len(own)
            for start, scores in _scores(anchors, others):
                some_ids, some_labels = ids[start : start + STRIP], labels[start : start + STRIP]
                for i, (anchor, label) in enumerate(own):
                    alike = np.flatnonzero((some_labels == label) & (some_ids != anchor))
                    best[i] = _merge(best[i], some_ids[alike], scores[i, alike], positives)
            found = [(anchor, *pair) for (anchor, _), (i, s) in zip(own, best) for pair in zip(i.tolist(), s.tolist())]
        return _table(found, POSITIVES)

    def best_negatives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and others.num_rows:
            anchors, others = _one_of_each(anchors), _one_of_each(others)
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            own = list(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist()))
            best = [[NONE] * len(opened) for _, _, opened in own]
            for start, scores in _scores(anchors, others):
                some_ids, some_labels = ids[start : start + STRIP], labels[start : start + STRIP]
                for i, (_, label, opened) in enumerate(own):
                    other = np.flatnonzero(some_labels != label)
                    other_ids, other_scores = some_ids[other], scores[i, other]
                    for j, positive in enumerate(opened):
                        # Bounds as whole numbers: rounded up and down.
                        low, high = -(-least * positive["score"] // 100), most * positive["score"] // 100
                        inside = (other_scores >= low) & (other_scores <= high)
                        best[i][j] = _merge(best[i][j], other_ids[inside], other_scores[inside], negatives)
            found = [
                (anchor, positive["id"], negative, positive["score"], score)
                for (anchor, _, opened), lists in zip(own, best)
                for positive, (i, s) in zip(opened, lists)
                for negative, score in zip(i.tolist(), s.tolist())
            ]
        return _table(found, NEGATIVES)

    anchors = usable.where(is_anchor)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = in_tiles(anchors, best_positives, POSITIVES).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    opened = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))).alias("positives")
    )
    # New columns, as the two sides of a tile come from one table.
    opened = anchors.join(opened.checkpoint(), "vec_id").select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector", "positives")])
    found = in_tiles(opened, best_negatives, NEGATIVES)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
