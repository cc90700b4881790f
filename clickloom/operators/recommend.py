"""The best unseen pages of every profile, by the dot product of vectors.

A dot product is at most the product of both vectors' lengths.  Pages are
therefore packed into blocks of similar length.  The block with the longest
vectors gives every profile its first n pages; after that a profile meets only
blocks long enough to beat the last of them.  The result is that of comparing
every profile with every page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom._tasks import ship_with_tasks
from clickloom.session import stored

ship_with_tasks(__name__)

#: Scores held at once by a task.
SCORES = 4_000_000
#: Scores are rounded to single precision, so bounds are a little wider.
SLACK = 1e-5


def best_unseen(profiles: DataFrame, pages: DataFrame, n: int) -> DataFrame:
    """Each profile's ``n`` pages with the highest scores (ties to the smaller
    iid), without those in its ``seen``: uid, iid, score, rank.

    ``profiles`` has uid, vector and seen (a list of iids), ``pages`` has iid
    and vector."""
    profiles = profiles.select("uid", "vector", "seen", _length().alias("length"))
    blocks = page_blocks(pages)
    longest = blocks.select("block", "reach").orderBy(F.desc("reach"), "block").take(2)
    first = F.col("block") == longest[0].block
    anything = {"floor": F.lit(float("-inf")), "reach": F.lit(float("inf"))}
    start = _packed(profiles.withColumns(anything), "profiles").drop("reach")
    found = _scored(start.crossJoin(F.broadcast(blocks.where(first))), n)
    if len(longest) == 1:
        return _ranked(found, n)
    found = stored(found, "first_pages")
    more = _scored(comparisons(with_floor(profiles, found, n), blocks.where(~first), longest[1].reach), n)
    return _ranked(found.unionByName(more), n)


def page_blocks(pages: DataFrame) -> DataFrame:
    """Pages in blocks of similar length, one row each; ``reach`` is the
    length of a block's longest vector."""
    rows = pages.select("iid", "vector", _length().alias("reach")).orderBy(F.desc("reach"))
    return stored(_packed(rows, "pages").withColumn("block", F.array_min("pages.iid")), "page_blocks")


def with_floor(profiles: DataFrame, found: DataFrame, n: int) -> DataFrame:
    """Profiles with the score that a further page must reach (``floor``), and
    ``reach``: a page's length times this must be 1 at least."""
    last = found.groupBy("uid").agg(F.when(F.count("iid") >= n, F.min("score")).alias("floor"))
    floor = F.coalesce("floor", F.lit(float("-inf")))
    reach = F.when(floor > 0, F.col("length") / floor).otherwise(F.lit(float("inf")))
    return profiles.join(last, "uid", "left").withColumns({"floor": floor, "reach": reach})


def comparisons(profiles: DataFrame, blocks: DataFrame, longest: float) -> DataFrame:
    """Packs of profiles beside each block that may hold a better page."""
    waiting = profiles.where(F.col("reach") * F.lit(longest) >= 1 - SLACK).orderBy(F.desc("reach"))
    packs = _packed(waiting, "profiles").withColumnRenamed("reach", "wanted").repartition(F.array_min("profiles.uid"))
    return packs.join(blocks, F.col("wanted") * F.col("reach") >= 1 - SLACK)


def _length():
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.sqrt(squares)


def _packed(rows: DataFrame, name: str) -> DataFrame:
    """Neighbouring rows as one list, with the largest ``reach`` among them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                reach = batch.column("reach").to_numpy().max()
                whole = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.to_struct_array())
                yield pa.RecordBatch.from_arrays([pa.array([reach]), whole], ["reach", name])

    return rows.mapInArrow(run, T.StructType().add("reach", "double").add(name, T.ArrayType(rows.schema)))


def _scored(pairs: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for profiles, pages in zip(batch.column("profiles"), batch.column("pages")):
                yield from _best(profiles.values, pages.values, n)

    return pairs.select("profiles", "pages").mapInArrow(run, "uid int, iid int, score float")


def _vectors(rows: pa.StructArray) -> np.ndarray:
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)


def _best(profiles: pa.StructArray, pages: pa.StructArray, n: int) -> Iterator[pa.RecordBatch]:
    """The n best unseen pages of a block for each profile, from its floor up."""
    order = np.argsort(pages.field("iid").to_numpy())
    iids = pages.field("iid").to_numpy()[order]
    vectors = _vectors(pages)[order].T
    step = max(1, SCORES // len(iids))
    for start in range(0, len(profiles), step):
        some = profiles.slice(start, step)
        scores = (_vectors(some) @ vectors).astype(np.float32)
        seen = some.field("seen").flatten().to_numpy()
        row = np.repeat(np.arange(len(some)), some.field("seen").value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(iids, seen), len(iids) - 1)
        here = iids[place] == seen
        scores[row[here], place[here]] = -np.inf

        floor = some.field("floor").to_numpy()
        better = np.flatnonzero(scores.max(axis=1) >= floor)
        scores, floor = scores[better], floor[better]
        if len(iids) > n:
            floor = np.maximum(floor, np.partition(scores, len(iids) - n, axis=1)[:, len(iids) - n])
        row, place = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        score = scores[row, place]
        ranked = np.lexsort((place, -score, row))
        ranked = ranked[np.arange(len(row)) - np.searchsorted(row, row) < n]
        uids = some.field("uid").to_numpy()[better]
        yield pa.RecordBatch.from_arrays(
            [pa.array(uids[row[ranked]]), pa.array(iids[place[ranked]]), pa.array(score[ranked])], ["uid", "iid", "score"]
        )


def _ranked(found: DataFrame, n: int) -> DataFrame:
    best_first = Window.partitionBy("uid").orderBy(F.desc("score"), "iid")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
