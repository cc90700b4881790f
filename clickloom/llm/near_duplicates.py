"""Near-duplicate documents by Jaccard similarity of their word shingles.

Every document is a set of distinct five-word shingles, and two documents
link when their sets' Jaccard similarity reaches the threshold.  The join
finds those links with partition-and-enumerate signatures:

* Sets fall into overlapping size bands, so that any two sets that could
  link share a band.  Within a band, linked sets differ in at most ``k``
  shingles.
* Each band cuts the domain of shingle hashes into more than ``k`` ranges.
  The contents of each non-empty range are one signature.  Shingles that
  differ touch at most ``k`` ranges, so linked sets share all other
  signatures, whatever their size.
* A set keeps only its ``k + 1 + s`` least signatures, in the order of their
  hashes.  Linked sets then still share ``s + 1``.
* Of these it leaves out the ``s`` that most other sets share, and still
  meets every set it links with.  Passages that many unlike documents hold so
  bring few comparisons.
* Sets with an equal signature are compared exactly, first with one centre
  per signature, so a group of thousands of copies costs a few comparisons
  each.  Then sets that share a signature but are not yet in one component
  are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.llm.hashing import BASE, mix, shingle_sets
from clickloom.operators.graph import connected_components
from clickloom.session import run_dir

ship_with_tasks(__name__)

WIDTH = 5
PERCENT = 80
# Largest set size of a band, in smallest ones.
SPAN = 3
# Signatures that a set keeps beyond those it needs, to leave out the most shared ones.
SPARE = 24


@lru_cache(maxsize=None)
def _band(number: int, percent: int) -> tuple[float, float, int]:
    """Smallest and largest set size of a band, and its number of ranges."""
    low = percent / (100 - percent) * (SPAN * percent / 100) ** number
    high = SPAN * low
    return low, high, ceil(1.25 * _most_apart(2 * high, percent)) + 2


def _most_apart(sizes: float, percent: int) -> int:
    """Shingles in which two linked sets can differ, from the sum of their sizes."""
    return int(sizes * (100 - percent) / (100 + percent) + 1e-9)


def _bands(size: int, percent: int) -> Iterator[tuple[int, float, int]]:
    if percent <= 50:
        raise ValueError("the similarity must be above 50 percent")
    least = percent / (100 - percent)
    if size < least:
        return
    top = int(log(size / least) / log(SPAN * percent / 100) + 1e-9) + 1
    for number in range(max(0, top - 3), top + 1):
        low, high, ranges = _band(number, percent)
        if low <= size <= high:
            yield number, high, ranges


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for the whole set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def signatures(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Band, number of signatures the set can spare (negative: none) and
    signatures, for each band of the set's size."""
    size = len(shingles)
    for number, high, ranges in _bands(size, percent):
        place = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        salt = mix(np.array([number + 1], np.uint64))
        found = mix(np.add.reduceat(shingles, cuts) * BASE + place[cuts] + salt)
        apart = _most_apart(size + min(100 * size / percent, high), percent)
        spare = min(len(found) - apart - 1, SPARE)
        if spare < 0:
            # Too few non-empty ranges to be sure of a common one: two such sets meet on any common shingle.
            found = np.concatenate((found, mix(shingles + salt)))
        else:
            found = np.sort(found)[: apart + 1 + spare]
        yield number, spare, found


def _document_keys(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "set_key"]
            )

    return run


SIGNATURES = "sig bigint, set_key bigint, band tinyint, spare int, met tinyint"


def _signature_rows(width: int, percent: int):
    """One row per set and signature.  ``met`` is 0 unless sets of the batch
    share the signature, then 1 for the first and 2 for the others.  Only the
    first has to meet the sets of other batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            sigs, keys, bands, spares = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                for band, spare, found in signatures(shingles, percent):
                    sigs.append(found)
                    keys.append(key)
                    bands.append(band)
                    spares.append(spare)
            if not sigs:
                continue
            counts = [len(found) for found in sigs]
            sig = np.concatenate(sigs).view(np.int64)
            order = np.argsort(sig, kind="stable")
            repeats = np.concatenate(([False], np.diff(sig[order]) == 0, [False]))
            met = np.empty(len(sig), np.int8)
            met[order] = np.where(repeats[:-1], 2, repeats[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(sig),
                    pa.array(np.repeat(np.array(keys, np.int64), counts)),
                    pa.array(np.repeat(np.array(bands, np.int8), counts)),
                    pa.array(np.repeat(np.array(spares, np.int32), counts)),
                    pa.array(met),
                ],
                ["sig", "set_key", "band", "spare", "met"],
            )

    return run


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written to ``path`` and read from there."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _shared_signatures(texts: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Sets by signature, for the signatures through which a set must meet
    others.

    A set can do without its ``spare`` most shared signatures: of those that
    two linked sets have in common, both then still keep the least shared one.
    What remains of most sets are signatures that no other set has.
    """
    # Sets that have met are spread out, so a passage in every document fills no task.
    meeting = Window.partitionBy("sig", "apart").orderBy("set_key")
    shared = _stored(
        texts.mapInArrow(_signature_rows(width, percent), SIGNATURES)
        .withColumn("apart", F.when(F.col("met") == 2, F.pmod("set_key", F.lit(1024))))
        .withColumns({"before": F.lag("set_key").over(meeting), "after": F.lead("set_key").over(meeting)})
        .where("met > 0 OR before != set_key OR after != set_key")
        .select("sig", "set_key", "band", "spare")
        .distinct(),
        f"{folder}/shared",
    )
    sharers = shared.groupBy("sig").agg(F.count(F.lit(1)).alias("sharers"))
    of_set = Window.partitionBy("set_key", "band")
    return _stored(
        shared.join(sharers, "sig")
        .withColumn("place", F.row_number().over(of_set.orderBy(F.desc("sharers"), "sig")))
        .withColumn("weight", F.sum("sharers").over(of_set))
        .where("place > spare").select("sig", "set_key", "weight"),
        f"{folder}/signatures",
    )


SETS = "set_key bigint, text string, size int, odd array<bigint>"


def _sets(width: int):
    """Texts with shingles, the size of their sets, and for 1,024 ranges of
    hashes whether the range holds an odd number (as bits).  Two sets differ
    in at least as many shingles as in such bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, odd = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                keys.append(set_key(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                odd.append(np.packbits(np.bincount(shingles >> np.uint64(64 - 10), minlength=1024) % 2 == 1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch["text"], pa.array(sizes, pa.int32()), pa.array(odd, pa.list_(pa.int64()))],
                ["set_key", "text", "size", "odd"],
            )

    return run


def _similar(width: int, percent: int):
    """Keeps the pairs whose texts reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = []
            for a, b in zip(shingle_sets(batch["of_a"], width), shingle_sets(batch["of_b"], width)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                reached.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(reached, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets reach the similarity.

    Texts travel to the comparison, not their shingles, which take several
    times the room once compressed.
    """
    both = (
        pairs.join(sets.select(F.col("set_key").alias("b"), F.col("text").alias("of_b")), "b")
        .join(sets.select(F.col("set_key").alias("a"), F.col("text").alias("of_a")), "a")
    )
    return both.mapInArrow(_similar(width, percent), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Size and component of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest ``doc_id`` that links of at least
    ``percent`` percent Jaccard similarity reach, itself included.

    A text with fewer than ``width`` words is one shingle.  NULL texts and
    texts without words have none and are components of their own.  Repeated
    rows stay, in one component.  Rows without ``doc_id`` join their
    component but never name it.
    """
    folder = run_dir(documents.sparkSession, "near_duplicates")
    texts = documents.select("doc_id", "text")
    keys = _stored(texts.mapInArrow(_document_keys(width), "doc_id bigint, n_shingles bigint, set_key bigint"), f"{folder}/keys")

    rows = _shared_signatures(texts.select("text"), width, percent, folder)
    pairs = _pairs_with_centres(rows).checkpoint()
    in_play = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    chosen = keys.join(in_play, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("chosen")).select("chosen").distinct()
    of_chosen = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi").select("text")
    sets = _stored(of_chosen.mapInArrow(_sets(width), SETS).where("set_key IS NOT NULL"), f"{folder}/sets")

    links = _links(pairs, sets, width, percent).checkpoint()
    labels = connected_components(links)
    rest = _links(_pairs_between_components(rows, labels, sets, percent), sets, width, percent).checkpoint()
    if not rest.isEmpty():
        labels = connected_components(links.union(rest))

    placed = keys.join(labels, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_key").alias("place")
    ).checkpoint()
    names = placed.where("place IS NOT NULL").groupBy("place").agg(F.min("doc_id").alias("least"))
    return placed.join(names, "place", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _pairs_with_centres(rows: DataFrame) -> DataFrame:
    """Every set with one centre of each signature it has: the set that
    shares most with others, such as the text that all others were copied
    from."""
    centres = rows.groupBy("sig").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("centre"))
    return (
        rows.join(centres, "sig").where("centre != set_key")
        .select(F.least("centre", "set_key").alias("a"), F.greatest("centre", "set_key").alias("b")).distinct()
    )


def _pairs_between_components(rows: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a signature but no component yet, without
    those whose odd ranges show that they differ too much."""
    placed = rows.join(labels, F.col("set_key") == F.col("node"), "left").select(
        "sig", "set_key", F.coalesce("label", "set_key").alias("place")
    )
    unsettled = placed.groupBy("sig").agg(F.min("place").alias("least"), F.max("place").alias("most")).where("least != most")
    held = placed.join(unsettled.select("sig"), "sig").join(sets.select("set_key", "size", "odd"), "set_key").checkpoint()
    a, b = held.alias("a"), held.alias("b")
    apart = " + ".join(f"bit_count(a.odd[{i}] ^ b.odd[{i}])" for i in range(16))
    return (
        a.join(b, F.expr(
            f"a.sig = b.sig AND a.set_key < b.set_key AND a.place != b.place"
            f" AND ({100 + percent}) * ({apart}) <= ({100 - percent}) * (a.size + b.size)"
        ))
        .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"))
        .distinct()
    )
