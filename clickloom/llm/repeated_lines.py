"""Lines that repeat across documents, word for word or with one word changed.

Equal lines meet by the hash of their words.  For lines that differ a little,
every line gives all its variants with one word left out: two lines within one
edit (a word changed, added or dropped) share a variant.  A line can only have
such a partner if its first or second half occurs in another line too, so the
variants are made for those lines alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.llm.hashing import BASE, INVERSE_BASE, chunks, mix, text_bytes, word_hashes
from clickloom.operators.graph import connected_components
from clickloom.session import shared_dir

ship_with_tasks(__name__)

# Shorter lines never count as repeated.
LEAST_WORDS = 3
# One edit is allowed in lines of at least so many words.
EDITED_WORDS = 8
# Kinds of variants: the line itself, without one word, and without the word at one place.
WHOLE, WITHOUT, CHANGED = range(3)
# A line without a word meets the line that lacks it; lines with a changed word at one place meet each other.
MET = {WHOLE: WITHOUT, WITHOUT: WHOLE, CHANGED: CHANGED}
# After so many rounds over all lines, groups of at most so many variants are settled whole.
ROUNDS = 3
GROUP_VARIANTS = 100_000
LINES = "doc_id bigint, line int, whole bigint, halves array<bigint>"


class _Runs:
    """Hashes of runs of words, from running sums."""

    def __init__(self, words: np.ndarray) -> None:
        size = len(words) + 2
        steps = np.full((2, size), (BASE,), np.uint64)
        steps[1] = INVERSE_BASE
        steps[:, 0] = 1
        self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.up[: len(words)], dtype=np.uint64)))

    def plain(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.down[a]

    def tagged(self, a: np.ndarray, b: np.ndarray, size: np.ndarray, side: int) -> np.ndarray:
        return mix(self.plain(a, b) + size.astype(np.uint64) * np.uint64(4) + np.uint64(side))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every line, and of its halves as they would be compared with a
    line of as many words and of one word less or more."""
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        ids = batch["doc_id"].to_numpy()
        for first, last in chunks(bounds):
            start = bounds[first]
            part, edges = data[start : bounds[last]], bounds[first : last + 1] - start
            words, _, begins = word_hashes(part, edges)
            ends = np.flatnonzero(part == 10)
            starts = np.union1d(edges[:-1][edges[:-1] < len(part)], ends + 1)
            starts = starts[starts < len(part)]
            document = np.searchsorted(edges, starts, "right") - 1
            line = np.arange(len(starts)) - np.searchsorted(starts, edges[document])
            a = np.searchsorted(begins, starts)
            b = np.append(a[1:], len(words))
            kept = b - a >= LEAST_WORDS
            a, b, document, line = a[kept], b[kept], document[kept], line[kept]
            if not len(a):
                continue
            runs, size = _Runs(words), b - a
            half, less = a + size // 2, a + (size - 1) // 2
            halves = np.stack([
                runs.tagged(a, half, size, 0), runs.tagged(half, b, size, 1),
                runs.tagged(a, less, size - 1, 0), runs.tagged(less + 1, b, size - 1, 1),
            ], 1).view(np.int64)
            counts = np.where(size >= EDITED_WORDS, 4, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[first + document]),
                    pa.array(line.astype(np.int32)),
                    pa.array(runs.tagged(a, b, size, 2).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(halves[counts > 0].ravel())),
                ],
                ["doc_id", "line", "whole", "halves"],
            )


def _variant_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Variants of every line: the line itself and the line without each of
    its words, to find added words, and again with the place of the missing
    word, to find changed ones."""
    for batch in batches:
        found, owners, kinds = [], [], []
        first, second = batch["first_half"].to_pylist(), batch["second_half"].to_pylist()
        data, bounds = text_bytes(batch["content"])
        words, index, _ = word_hashes(data, bounds)
        runs = _Runs(words)
        for row, (a, b) in enumerate(zip(index, index[1:])):
            # A shared first half leaves the edit to the second, and the other way round.
            middle = (a + b) // 2
            at = np.arange(a if second[row] else max(a, middle - 1), b if first[row] else min(b, middle + 2))
            without = runs.plain(np.full(len(at), a), at) + runs.plain(at + 1, np.full(len(at), b)) * runs.up[at - a]
            whole = runs.plain(np.array([a]), np.array([b]))
            found += [mix(np.concatenate((whole, without))), mix(without + mix((at - a + 1).astype(np.uint64)))]
            owners.append(np.full(2 * len(at) + 1, row))
            kinds.append(np.repeat([WHOLE, WITHOUT, CHANGED], [1, len(at), len(at)]))
        if found:
            owner = pa.array(np.concatenate(owners))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(kinds).astype(np.int8)), batch["place"].take(owner)],
                ["variant", "kind", "place"],
            )


def within_one_edit(a: str, b: str) -> bool:
    """Whether the words of ``a`` become those of ``b`` by at most one word
    changed, added or dropped; A-Z counts as a-z."""
    x, y = (text.encode().lower().split() for text in (a, b))
    if abs(len(x) - len(y)) > 1:
        return False
    same = next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    return x[same + (len(x) >= len(y)) :] == y[same + (len(y) >= len(x)) :]


def _settle_group(variants: pd.DataFrame) -> pd.DataFrame:
    """Goes through the lines of one group in order: a line stays if no
    earlier line that stays shares a variant with it."""
    earliest: dict[tuple[int, int], int] = {}
    rows = []
    for (doc_id, line), of_line in variants.groupby(["doc_id", "line"], sort=True):
        own = list(zip(of_line["variant"], of_line["kind"]))
        kept = min((earliest[v, MET[kind]] for v, kind in own if (v, MET[kind]) in earliest), default=None)
        if kept is None:
            for key in own:
                earliest.setdefault(key, (doc_id, line))
        rows.append((doc_id, line, *(kept or (None, None))))
    return pd.DataFrame(rows, columns=["doc_id", "line", "kept_doc_id", "kept_line"]).astype({"kept_doc_id": "Int64", "kept_line": "Int32"})


def _settled_groups(lines: DataFrame) -> DataFrame:
    """Settles every group of near lines that is small enough for one task."""
    open_variants = lines.where("NOT stays").select("variant").distinct()
    held = lines.join(open_variants, "variant").withColumn("node", F.xxhash64("place")).checkpoint()
    hubs = held.groupBy("variant").agg(F.min("node").alias("hub"))
    groups = connected_components(held.join(hubs, "variant").select("node", "hub"), "node", "hub")
    placed = held.join(groups, "node").checkpoint()
    small = placed.groupBy("label").count().where(F.col("count") <= GROUP_VARIANTS).select("label")
    settled = (
        placed.join(small, "label").select("label", "variant", "kind", "place.*").groupBy("label")
        .applyInPandas(_settle_group, "doc_id bigint, line int, kept_doc_id bigint, kept_line int")
    )
    kept = F.when(F.col("kept_doc_id").isNotNull(), F.struct(F.col("kept_doc_id").alias("doc_id"), F.col("kept_line").alias("line")))
    return settled.select(F.struct("doc_id", "line").alias("place"), kept.alias("kept"), F.col("kept_doc_id").isNotNull().alias("goes")).checkpoint()


def _settled_firsts(lines: DataFrame) -> DataFrame:
    """Settles the lines whose earlier neighbours are settled."""
    earliest = lines.groupBy("variant").agg(*(
        F.min(F.when((F.col("kind") == other) & (F.col("stays") == stays), F.col("place"))).alias(f"{name}_{kind}")
        for kind, other in MET.items() for name, stays in (("kept", True), ("open", False))
    ))
    own = lambda name: F.min(F.coalesce(*(F.when(F.col("kind") == kind, F.col(f"{name}_{kind}")) for kind in MET))).alias(name)
    return (
        lines.where("NOT stays").join(earliest, "variant").groupBy("place").agg(own("kept"), own("open"))
        .select("place", "kept", F.expr("coalesce(kept < place, false)").alias("goes"), F.expr("coalesce(open >= place, true)").alias("first"))
        .where("goes OR first").drop("first").checkpoint()
    )


def _repeats_of_staying_lines(variants: DataFrame) -> DataFrame:
    """Lines that share a variant with an earlier line that stays, and the
    earliest such line.

    A line stays if no earlier line that stays is near it.  A few rounds over
    all lines settle most of them.  What is left are chains of near lines:
    each small group of these is settled at once, so that a long chain needs
    no round for each of its links.
    """
    of = lambda kind: F.when(F.col("kind") == kind, F.col("place"))
    shared = variants.groupBy("variant").agg(
        F.min(of(CHANGED)).alias("least"), F.max(of(CHANGED)).alias("most"), F.min(of(WHOLE)).alias("whole"), F.min(of(WITHOUT)).alias("without")
    ).where("least != most OR (whole IS NOT NULL AND without IS NOT NULL)").select("variant")
    lines = variants.join(shared, "variant").distinct().withColumn("stays", F.lit(False)).checkpoint()
    gone = []
    while not lines.where("NOT stays").isEmpty():
        settled = _settled_groups(lines) if len(gone) % (ROUNDS + 1) == ROUNDS else _settled_firsts(lines)
        gone.append(settled.where("goes").select("place", "kept"))
        lines = (
            lines.join(settled.select("place", "goes"), "place", "left").where("goes IS NULL OR NOT goes")
            .select("variant", "kind", "place", (F.col("stays") | F.col("goes").isNotNull()).alias("stays")).checkpoint()
        )
    return reduce(DataFrame.union, gone) if gone else lines.select("place", F.col("place").alias("kept"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, and that earlier line.

    Takes ``doc_id`` and ``text``.  Lines end at a line feed and are numbered
    from 0; order is by ``doc_id``, then line.  Returns ``doc_id``, ``line``,
    ``kept_doc_id`` and ``kept_line``.  Equal lines of at least three words
    repeat the first of them.  The first of equal lines repeats an earlier
    line within one edit that stays itself, if it has at least eight words.  Rows without
    ``doc_id`` or text take no part; rows that share a ``doc_id`` count as one
    document.
    """
    shared_dir(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    lines = texts.mapInArrow(_line_rows, LINES).withColumn("place", F.struct("doc_id", "line")).drop("doc_id", "line")
    firsts = lines.groupBy("whole").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.min("halves").alias("halves")).checkpoint()
    equal = (
        lines.select("whole", "place").join(firsts.where("first != last").select("whole", "first"), "whole")
        .where("place != first").select("place", F.col("first").alias("kept")).distinct()
    )

    half = Window.partitionBy("half").orderBy("first")
    partnered = (
        firsts.select("first", F.posexplode("halves").alias("side", "half"))
        .withColumns({"before": F.lag("first").over(half), "after": F.lead("first").over(half)})
        .where("before != first OR after != first")
        .groupBy("first").agg(F.expr("bool_or(side % 2 = 0)").alias("first_half"), F.expr("bool_or(side % 2 = 1)").alias("second_half"))
        .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "first_half", "second_half")).alias("wanted"))
    )
    contents = (
        texts.join(partnered, "doc_id").select("doc_id", "wanted", F.split("text", "\n").alias("all"))
        .select("doc_id", F.explode(F.transform("wanted", lambda w: F.struct(w.alias("of"), F.get("all", w["line"]).alias("content")))).alias("l"))
        .select(F.struct("doc_id", "l.of.line").alias("place"), "l.content", "l.of.first_half", "l.of.second_half").dropDuplicates(["place"]).checkpoint()
    )
    variants = contents.mapInArrow(_variant_rows, "variant bigint, kind tinyint, place struct<doc_id:bigint,line:int>")
    pairs = _repeats_of_staying_lines(variants)
    close = (
        pairs.join(contents.select("place", "content"), "place").withColumnRenamed("content", "later")
        .join(contents.select(F.col("place").alias("kept"), F.col("content").alias("earlier")), "kept")
        .where(F.udf(within_one_edit, "boolean", useArrow=True)("later", "earlier")).groupBy("place").agg(F.min("kept").alias("kept"))
    )
    return equal.union(close).select("place.doc_id", "place.line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated lines.  A document that has only
    such lines goes; all other rows and columns stay."""
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    lines = F.filter(F.split("row.text", "\n"), lambda _, k: ~F.array_contains("lines", k))
    # Other columns travel in a struct, so none can clash.
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    left = joined.select("row", text.alias("text"), F.col("lines").isNull().alias("whole")).where(F.col("whole") | F.col("text").rlike(r"\S"))
    return left.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
