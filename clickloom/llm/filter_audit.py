"""How text filters interact: what each removes in every order of applying them.

A document fails some set of filters, its mask.  In an order of the filters it
is removed by the first one of its mask.  Orders that begin alike are next to
each other when all orders are listed alphabetically, so those in which a
filter removes a mask at some step are a few runs of places in that list.
Counts are added where a run begins and taken off where it ends; running sums
over the places then give the removals of every order at once, whatever the
number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import shared_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column, min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3) -> dict[str, Column]:
    """Conditions under which a text fails, by filter: ``A`` too few words,
    ``B`` too few different ones, ``C`` too many capitals, ``D`` symbols of
    markup or code."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        "C": 100 * capitals > capital_percent * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame, failures: Mapping[str, Column], part: Column) -> DataFrame:
    """Documents by ``part`` and ``mask``, with those of good quality and the
    toxic ones among them.

    Bit ``i`` of the mask stands for the ``i``-th of ``failures``, whose
    conditions are on the column ``_text``.  One more bit marks copies: texts
    that a document with a smaller ``doc_id`` holds too.  Copies are counted
    from one row for each text and kind of document, so a text that fills much
    of the table is no load on a task.  Rows without ``doc_id`` are no copies
    and have no labels; of labels that repeat an id any 1 counts.
    """
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = documents.select("doc_id", part.alias("part"), F.coalesce("text", F.lit("")).alias("_text")).select(
        "doc_id", "part", F.unhex(F.sha2(F.col("_text").cast("binary"), 256)).alias("digest"), mask.alias("mask")
    )
    judged = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_text = (
        rows.join(judged, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *kind)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*kind)
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))), F.lit(0)).alias("with_id"),
            F.min("doc_id").alias("first"),
            F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("of_first"),
        )
        .withColumn("first_of_all", F.min("first").over(Window.partitionBy("digest")))
    )
    copies = F.col("with_id") - F.when(F.col("first") == F.col("first_of_all"), F.col("of_first")).otherwise(0)
    split = F.explode(
        F.array(
            F.struct(F.col("mask"), (F.col("n") - copies).alias("n")),
            F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), copies.alias("n")),
        )
    )
    count = lambda which: F.sum(F.when(which, F.col("s.n")).otherwise(0))
    return (
        by_text.select("part", "good", "toxic", split.alias("s"))
        .where("s.n > 0")
        .groupBy("part", F.col("s.mask").alias("mask"))
        .agg(F.sum("s.n").alias("documents"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))
    )


def removal_runs(filters: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: the places of the alphabetical list of
    orders, from ``first`` up to ``end``, where a mask is removed at a step.

    All orders that begin with the same filters are one run.  A mask is removed
    at its last filter if it holds that one and none of the others.
    """
    runs = []
    for step in range(1, filters + 1):
        length = factorial(filters - step)
        for place, begin in enumerate(permutations(range(filters), step)):
            before, here = sum(1 << f for f in begin[:-1]), 1 << begin[-1]
            runs += [
                (mask, step, place * length, (place + 1) * length)
                for mask in range(1 << filters)
                if mask & here and not mask & before
            ]
    return runs


def audit(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``counts`` is as from :func:`failure_counts`; ``filters`` names the bits of
    its masks with one letter each, in alphabetical order.  One row for each
    ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail it but are gone already),
    ``unique_fails`` (they fail nothing else), ``good_lost`` and ``toxic_lost``
    among those removed, and ``shapley``, the filter's removals summed over all
    orders.  Parts without a document have no rows.
    """
    spark = counts.sparkSession
    shared_dir(spark)
    counts = counts.checkpoint()  # a few rows for each part, read three times
    n, orders = len(filters), factorial(len(filters))

    runs = F.broadcast(spark.createDataFrame(removal_runs(n), "mask int, step int, first int, end int"))
    tallies = ["documents", "good", "toxic"]
    at = lambda place, sign: F.struct(F.col(place).alias("place"), *[(sign * F.col(c)).alias(c) for c in tallies])
    changes = counts.join(runs, "mask").select("part", "step", F.explode(F.array(at("first", 1), at("end", -1))).alias("c")).select("part", "step", "c.*")
    every_place = (
        counts.select("part").distinct()
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
        .select("part", "step", "place", *[F.lit(0).cast("bigint").alias(c) for c in tallies])
    )
    along = Window.partitionBy("part", "step").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    removed = (
        changes.union(every_place)
        .groupBy("part", "step", "place").agg(*[F.sum(c).alias(c) for c in tallies])
        .withColumns({c: F.sum(c).over(along) for c in tallies})
        .where(F.col("place") < orders)
    )

    fails = lambda f: F.sum(F.when(F.col("mask").bitwiseAND(1 << f) != 0, F.col("documents")).otherwise(0))
    alone = lambda f: F.sum(F.when(F.col("mask") == 1 << f, F.col("documents")).otherwise(0))
    totals = counts.groupBy("part").agg(
        F.sum("documents").alias("all"),
        F.array(*[fails(f) for f in range(n)]).alias("fails"),
        F.array(*[alone(f) for f in range(n)]).alias("alone"),
    )
    listed = F.lit(["".join(order) for order in permutations(filters)])
    steps = (
        removed.join(totals, "part")
        .withColumn("filter_order", F.get(listed, F.col("place")))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("f", F.instr(F.lit("".join(filters)), F.col("filter")) - 1)
    )
    so_far = Window.partitionBy("part", "place").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("documents").over(so_far)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.get("fails", F.col("f")) - F.col("documents")).alias("redundant"),
        F.get("alone", F.col("f")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
