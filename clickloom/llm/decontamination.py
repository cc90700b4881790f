"""Benchmark questions inside documents, with Spark's own functions only.

Windows of words meet by hash, in up to three forms.  In all of them case does
not matter.  In the first, numbers and units are typed placeholders, so a
question is found again with other numbers in it.  In the second, so are names,
which only their capitals tell.  A window that would hold too few other words
is compared by its words as they are.  Then the placeholders' values are
compared: within one passage, equal values of the question must have equal
values in the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import broadcast_if_small
from clickloom.session import shared_dir

WIDTH = 8
# Share of a question's windows that a document must hold.
SHARE = 0.5
# Placeholders in a window, at most, and the fewest other words beside them.
PLACEHOLDERS = 4
# Different values that a passage puts in place of one value of the question, on average and at most.
MIXED = 1.5
# Forms of a window: the words as they are, with placeholders for numbers and units, and for names too.
SAME, VALUES, NAMES = KINDS = ("same", "values", "names")
UNITS = (
    "mm cm m km inch inches feet foot yards miles g kg mg pounds ounces tons ml l litres liters gallons seconds minutes"
    " hours days weeks months years percent dollars euros cents degrees"
).split()


def _words(text: Column) -> Column:
    """Words without punctuation."""
    plain = F.translate(F.coalesce(text, F.lit("")), ".,;:!?\"'()[]", "")
    return F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _folded(word: Column) -> Column:
    """The word without case; by way of upper case, as that of "ß" is "SS"."""
    return F.lower(F.upper(word))


def _is_number(word: Column) -> Column:
    """Any digit makes a number: "120", "$120", "-3", "x=5"."""
    return word.rlike("[0-9]")


def _is_value(word: Column) -> Column:
    return _is_number(word) | _folded(word).isin(UNITS)


def _is_name(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return first != F.lower(first)


def _with_hashes(table: DataFrame) -> DataFrame:
    """Adds the words' hashes for every form of window."""
    number, unit, name = (F.lit(k).cast("bigint") for k in range(3))
    return (
        table.withColumn("_folded", F.transform("_words", _folded))
        .withColumn(f"_{SAME}", F.transform("_folded", lambda w: F.xxhash64(w)))
        .withColumn(f"_{VALUES}", F.transform("_folded", lambda w: F.when(_is_number(w), number).when(w.isin(UNITS), unit).otherwise(F.xxhash64(w))))
        .withColumn(f"_{NAMES}", F.transform(f"_{VALUES}", lambda h, i: F.when((h != number) & _is_name(F.get("_words", i)), name).otherwise(h)))
    )


def _window(kind: str, size: int, width: int, at: str) -> str:
    """Hash of the ``size`` words from place ``at`` on, in SQL.  Near the end
    there are fewer; those hashes equal none of a full window."""
    # The first word of a question has a capital in any case, so in a short one it is no name.
    first = VALUES if kind == NAMES and size < width else kind
    others = "".join(f", get(_{kind}, {at} + {k})" for k in range(1, size))
    return f"xxhash64({size * len(KINDS) + KINDS.index(kind)}, get(_{first}, {at}){others})"


def _windows(kind: str, size: int, width: int) -> Column:
    """Hashes of the windows from each word on."""
    return F.expr(f"transform(_{kind}, (x, i) -> {_window(kind, size, width, 'i')})")


def _asked(benchmark: DataFrame, width: int) -> DataFrame:
    """The windows of every question: their words, whether their values may
    differ (``free``), and the hashes by which documents can hold them."""
    items = _with_hashes(benchmark.where("item_id IS NOT NULL").select("item_id", _words(F.col("text")).alias("_words")))
    items = items.withColumn("size", F.least(F.size("_words"), F.lit(width))).where("size > 0")
    count = lambda test, start=1: F.size(F.filter(F.slice("item_words", start, width), test))
    windows = []
    for (size,) in items.select("size").distinct().collect() or [(width,)]:
        most = min(PLACEHOLDERS, size - PLACEHOLDERS)
        hashes = F.arrays_zip(*(_windows(kind, size, width).alias(kind) for kind in KINDS))
        key = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"hashes.{kind}").alias("window"))
        windows.append(
            items.where(F.col("size") == size).select("item_id", "_words", "size", F.posexplode(hashes).alias("item_at", "hashes"))
            .where(F.col("item_at") <= F.size("_words") - size)
            .withColumn("item_words", F.slice("_words", F.col("item_at") + 1, size))
            .withColumns({"values": count(_is_value), "names": count(lambda w: _is_name(w) & ~_is_value(w), 1 if size == width else 2)})
            .select(
                "item_id", "item_at", "size", "item_words", (F.col("values") + F.col("names") <= most).alias("free"),
                F.array_compact(F.array(
                    F.when(F.col("values") > most, key(SAME)).otherwise(key(VALUES)),
                    F.when((F.col("names") > 0) & (F.col("values") + F.col("names") <= most), key(NAMES)),
                )).alias("keys"),
            )
        )
    return reduce(DataFrame.union, windows).checkpoint()


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, share: float = SHARE) -> DataFrame:
    """Documents that hold questions of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``windows`` (different windows of the
    question that the document holds) and ``share``, for pairs with at least
    that ``share``: of all its windows, or of those whose values may differ,
    whichever is more.  A question with fewer than ``width`` words is one
    window.  Numbers may differ in any case of letters, names only where both
    texts write them with a capital.  Values may differ in windows with up to
    four of them and at least four other words.  NULL texts hold nothing.
    Rows without an id are left out; documents that share an id count as one.
    """
    shared_dir(documents.sparkSession)
    asked = _asked(benchmark, width)
    sizes = asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("all_windows"), F.count_if("free").alias("all_free"))
    keys = asked.select("item_id", "item_at", "free", "size", F.explode("keys").alias("key")).select("*", "key.*").drop("key")
    forms = sorted(map(tuple, keys.select("kind", "size").distinct().collect())) or [(VALUES, width)]

    # Outer: Spark pushes the size check of an inner explode into the scan, where it would compute all hashes anew.
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", _words(F.col("text")).alias("_words"))
    places = _with_hashes(texts).select("doc_id", *(f"_{kind}" for kind in KINDS), F.posexplode_outer(f"_{VALUES}").alias("doc_at", "_word"))
    # Hashed after the explode, as Spark compiles that but not a function inside transform.
    held = places.select("doc_id", "doc_at", F.explode_outer(F.array(*(F.expr(_window(*form, width, "doc_at")) for form in forms))).alias("window"))
    # Checked: item windows are a few numbers and a hash each.
    met = held.join(broadcast_if_small(keys.select("item_id", "item_at", "free", "window")), "window").select(
        "doc_id", "doc_at", "item_id", "item_at", "free"
    ).checkpoint()
    enough = _with_share(met, sizes, share)

    found = met.join(enough.select("doc_id", "item_id"), ["doc_id", "item_id"])
    passages = (
        documents.select("doc_id", "text").join(enough.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", _words(F.col("text")).alias("_words")).join(found.drop("free"), "doc_id")
        .join(asked.select("item_id", "item_at", "item_words"), ["item_id", "item_at"])
        .withColumn("doc_words", F.slice("_words", F.col("doc_at") + 1, F.size("item_words")))
    )
    values = passages.select(
        "doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"),
        F.explode(F.arrays_zip("item_words", "doc_words")).alias("pair"),
    ).where(_is_value(F.col("pair.item_words")) | _is_name(F.col("pair.item_words"))).select(
        "doc_id", "item_id", "shift", _folded(F.col("pair.item_words")).alias("asked"), _folded(F.col("pair.doc_words")).alias("given")
    )
    mixed = (
        values.groupBy("doc_id", "item_id", "shift")
        .agg(F.count_distinct("asked").alias("values"), F.count_distinct("asked", "given").alias("pairs"))
        .where(F.col("pairs") > MIXED * F.col("values")).select("doc_id", "item_id", "shift")
    )
    consistent = found.withColumn("shift", F.col("doc_at") - F.col("item_at")).join(mixed, ["doc_id", "item_id", "shift"], "left_anti")
    return _with_share(consistent, sizes, share)


def _with_share(met: DataFrame, sizes: DataFrame, share: float) -> DataFrame:
    return (
        met.select("doc_id", "item_id", "item_at", "free").distinct()
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("windows"), F.count_if("free").alias("free")).join(sizes, "item_id")
        .withColumn("share", F.greatest(F.col("windows") / F.col("all_windows"), F.try_divide("free", "all_free")))
        .select("doc_id", "item_id", "windows", "share").where(F.col("share") >= share)
    )
