"""Approximate nearest neighbours with a permutation index.

Every vector is known by its nearest pivots, in order.  It is posted in the
lists of its first few pivots, and a query reads the lists of its own first
pivots.  Vectors that see the pivots in a similar order are close, so each
list is ranked by the footrule distance between the two orders, and only the
best are compared exactly.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.session import shared_dir

ship_with_tasks(__name__)

PIVOTS = 128
# Pivots, from the nearest, whose order counts; that a vector is posted in, and lists that a query reads.
ORDER = 128
POSTED = 4
READ = 40
# Share of a list that is compared exactly, and vectors at least.
SHARE = 0.2
LEAST = 50
# Vectors and queries that meet in one group, about.
BLOCK = 20_000
FOUND = "query_id bigint, vec_id bigint, score double"


def _usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Vectors that are not zero and hold finite numbers only."""
    cast = vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(column).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return cast.where(F.coalesce(finite, F.lit(False)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pivots(vectors: DataFrame) -> np.ndarray:
    """At most ``PIVOTS`` different vectors, by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(3 * PIVOTS).collect()
    return np.array(list(dict.fromkeys(tuple(r.vector) for r in rows))[:PIVOTS], np.float32)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    column: str = "embedding",
    read: int = READ,
    share: float = SHARE,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` marks.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id.  With fewer than ``k`` candidates
    all are returned.  Vectors that are NULL, zero or hold NULL or non-finite
    numbers take no part.  Vectors of different lengths are searched apart.
    Rows that repeat an id count once.

    A query reads the lists of ``read`` pivots and compares a ``share`` of each
    exactly.  With ``PIVOTS`` and 1.0 it compares every vector.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = _usable(vectors, id_column, column).checkpoint()
    lengths = [row[0] for row in usable.select(F.size("vector")).distinct().collect()]
    if not lengths:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.union, [_nearest(usable.where(F.size("vector") == n), is_query, k, read, share) for n in lengths])


def _nearest(usable: DataFrame, is_query: Column, k: int, wanted: int, share: float) -> DataFrame:
    pivots = _pivots(usable)
    order = min(ORDER, len(pivots))

    def seen(batches):
        for batch in batches:
            x = _matrix(batch["vector"])
            away = (pivots**2).sum(1) - 2 * x @ pivots.T
            nearest_pivots = np.argsort(away, axis=1, kind="stable").astype(np.int32)
            # A query may have to read on when its first lists are short.
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(list(nearest_pivots))], ["vec_id", "vector", "pivots"])

    ordered = usable.mapInArrow(seen, "vec_id bigint, vector array<float>, pivots array<int>")
    known = ordered.select("vec_id", "vector", F.slice("pivots", 1, order).alias("pivots")).checkpoint()
    posted = known.withColumn("pivot", F.explode(F.slice("pivots", 1, POSTED)))
    sizes = np.zeros(len(pivots), np.int64)
    for row in posted.groupBy("pivot").count().collect():  # one row for each pivot
        sizes[row.pivot] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK)).tolist()

    enough = POSTED * (k + 1)

    def lists(batches):
        for batch in batches:
            near = _matrix(batch["pivots"])
            needed = (np.cumsum(sizes[near], axis=1) < enough).sum(1) + 1
            read = [row[: max(wanted, n)] for row, n in zip(near, needed)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array([r[:order] for r in near]), pa.array(read)], ["vec_id", "vector", "pivots", "read"])

    queries = ordered.where(is_query).mapInArrow(lists, "vec_id bigint, vector array<float>, pivots array<int>, read array<int>")
    number_of_blocks = F.get(F.lit(blocks), F.col("pivot"))
    asked = (
        queries.withColumn("pivot", F.explode("read")).drop("read")
        .withColumn("block", F.explode(F.sequence(F.lit(0), (number_of_blocks - 1).cast("int"))))
    )
    listed = posted.withColumn("block", F.pmod(F.xxhash64("vec_id"), number_of_blocks).cast("int"))

    def search(asking: pa.Table, list_: pa.Table) -> pa.Table:
        return _search(asking, list_, len(pivots), k, share)

    found = asked.groupBy("pivot", "block").cogroup(listed.groupBy("pivot", "block")).applyInArrow(search, FOUND).distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _places(orders: np.ndarray, pivots: int) -> np.ndarray:
    """Place of every pivot in each order; pivots left out come last."""
    places = np.full((len(orders), pivots), orders.shape[1], np.int16)
    np.put_along_axis(places, orders, np.arange(orders.shape[1], dtype=np.int16)[None], 1)
    return places


def _search(asking: pa.Table, posted: pa.Table, pivots: int, k: int, share: float) -> pa.Table:
    """The ``k`` nearest posted vectors of each query."""
    queries, ids, scores = [], [], []
    if asking.num_rows and posted.num_rows:
        posted = posted.take(np.unique(posted["vec_id"].to_numpy(), return_index=True)[1])
        vec_ids, vectors, orders = posted["vec_id"].to_numpy(), _matrix(posted["vector"]), _matrix(posted["pivots"])
        places = _places(orders, pivots)
        kept = min(len(vec_ids), max(LEAST, int(share * len(vec_ids)))) - 1
        asked = _places(_matrix(asking["pivots"]), pivots)
        for query_id, vector, place in zip(asking["vec_id"].to_numpy(), _matrix(asking["vector"]), asked):
            footrule = np.abs(places - place).sum(1, dtype=np.int32)
            # All that tie with the last one are kept too.
            close = np.flatnonzero((footrule <= np.partition(footrule, kept)[kept]) & (vec_ids != query_id))
            distance = np.sqrt(((vectors[close].astype(np.float64) - vector) ** 2).sum(1))
            best = np.lexsort((vec_ids[close], distance))[:k]
            queries.append(np.full(len(best), query_id))
            ids.append(vec_ids[close][best])
            scores.append(distance[best])
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
    return pa.table({"query_id": join(queries, pa.int64()), "vec_id": join(ids, pa.int64()), "score": join(scores, pa.float64())})
