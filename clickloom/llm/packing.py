"""Documents packed into training sequences of a fixed number of tokens.

Texts are encoded once.  Only lengths travel from there: pieces are dealt out
into blocks of a bounded number, and each block is packed by itself, which
costs at most one partly filled sequence a block.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom._tasks import ship_with_tasks
from clickloom.llm.tokens import vocabulary_file, word_ids
from clickloom.session import shared_dir

ship_with_tasks(__name__)

CAPACITY = 1024
END_ID = 2
BLOCK = 100_000
PLACE = "_place"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def encoded_pieces(
    documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Token ids of every document, each closed by ``end_id``.

    A document of more than ``capacity`` ids is cut into pieces of exactly
    that many, but for the first.  Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it in its document), ``length`` and ``ids``
    (little-endian unsigned 32-bit).  A NULL text counts as empty and gives a
    piece with only ``end_id``.
    """
    path = vocabulary or vocabulary_file()
    closing = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode_document(text.as_py() or "") + closing
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """Place every row in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` (where the row starts in its
    sequence, gapless from 0) to rows that have a ``length`` from 1 to
    ``capacity``; a longer row raises.  All other columns stay.  Rows are
    kept in the shared folder first, so their source is computed once.
    """
    shared_dir(pieces.sparkSession)
    kept = pieces.drop("sequence_id", "offset").withColumn(PLACE, F.monotonically_increasing_id()).checkpoint()
    blocks = -(-kept.count() // block)
    if not blocks:
        return kept.drop(PLACE).withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        rows = pa.Table.from_batches(held)
        lengths = rows["length"].to_numpy()
        bins = packed_bins(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        lengths = lengths[order]
        before = np.cumsum(lengths) - lengths
        fresh = np.concatenate(([True], np.diff(bins[order]) != 0))
        offset = np.empty_like(before)
        offset[order] = before - before[fresh][np.cumsum(fresh) - 1]
        placed = bins + (TaskContext.get().partitionId() << 32)
        yield from rows.select([PLACE]).append_column("sequence_id", pa.array(placed)).append_column("offset", pa.array(offset)).combine_chunks().to_batches()

    # Only numbers and lengths go to the packing tasks, as they hold a whole block at once.
    places = kept.select(PLACE, F.col("length").cast("bigint").alias("length")).repartition(blocks).mapInArrow(run, f"{PLACE} bigint, sequence_id bigint, offset bigint")
    return kept.join(places, PLACE).drop(PLACE)


def packed_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for every length: best fit, longest first, then exchanges."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    bins = np.empty(len(lengths), np.int64)
    spaces: dict[int, list[int]] = defaultdict(list)
    open_spaces, count = 0, 0  # bit n: a bin with n tokens of space
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        if fitting := open_spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = spaces[space].pop()
            if not spaces[space]:
                open_spaces ^= 1 << space
        else:
            space, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if left := space - size:
            spaces[left].append(chosen)
            open_spaces |= 1 << left
    return _exchange(lengths.astype(np.int64), bins, capacity)


def _exchange(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by local search.

    Takes bins from the emptiest up.  Each step moves one or two of its items
    into another bin, against nothing, one or two smaller items, whenever
    that raises the sum of squared fills.  Ends when no bin can be saved any
    more or no exchange helps.

    Bins that hold the same lengths are alike, so the search runs over the
    different kinds of bins and how many there are of each.  Items are given to
    bins by their length at the end.
    """
    order = np.lexsort((-lengths, bins))
    parts = np.split(lengths[order], np.flatnonzero(np.diff(bins[order])) + 1) if len(bins) else []
    kinds = Counter(tuple(part.tolist()) for part in parts)
    count, fewest = len(parts), -(-int(lengths.sum()) // capacity)
    queue = [(sum(kind), kind) for kind in kinds if sum(kind) < capacity]
    heapq.heapify(queue)
    while queue and count > fewest:
        _, source = heapq.heappop(queue)
        while kinds[source] and count > fewest and (step := _best_exchange(kinds, source, capacity)):
            given, taken, target = step
            kinds[source] -= 1
            kinds[target] -= 1
            left, grown = _changed(source, given, taken), _changed(target, taken, given)
            for kind in filter(None, (left, grown)):
                kinds[kind] += 1
                if sum(kind) < capacity:
                    heapq.heappush(queue, (sum(kind), kind))
            count -= not left
            source = left or source
    items: dict[int, list[int]] = defaultdict(list)
    for item, size in enumerate(lengths.tolist()):
        items[size].append(item)
    out = np.empty(len(lengths), np.int64)
    for number, kind in enumerate(kinds.elements()):
        for size in kind:
            out[items[size].pop()] = number
    return out


def _changed(kind: tuple[int, ...], less: tuple[int, ...], more: tuple[int, ...]) -> tuple[int, ...]:
    kept = list(kind)
    for size in less:
        kept.remove(size)
    return tuple(sorted(kept + list(more), reverse=True))


@lru_cache(maxsize=100_000)
def _choices(kind: tuple[int, ...], n: int) -> tuple[list[int], list[tuple[int, ...]]]:
    """Different ways to take ``n`` items out of a bin: their sums in order,
    and the lengths taken."""
    if not n:
        return [0], [()]
    sizes = Counter(kind)
    chosen = list(combinations(sizes, n)) + [(size, size) for size, held in sizes.items() if n == 2 and held > 1]
    chosen.sort(key=sum)
    return [sum(c) for c in chosen], chosen


def _best_exchange(kinds: Counter, source: tuple[int, ...], capacity: int):
    """Lengths to give, lengths to take back and the other kind of bin, for the
    exchange that moves most tokens out of ``source``; None if none helps."""
    fill = sum(source)
    others = [(sum(kind), kind) for kind, held in kinds.items() if held > (kind == source) and sum(kind) < capacity]
    best, most = None, 0
    for gift in _choices(source, 2)[1] + _choices(source, 1)[1]:
        size = sum(gift)
        for full, kind in others:
            # Take back as little as the other bin's space allows.
            least = max(0, full + size - capacity)
            if size - least <= most or full + size - least <= fill:
                continue
            for back in (1, 2) if least else (0,):
                sums, chosen = _choices(kind, back)
                k = bisect_left(sums, least)
                if k < len(sums) and size - sums[k] > most and full + size - sums[k] > fill:
                    best, most = (gift, chosen[k], kind), size - sums[k]
    return best
