"""64-bit hashes of the words of a column of texts, computed with numpy over
whole Arrow batches instead of word by word.

Words are runs of characters other than space and the ASCII controls tab to
carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickloom._tasks import ship_with_tasks

ship_with_tasks(__name__)

SPACES = b" \t\n\v\f\r"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    return mix(codes + np.uint64(1)), space


BYTE_CODE, IS_SPACE = _byte_tables()
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, size: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < size:
        steps = np.full(max(size, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return have[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each text starts and ends (NULL
    counts as empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes, so that working memory does
    not follow the batch; a longer text has a range of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, also_ends: np.ndarray | None = None):
    """Hashes of all words in order, the first word of each text (one more
    entry ends the last), and the byte where each word starts.

    ``also_ends`` marks bytes that end a word besides white space.
    """
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    if also_ends is not None:
        inside[1:-1] &= ~also_ends
    begins = inside[1:-1] & ~inside[:-2]
    edges = bounds[:-1][bounds[:-1] < size]
    begins[edges] = inside[1:-1][edges]
    starts = np.flatnonzero(begins)
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[1:][bounds[1:] > 0] - 1
    stops[edges] = inside[1:-1][edges]
    ends = np.flatnonzero(stops) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * _power("up", BASE, size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", INVERSE_BASE, size)[starts]) if len(starts) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(starts, bounds), starts


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * BASE + words[k : k + count]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word
    shingles.  A shorter text has its whole word sequence as one; a text
    without words has none."""
    data, bounds = text_bytes(texts)
    for first, last in chunks(bounds):
        start = bounds[first]
        words, index, _ = word_hashes(data[start : bounds[last]], bounds[first : last + 1] - start)
        runs = windows(words, width)
        for a, b in zip(index[:-1].tolist(), index[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield windows(words[a:b], b - a)
            else:
                yield runs[:0]
