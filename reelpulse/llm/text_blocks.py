"""Array tools for whole texts: blocks of UTF-8 bytes, words and rolling hashes.

Arrow hands a task many texts in one buffer. These helpers cut that buffer into
blocks of whole texts that fit the processor's cache, and hash any slice of a
block in constant time from prefix sums: the hash of ``x[i:j]`` is
``sum((x[k] + 1) * BASE**(k - i))`` modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0xD1342543DE82EF95
#: Texts of a block are numbered in the top 12 bits of a 64-bit key.
ID_BITS = 52
ID_MASK = np.uint64((1 << ID_BITS) - 1)
MAX_TEXTS = 4000

#: Bytes that separate words: space, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for exponents 0 to n."""
    if len(_POWERS[0]) <= n:
        for at, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[at] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def text_blocks(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of strings or binaries into blocks of whole texts.

    Yields the index of the first text, the bytes, and the n + 1 bounds of the
    n texts. A text longer than ``max_bytes`` is a block of its own; a null is
    an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    store = column.buffers()[2]
    data = np.frombuffer(store, np.uint8) if store is not None and store.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        fits = int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1
        j = max(i + 1, min(fits, i + MAX_TEXTS, n))
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``slice_hashes`` hashes any slice of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * _powers(len(sums))[1][start]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all of their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, which never cross a text's
    bounds, and for each bound the number of runs before it."""
    full = bounds[:-1] < bounds[1:]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[bounds[:-1][full]] = inside[bounds[:-1][full]]
    last[bounds[1:][full] - 1] = inside[bounds[1:][full] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words, and each text's range of words."""
    starts, ends, edges = spans(~IS_SPACE[data], bounds)
    hashes = mix(slice_hashes(prefix_hashes(data), starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, edges


def window_hashes(sums: np.ndarray, edges: np.ndarray, size: int, whole: bool = False):
    """Hashes of all windows of ``size`` items within each text.

    ``edges`` holds each text's range of items. With ``whole``, a text of fewer
    items has one window holding them all. Returns the hashes, each window's
    text and its first item.
    """
    counts = np.diff(edges)
    windows = np.maximum(counts - size + 1, np.minimum(counts, 1) if whole else 0)
    text = np.repeat(np.arange(len(counts)), windows)
    first = np.arange(len(text)) + np.repeat(edges[:-1] - (np.cumsum(windows) - windows), windows)
    last = np.minimum(first + size, edges[1:][text])
    return mix(slice_hashes(sums, first, last) + (last - first).astype(np.uint64)), text, first


def keyed(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that sort by text and are equal for equal hashes of one text."""
    return (text.astype(np.uint64) << np.uint64(ID_BITS)) | (hashes >> np.uint64(64 - ID_BITS))
