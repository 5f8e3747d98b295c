"""Slices of byte arrays: terms of texts, comparisons and gathered ranges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelpulse.llm.text_blocks import mix, prefix_hashes, slice_hashes, spans


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Which byte values lie in one of the inclusive ranges."""
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low:high + 1] = True
    return found


def gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start on, ``sizes`` long, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each slice. The slices are in order and don't overlap;
    those within ``at_once`` bytes are hashed together."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + at_once, "right")))
        hashes[i:j] = slice_hashes(prefix_hashes(data[low:ends[j - 1]]), starts[i:j] - low, ends[i:j] - low)
        i = j
    return mix(hashes + (ends - starts).astype(np.uint64))


def terms(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, and the text
    that each lies in. Runs never cross the texts' ``bounds``."""
    starts, ends, edges = spans(inside[data], bounds)
    return starts, ends, np.repeat(np.arange(len(bounds) - 1), np.diff(edges))


def equal_slices(a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``a`` and ``b`` hold the same bytes from each pair of starts on.

    Eight bytes are compared at once, and only slices as long go on.
    """
    words = []
    for data in (a, b):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        words.append(np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,), writeable=False))
    same, rows, at = np.ones(len(sizes), bool), np.flatnonzero(sizes > 0), 0
    while len(rows):
        over = (8 * np.maximum(8 - (sizes[rows] - at), 0)).astype(np.uint64)
        differ = ((words[0][a_starts[rows] + at] ^ words[1][b_starts[rows] + at]) << over) != 0
        same[rows[differ]] = False
        at += 8
        rows = rows[~differ & (sizes[rows] > at)]
    return same


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The slices as an Arrow array of strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[gathered(starts, sizes)])])
