"""Hashes of the words of many texts at once, for use inside Arrow tasks.

A word is a maximal run of characters other than ASCII white space. Texts are handled as
UTF-8 bytes, so nothing is decoded and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20240229)
_PLACE = _random.integers(0, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[SPACE] = 0  # white space after a word adds nothing to its hash
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
#: Words hashed at a time, which bounds the memory of a task.
_STEP = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array without nulls, and where each text begins and ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    chars = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return chars[at[0]:at[-1]], at - at[0]


def word_starts(chars: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte at which each word begins, and the first word of each text (and the end)."""
    space = SPACE[chars]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = at[:-1][at[:-1] < len(chars)]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, at)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and the first word of each text (and the end)."""
    chars, at = text_bytes(texts)
    starts, first = word_starts(chars, at)
    values, out = _BYTE_LOWER if lower else _BYTE, np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _STEP):
        some = starts[a:a + _STEP]
        end = starts[a + _STEP] if a + _STEP < len(starts) else len(chars)
        sizes = np.diff(some, append=end)
        place = np.arange(some[0], end) - np.repeat(some, sizes)
        weights = _PLACE[place & 0xFFFF]
        if sizes.max() > 0xFFFF:
            weights = weights * (2 * (place >> 16) + 1).astype(np.uint64)
        out[a:a + _STEP] = np.add.reduceat(values[chars[some[0]:end]] * weights, some - some[0])
    return mix(out), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many consecutive words, by doubling: runs of 2, 4, 8 ..."""
    power, run, have, done = np.array([0x9E3779B97F4A7C15], np.uint64), words, 1, None
    while True:
        if length & have:
            if done is None:
                done, size, shift = run, have, power
            else:
                n = len(words) - size - have + 1
                if n <= 0:
                    return np.zeros(0, np.uint64)
                done, size, shift = done[:n] * power + run[size:size + n], size + have, shift * power
        have *= 2
        if have > length:
            return mix(done)
        if len(run) <= have // 2:
            return np.zeros(0, np.uint64)
        run = run[:-(have // 2)] * power + run[have // 2:]
        power = power * power


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most so many bytes, or one text."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(at, at[a] + most, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b
