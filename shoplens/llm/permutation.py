"""A keyed pseudorandom permutation of the numbers below any size."""

from __future__ import annotations

import numpy as np

from shoplens.llm.words import mix

ROUNDS = 4


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index (0 to size - 1) in the order that the key stands for.

    A Feistel network permutes the numbers of an even count of bits. Places at or above
    ``size`` are sent through it again until they fall below (cycle-walking), so the
    result is a permutation of exactly the numbers below ``size``. Nothing is stored, and
    every task computes the same places.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key & (2**64 - 1)], np.uint64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        return (left << half) | right

    place = once(np.asarray(index).astype(np.uint64))
    while (outside := place >= size).any():
        place[outside] = once(place[outside])
    return place.astype(np.int64)
