"""Hashes of word sequences, computed over whole texts with array operations."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # capitals A to Z count as small letters
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2^64."""
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(0, n - 1), _STEP))), dtype=np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = ~_BLANK[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    first = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
    lengths = np.diff(np.concatenate((first, [len(at)])))
    place = at - np.repeat(starts, lengths)
    return mix(np.add.reduceat(_BYTE[data[at]] * powers(int(lengths.max()))[place], first))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words; a shorter text is one run, one without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.lib.stride_tricks.sliding_window_view(hashes, size) * powers(size)
    return np.unique(mix(runs.sum(axis=1, dtype=np.uint64) + np.uint64(size)))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets have in common."""
    both = np.concatenate((a, b))
    both.sort()
    return int((both[1:] == both[:-1]).sum())
