"""Vectorised word and shingle hashes of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))  # multipliers of the MurmurHash3 finaliser
_BASE = 0x9E3779B97F4A7C15  # odd; from the golden ratio


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a permutation)."""
    h = h ^ (h >> np.uint64(33))
    h *= _MIX[0]
    h ^= h >> np.uint64(33)
    h *= _MIX[1]
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """A number for each byte; none for white space, so it adds nothing to a word."""
    return np.where(_SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))


def _powers(size: int) -> np.ndarray:
    """Powers of the base modulo 2^64."""
    powers = np.full(size, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[str | None], endings: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry than texts).

    Words are runs of other than ASCII white space; A-Z count as a-z.  With
    ``endings``, the hash of its last two bytes follows each word's own, and
    counts as a word.
    """
    raw = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    space = _SPACE[data]
    first = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(raw) + 1, np.int64)
    reach = np.diff(first, append=len(data))
    within = np.arange(first[0], len(data)) - np.repeat(first, reach)
    words = mix(np.add.reduceat(_symbols()[data[first[0]:]] * _powers(reach.max())[within], first - first[0]))
    at = np.concatenate(([0], np.searchsorted(first, np.cumsum([len(r) + 1 for r in raw]))))
    if endings:
        last = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
        last_two = mix(data[last - 1] * np.uint64(257) + data[last - 2])
        return np.stack((words, last_two), axis=1).ravel(), at * 2
    return words, at


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    words, at = word_hashes(texts)
    factors = [np.uint64(pow(_BASE, k + 1, 1 << 64)) for k in range(size)]
    whole = len(words) - size + 1
    windows = mix(sum(words[k:k + whole] * factors[k] for k in range(size))) if whole > 0 else words[:0]
    sets = []
    for start, end in zip(at, at[1:]):
        if end - start >= size:
            sets.append(np.unique(windows[start:end - size + 1]))
        elif end > start:
            sets.append(mix(sum(words[start + k:start + k + 1] * factors[k] for k in range(end - start))))
        else:
            sets.append(words[:0])
    return sets
