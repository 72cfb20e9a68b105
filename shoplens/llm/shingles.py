"""Hashed word shingles of many texts at once, over their UTF-8 bytes.

Words are runs of bytes other than the space and the control characters 9 to 13, A-Z in lower case. A shingle is `width`
neighbouring words; a text with fewer words has one shingle, its whole sequence, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.default_rng(5)
_OF_BYTE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_OF_BYTE[65:91] = _OF_BYTE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_OF_PLACE = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x))]) for x in (_STEP, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all its bits (the finishing steps of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Shingles:
    """Shingle hashes in text order; text k has those from ends[k-1] to ends[k], and words likewise."""

    values: np.ndarray
    ends: np.ndarray
    word_ends: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def shingles(texts: list[bytes], width: int = 5) -> Shingles:
    """All shingles of the texts, repeats included."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    up, down = powers(1 << max(19, int(len(joined) + 1).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_OF_BYTE[joined] * up[:len(joined)])])
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    word_ends = np.searchsorted(starts, text_ends)
    first = np.concatenate([[0], word_ends[:-1]]) if len(texts) else word_ends
    counts = word_ends - first
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    values = np.zeros(len(words), np.uint64)
    for k in range(width):
        values += padded[k:k + len(words)] * _OF_PLACE[k]
    for text in np.flatnonzero((counts > 0) & (counts < width)):  # fewer words than a shingle: all of them as one
        own = words[first[text]:word_ends[text]]
        whole = (own * _OF_PLACE[:len(own)]).sum(keepdims=True) + _OF_PLACE[width + len(own)]
        values[first[text]] = whole[0]
    n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends_out = np.cumsum(n)
    at = np.arange(ends_out[-1] if len(n) else 0) + np.repeat(first - (ends_out - n), n)
    return Shingles(mixed(values[at]), ends_out, word_ends)


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    found = shingles(texts, width)
    return [distinct(x) for x in np.split(found.values, found.ends[:-1])] if texts else []


def sets_in_order(values: np.ndarray, sizes: np.ndarray, classes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of many runs of `sizes` values (none empty), each in order, and how many each has; all in one pass.

    With classes (small whole numbers, the same for equal values) a run is in order of class first.
    """
    runs = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, runs if classes is None else runs * 256 + classes))
    values, runs = values[order], runs[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (runs[1:] != runs[:-1])
    return values[new], np.bincount(runs[new], minlength=len(sizes))


def set_keys(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What set_key gives for each of many sets (none empty) that follow each other in values."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    return mixed(np.add.reduceat(values, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64)).view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for short arrays much faster than np.unique."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] ^ np.uint64(1)) != 0]


def set_key(values: np.ndarray) -> int:
    """A signed 64-bit name for a set of hashes; equal sets have equal names."""
    if not len(values):
        return 0
    return int(mixed(values.sum(keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def text_blocks(texts: list[str | None], size: int = 250_000) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 in lists of about `size` bytes, each with the place of its first (null: empty).

    Lists are short enough for the arrays made of them to stay in a processor's cache.
    """
    start, held, part = 0, 0, []
    for k, text in enumerate(texts):
        data = (text or "").encode()
        if part and held + len(data) > size:
            yield start, part
            start, held, part = k, 0, []
        part.append(data)
        held += len(data)
    if part:
        yield start, part
