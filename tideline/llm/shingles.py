"""Word shingles of a text as hashes, and sketches that estimate set overlap."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Words in a shingle.
WIDTH = 5
#: Coordinates of a sketch.
BINS = 128

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: One odd factor per position, so that a shingle depends on word order.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)
_HALF = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> _HALF)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A to Z are lower-cased and words are separated by ASCII white space.  A
    text of fewer than five words is one shingle; a text without words, or a
    null, has none.
    """
    words = (text or b"").lower().split()
    count = len(words)
    if not count:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, count)
    width = min(WIDTH, count)
    out = np.full(count - width + 1, width, np.uint64)
    for k in range(width):
        out += hashes[k:count - width + 1 + k] * _PLACES[k]
    out = np.sort(mix(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def fast_sketch(items: np.ndarray) -> np.ndarray:
    """A similarity sketch: two sets agree in a coordinate as often as they overlap.

    Every round throws each item into a bin at random, and a bin keeps the
    smallest (round, value) it meets.  The second half of the rounds throws all
    items into one bin after the other, so that no bin stays empty, however
    small the set.  Rounds stop once all bins are full.
    """
    out = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    start, full = 0, 0
    step = max(1, -(-7 * BINS // len(items)))
    while full < BINS:
        rounds = np.arange(start, min(start + step, 2 * BINS), dtype=np.uint64)
        thrown = mix(items[:, None] + (rounds + np.uint64(1)) * _ODD)
        bins = np.where(rounds < BINS, thrown >> np.uint64(57), rounds - np.uint64(BINS))
        value = (rounds << np.uint64(49)) | (thrown & np.uint64((1 << 49) - 1))
        keys = np.sort(((bins << np.uint64(57)) | value).ravel())
        at = (keys >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        np.minimum.at(out, at[first], keys[first])
        start += step
        full = int((out != np.iinfo(np.uint64).max).sum())
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap in at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    if not len(a) or not len(b):
        return False
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
