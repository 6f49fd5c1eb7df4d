"""Weighted word shingles of texts, in numpy.

Words are runs of bytes other than space, tab and line breaks, with A-Z read
as lower case. A shingle is five words in a row; a text of one to four words
is one shingle. Its weight is how often it occurs in the text, times the mean
inverse document frequency of its words.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
#: Words in fewer than one in so many documents all weigh the same, which bounds the table of the others.
RARE = 1000

_rng = np.random.default_rng(7)
_LETTER = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE, _NEXT = 0x5851F42D4C957F2D, np.uint64(0x9E3779B97F4A7C15)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(sign: int, n: int) -> np.ndarray:
    if len(_powers[sign]) < n:
        steps = np.full(n, pow(_BASE, sign, 2**64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the n + 1 offsets of the texts among the words."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power(1, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(-1, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def word_weights(hashes: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each word; ``known`` holds the frequent words' hashes in order."""
    if not len(known):
        return np.full(len(hashes), np.log(RARE), np.float32)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, weights[at], np.float32(np.log(RARE)))


def shingles(
    data: np.ndarray, offsets: np.ndarray, known: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, weight) of each distinct shingle, by text and then hash."""
    hashes, bounds = words(data, offsets)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.float32)
    idf = word_weights(hashes, known, weights)
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    left = np.repeat(bounds[1:], n_words) - np.arange(len(hashes))
    # Shingles start where five words are left, or at the start of a shorter text.
    start = np.flatnonzero((left >= WORDS) | ((left == n_words[text]) & (left < WORDS)))
    gram, total, size = np.zeros(len(start), np.uint64), np.zeros(len(start), np.float32), np.minimum(left[start], WORDS)
    for k in range(WORDS):
        at = np.minimum(start + k, len(hashes) - 1)
        gram = np.where(k < size, (gram + hashes[at]) * _NEXT, gram)
        total += np.where(k < size, idf[at], 0)
    gram, text, weight = mix(gram), text[start], (total / size).astype(np.float32)
    order = np.lexsort((gram, text))
    gram, text, weight = gram[order], text[order], weight[order]
    first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])))
    times = np.diff(np.append(first, len(gram)))
    return text[first], gram[first], np.maximum(weight[first], 0.01) * times.astype(np.float32)
