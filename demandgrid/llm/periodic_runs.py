"""Stretches of text that repeat with a fixed period, such as a sentence said ten times over.

A run is a stretch of words with smallest period q (words q apart are equal),
at least ``MIN_WORDS`` and at least ``2 * q`` words long, that neither
neighbouring word extends. A run of period q holds q positions whose words
equal those q further on, so for q from ``2 * size`` to ``4 * size`` it holds a
whole aligned block of ``size`` words that occurs again q words later.

So for every power of two as ``size``, each block is compared with the window
that follows it: the sum of squared differences at every distance comes from
one convolution, computed in whole numbers by a number-theoretic transform.
A sum of zero marks an occurrence. Its distance is then extended word by word,
in steps of powers of two, to the whole stretch. Periods below ``2 * SMALLEST``
need no blocks: there, words are compared at each distance.

Many documents are handled at once, end to end, with a word of its own after
each, so no stretch crosses from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.batches import PIECE_BYTES
from demandgrid.session import ship_package

MIN_WORDS = 12
#: Words in the smallest block, and values that one transform handles at once.
SMALLEST, CHUNK = 8, 1 << 20

#: A prime of the form k * 2**27 + 1 with its generator: transforms may hold up to 2**27 values.
PRIME, GENERATOR = 2013265921, 31
_P = np.uint64(PRIME)
_tables: dict[tuple[int, bool], list[np.ndarray]] = {}


def _roots(size: int, inverse: bool) -> list[np.ndarray]:
    """Powers of the root of unity for each step of a transform, longest first."""
    if (size, inverse) not in _tables:
        steps, n = [], size
        while n > 1:
            root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
            root = pow(root, -1, PRIME) if inverse else root
            powers = np.ones(1, np.uint64)
            while len(powers) < n // 2:
                powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
            steps.append(powers)
            n //= 2
        _tables[size, inverse] = steps
    return _tables[size, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    for powers in _roots(size, False):
        pairs = rows.reshape(count, -1, 2, len(powers))
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P * powers % _P], axis=2)
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose :func:`transform` this is."""
    count, size = rows.shape
    for powers in reversed(_roots(size, True)):
        pairs = rows.reshape(count, -1, 2, len(powers))
        a, b = pairs[:, :, 0], pairs[:, :, 1] * powers % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each block and its window at every place where it fits.

    A window has three times as many values as its block, so one transform of four times as many holds the products.
    """
    size = blocks.shape[1]
    padded = np.zeros((2, len(blocks), 4 * size), np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, : 3 * size] = windows
    products = inverse_transform(transform(padded[0]) * transform(padded[1]) % _P)[:, size - 1 : 3 * size - 1]
    squares = np.zeros((len(windows), 3 * size + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1, dtype=np.uint64)[:, None]
    return (own + squares[:, size : 3 * size] - squares[:, : 2 * size] + (_P - products) * np.uint64(2)) % _P


def _close_distances(words: np.ndarray) -> list[np.ndarray]:
    """(start, end, period) of the runs with periods below ``2 * SMALLEST``."""
    found = []
    for period in range(1, min(2 * SMALLEST, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        edges = np.diff(same)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
        long = end - start >= max(MIN_WORDS, 2 * period)
        found.append(np.stack([start[long], end[long], np.full(long.sum(), period)]))
    return found


def _names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For every power of two up to ``longest``, a number for the string of so many words at each place; equal strings share it."""
    names = [words]
    while 1 << len(names) <= longest:
        half = 1 << (len(names) - 1)
        pair = names[-1][:-half].astype(np.int64) * len(words) + names[-1][half:]
        names.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
    return names


def _occurrences(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(power of two, block starts, distances) where blocks of so many words may occur again 2 to 4 times their size on."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words), np.int64)
    follows = words[order[1:]] == words[order[:-1]]
    again[order[:-1][follows]] = np.diff(order)[follows]
    # Unlike words get unlike values by a multiplication modulo the prime.
    value = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(1103515245) % _P
    size = SMALLEST
    while 4 * size <= longest:
        # A block can only occur within reach if each of its words does.
        near = (again < 4 * size)[: len(words) // size * size].reshape(-1, size).all(axis=1)
        starts = np.flatnonzero(near) * size
        step = max(1, CHUNK // (4 * size))
        for a in range(0, len(starts), step):
            part = starts[a : a + step]
            at = part[:, None] + np.arange(2 * size, 5 * size)
            windows = np.where(at < len(words), value[np.minimum(at, len(words) - 1)], 0)
            row, distance = np.nonzero(squared_differences(value[part[:, None] + np.arange(size)], windows) == 0)
            start, distance = part[row], distance + 2 * size
            inside = start + distance + size <= len(words)
            if inside.any():
                yield size.bit_length() - 1, start[inside], distance[inside]
        size *= 2


def _stretch(names: list[np.ndarray], start: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The widest range around each start where every word equals that at the distance; its end counts the distant words in."""
    left, right = start.copy(), start.copy()
    for level in range(len(names) - 1, -1, -1):
        name, step = names[level], 1 << level
        end = len(name) - 1
        fits = right + distance <= end
        right += step * (fits & (name[np.minimum(right, end)] == name[np.minimum(right + distance, end)]))
        before = np.maximum(left - step, 0)
        fits = (left >= step) & (before + distance <= end)
        left -= step * (fits & (name[np.minimum(before, end)] == name[np.minimum(before + distance, end)]))
    return left, right + distance


def _far_distances(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of the runs with longer periods, and of some multiples of their periods."""
    names, found = None, [np.zeros((3, 0), np.int64)]
    for level, start, distance in _occurrences(words, longest):
        names = names or _names(words, longest)
        # A sum may be zero by chance, as a multiple of the prime; the names decide.
        same = names[level][start] == names[level][start + distance]
        start, distance = start[same], distance[same]
        # Of neighbouring blocks that recur at one distance, the first stands for all.
        key = distance * 2 * len(words) + start
        first = ~np.isin(key - (1 << level), key)
        start, distance = start[first], distance[first]
        left, end = _stretch(names, start, distance)
        long = end - left >= np.maximum(MIN_WORDS, 2 * distance)
        found.append(np.unique(np.stack([left, end, distance])[:, long], axis=1))
    return np.concatenate(found, axis=1)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) columns of all runs, by start and then period.

    ``words`` holds numbers from 0, fewer than there are words; no run is longer than ``longest``.
    """
    runs = np.concatenate([*_close_distances(words), _far_distances(words, longest)], axis=1)
    # Multiples of a run's period give the same stretch; the smallest is its period.
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    fresh = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]
    runs = runs[:, fresh]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _piece_rows(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """Runs of each text, and its words without the repeats."""
    words, sizes = [], []
    for n, text in enumerate(texts):
        own = text.split()
        words += own
        words.append(b" %d" % n)  # no word holds a space
        sizes.append(len(own) + 1)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    number = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    # The same word in two texts is two words, so that blocks are only found in their own text.
    owner = np.repeat(np.arange(len(texts)), sizes)
    number = np.unique(owner * len(words) + number, return_inverse=True)[1].astype(np.int32)
    start, end, period = find_runs(number, max(sizes))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[:-1] == 0
    first = np.searchsorted(start, bounds)
    runs, texts = [], []
    for n in range(len(sizes)):
        a, b = bounds[n], bounds[n + 1] - 1
        own = slice(first[n], first[n + 1])
        columns = zip((start[own] - a).tolist(), (end[own] - start[own]).tolist(), period[own].tolist())
        runs.append([{"start": s, "length": size, "period": p} for s, size, p in columns])
        texts.append(b" ".join(words[a:b] if kept[a:b].all() else [words[a + i] for i in np.flatnonzero(kept[a:b])]))
    return runs, texts


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        runs, collapsed, first = [], [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= PIECE_BYTES):
                size += len(texts[last])
                last += 1
            found = _piece_rows(texts[first:last])
            runs += found[0]
            collapsed += found[1]
            first = last
        columns = [batch["doc_id"], pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """All runs of each document, and its text with each run cut to its first period.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words
    are what spaces, tabs and line breaks part, and are numbered from 0. The
    result has one row per input row: ``doc_id``, ``runs``, an array of
    (start, length, period) by start and then period, and ``collapsed``, the
    words that no run repeats, joined by one space. Null and empty texts have no
    runs and an empty ``collapsed``; null and repeated ids stay as they are.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(documents: DataFrame) -> DataFrame:
    """Each document's longest run (ties: smallest start, then period), with digests of all runs and of what is kept."""
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    best = F.array_min(order)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rows = periodic_runs(documents).withColumn("best", best)
    length, start, period = -F.col("best.col1"), F.col("best.start"), F.col("best.period")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
