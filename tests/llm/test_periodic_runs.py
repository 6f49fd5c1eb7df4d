import hashlib
import random

import numpy as np
import pytest

from demandgrid.llm import periodic_runs as pr


def brute_force(words):
    """Every run, by comparing all words at every distance; the smallest period of a stretch comes first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def repeating_text(rng):
    """Made-up words of a small vocabulary; some texts repeat from a place on."""
    size = rng.choice([1, 2, 3, 50])
    words = [str(rng.randrange(size)) for _ in range(rng.randrange(400))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2 + 2)
        words[start:] = (words[start : start + period] * len(words))[: len(words) - start]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_same_as_comparing_all_words(spark):
    rng = random.Random(5)
    rows = [(n, repeating_text(rng), "x", 1) for n in range(150)] + [(7, None, "x", 1), (7, "", "x", 1), (None, "ab " * 40, "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = brute_force(words)
        expected.append((doc_id, runs, collapse(words, runs)))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in pr.periodic_runs(frame).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert sum(len(runs) for _, runs, _ in expected) > 100


def test_summary_of_runs(spark):
    rows = [(1, "a b c d e f " * 3 + "x " * 12), (2, "no repeats here"), (3, None)]
    found = {r.doc_id: r for r in pr.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 0, 18, 6, 3000, digest("0,18,6\n18,12,1\n"), digest("a b c d e f x"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, digest(""), digest("no repeats here"))
    assert tuple(found[3]) == (3, 0, None, None, None, None, digest(""), digest(""))
    assert pr.run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [8, 32])
def test_sums_of_squared_differences(size):
    rng = np.random.default_rng(size)
    blocks, windows = rng.integers(0, 1000, (5, size)), rng.integers(0, 1000, (5, 3 * size))
    expected = [[((blocks[n] - windows[n, d : d + size]) ** 2).sum() for d in range(2 * size)] for n in range(5)]
    assert (pr.squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64)) == expected).all()


def test_a_long_text_with_a_long_period():
    words = [str(n) for n in np.random.default_rng(3).integers(0, 9000, 30_000)]
    runs, collapsed = pr._piece_rows([" ".join(["start", *words, *words, "end"]).encode()])
    assert runs == [[{"start": 1, "length": 60_000, "period": 30_000}]]
    assert collapsed == [" ".join(["start", *words, "end"]).encode()]
