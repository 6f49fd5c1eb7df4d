import random
from collections import defaultdict

import pytest

from demandgrid.llm import mixing

SCHEMA = "doc_id long, source string, text string, n int, part int"


def targets_by_resharing(sizes, weights, passes):
    """Cap the sources above their limit and share the excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {}
    while True:
        free = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: passes * sizes[s] for s in free if share[s] > passes * sizes[s]}
        if not above:
            return capped | share
        capped |= above


@pytest.mark.parametrize("part", [20_000, 30])
def test_targets_and_taken_words(spark, monkeypatch, part):
    monkeypatch.setattr(mixing, "RANGE", part)
    rng = random.Random(1)
    rows = []
    for source, n in {"a": 900, "b": 40, "Z": 3, "é": 200, None: 60, "empty": 2, "": 150}.items():
        text = lambda: None if source == "empty" else "w x \n" * rng.randrange(60)
        rows += [(i, source, text(), 1, 2) for i in range(n)]
    rows += [(None, "a", "same row", None, None)] * 3
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mixing.mix(frame).collect()
    assert len(found) == len(rows) and sorted(found, key=str) == sorted(mixing.mix(frame.repartition(5)).collect(), key=str)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        assert r["times"] <= 3
    expected = targets_by_resharing(sizes, mixing.WEIGHTS, mixing.PASSES)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 60


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "a", ("# " if i % 2 else "w ") * 10, 0, 0) for i in range(2000)] + [(-1, "b", "w " * 5000, 0, 0)] * 2
    times = defaultdict(int)
    for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).where("source = 'a'").collect():
        times[r["doc_id"] % 2] += r["times"]
    assert times[0] > 1.5 * times[1] > 0


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
