import math

import numpy as np
import pytest

from demandgrid.llm import top_vectors as tv

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, chosen, k):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for n, (i, q) in enumerate(rows):
        if chosen(i):
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for m, (j, v) in enumerate(rows) if m != n)
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 40])
def test_same_as_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(tv, "BLOCK", block)
    rng = np.random.default_rng(8)
    rows = [(int(i), (rng.normal(size=20) * rng.exponential() * np.geomspace(1, 0.01, 20)).tolist()) for i in rng.permutation(300)]
    rows += [rows[3]] * 3 + [(3, [0.0] * 20), (9, rows[5][1]), (None, rows[5][1]), (6, None), (12, [math.nan] * 20), (15, [None, 1.0]), (18, [1.0, -1.0]), (21, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = tv.top_inner_products(frame, frame.where("vec_id % 3 = 0"), 4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 3 == 0, 4)


def test_few_or_no_candidates(spark):
    two = spark.createDataFrame([(1, [1.0], ""), (2, [2.0], "")], SCHEMA)
    assert sorted(map(tuple, tv.top_inner_products(two, two).collect())) == [(1, 1, 2, 2 * 256 * 256), (2, 1, 1, 2 * 256 * 256)]
    assert tv.top_inner_products(two.limit(0), two.limit(0)).count() == 0


def test_repeated_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tv, "BLOCK", 40)
    frame = spark.createDataFrame([(i, [float(i % 7), 1.0], "") for i in range(300)], SCHEMA)
    found = tv.top_inner_products(frame, frame.where("vec_id % 3 = 0"))
    assert len(found.collect()) == 500
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin [part#" in plan and "BroadcastHashJoin [part#" not in plan
