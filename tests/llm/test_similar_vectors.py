import math

import numpy as np
import pytest

from demandgrid.llm import similar_vectors as sv

SCHEMA = "vec_id long, embedding array<float>, v string, node int"


def brute_force(rows, similarity):
    """(id, links, smallest id in reach) of every row, from all cosines."""
    usable = lambda i, v: i is not None and v is not None and any(v) and all(x is not None and math.isfinite(x) for x in v)
    width = max(len(v or []) for _, v in rows)
    fill = lambda v: np.array([*np.float32(v), *[0.0] * (width - len(v))], np.float64)
    chosen = [n for n, row in enumerate(rows) if usable(*row)]
    m = np.stack([fill(rows[n][1]) for n in chosen])
    m /= np.linalg.norm(m, axis=1)[:, None]
    near = m @ m.T >= similarity
    reach = near.copy()
    while ((reach @ near) != reach).any():
        reach = reach @ near
    found = {n: (int(near[k].sum()) - 1, min(rows[chosen[j]][0] for j in np.flatnonzero(reach[k]))) for k, n in enumerate(chosen)}
    return [(i, *found.get(n, (0, i))) for n, (i, _) in enumerate(rows)]


def clustered_rows():
    """Vectors in groups of near copies, with noise that leaves cosines on both sides of 0.9, and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 20))
    rows = [(n, (centres[n % 40 if n < 200 else 0] * rng.exponential() + rng.normal(size=20) * rng.choice([0.05, 0.2])).tolist()) for n in range(300)]
    rows += [rows[5]] * 4 + [(5, rows[9][1]), (None, rows[9][1]), (400, None), (401, []), (402, [0.0] * 20), (403, [math.nan] * 20)]
    return rows + [(404, [None, 1.0]), (405, [1.0]), (406, [2.0, 0.0]), (407, [1e30] * 20), (408, [1e-30] * 20)]


@pytest.mark.parametrize("block", [4096, 30])
def test_same_as_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(sv, "BLOCK", block)
    rows = clustered_rows()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in sv.similar_vectors(frame).collect()]
    expected = [(i, n, root, i == root) for i, n, root in brute_force(rows, 0.9)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_no_rows(spark):
    assert sv.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_threshold_meet():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    met = (sv.bucket_keys(a)[:, :, None] == sv.bucket_keys(b)[:, None, :]).any(axis=(1, 2))
    assert met.mean() > 0.998
