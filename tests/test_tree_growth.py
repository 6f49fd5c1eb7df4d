"""Tree growth against an exhaustive search, and its independence of how the work is split."""

from __future__ import annotations

import itertools
import random

import pytest

from demandgrid.models import tree as T

TEMPLATES = ("a", "b")


def made_up_rows(seed: int, count: int = 60):
    rng = random.Random(seed)
    return [(rng.choice("uvwxy"), rng.choice("123"), rng.randrange(12)) for _ in range(count)]


def squared_error(labels):
    return sum((y - sum(labels) / len(labels)) ** 2 for y in labels)


def least_error(rows, min_leaf):
    """The smallest squared error of any split of any set of values of one template."""
    best = squared_error([r[2] for r in rows])
    for column in range(2):
        values = sorted({r[column] for r in rows})
        for size in range(1, len(values)):
            for left in itertools.combinations(values, size):
                sides = [[r[2] for r in rows if (r[column] in left) == side] for side in (True, False)]
                if min(map(len, sides)) >= min_leaf:
                    best = min(best, sum(map(squared_error, sides)))
    return best


@pytest.mark.parametrize("group", [8192, 2])
def test_every_split_is_the_best_of_all_subsets(spark, monkeypatch, group):
    """Both the passes over large nodes and the finishing of small ones; groups of two points leave hardly anything to finish."""
    monkeypatch.setattr(T, "GROUP", group)
    rows = made_up_rows(3)
    fit = T.fit_tree(spark.createDataFrame(rows, "a string, b string, num_pickups int"), TEMPLATES, min_leaf=3, feature_share="1.0")
    nodes = {r.path: r for r in fit.nodes().collect()}
    reached = {path: [] for path in nodes}
    for row in rows:
        path = ""
        reached[path].append(row)
        while nodes[path].listed:
            path += "0" if row[nodes[path].split] in nodes[path].listed else "1"
            reached[path].append(row)
    assert len(nodes) > 5
    for path, node in nodes.items():
        own = reached[path]
        assert node.n == len(own) >= 3 and node.total == sum(r[2] for r in own)
        error = squared_error([r[2] for r in own])
        if node.listed:
            assert len(reached[path + "0"]) <= len(reached[path + "1"])
            error = sum(squared_error([r[2] for r in reached[path + side]]) for side in "01")
        assert error == pytest.approx(least_error(own, 3))


@pytest.mark.parametrize("share", ["0.7", "sqrt"])
def test_same_tree_in_passes_and_in_tasks(spark, monkeypatch, share):
    frame = spark.createDataFrame(made_up_rows(4, 80), "a string, b string, num_pickups int")
    found = []
    for group in (8192, 4):
        monkeypatch.setattr(T, "GROUP", group)
        found.append(sorted(map(str, T.fit_tree(frame, TEMPLATES, feature_share=share).nodes().collect())))
    assert found[0] == found[1]


def test_a_depth_limit_is_the_top_of_the_whole_tree(spark):
    frame = spark.createDataFrame(made_up_rows(5, 300), "a string, b string, num_pickups int")
    whole, top = T.fit_tree(frame, TEMPLATES), T.fit_tree(frame, TEMPLATES, max_depth=2)
    cut, own = T.tree_r2(whole.grown, 2).first(), T.tree_r2(top.grown).first()
    assert cut.leaves == own.leaves <= 4 and cut.train_r2 == pytest.approx(own.train_r2)


def test_values_without_training_rows(spark):
    schema = "a string, b string, num_pickups int"
    train = spark.createDataFrame([("u", "1", 0)] * 4 + [("v", "1", 9)] * 3, schema)
    unseen = spark.createDataFrame([("new", "new", 5)], schema)
    assert T.fit_tree(train, TEMPLATES).predict(unseen).first().raw_prediction == 0.0
    assert T.fit_tree(train.limit(0), TEMPLATES).predict(unseen).first().raw_prediction == 0.0
