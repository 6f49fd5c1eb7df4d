"""Learning curves on the small data set: shape, sizes and the full-share law."""

from __future__ import annotations

import math

import pytest

from demandgrid.models.tree import TREE_TEMPLATES, fit_tree
from demandgrid.plans import inputs
from demandgrid.plans.curve_jobs import ITERATIONS, SHARES, learning_curves, share_sizes, svr_learning_curve
from demandgrid.plans.experiment_jobs import svr_scores
from demandgrid.plans.tuning_jobs import calendar_split, r2_of


def test_learning_curves(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    curves = learning_curves(spark, data_dir).toPandas()
    assert len(curves) == 2 * ITERATIONS * len(SHARES)
    cut = math.floor(0.7 * inputs.panel(spark, data_dir).count())
    sizes = share_sizes(cut)
    for model in ("linear", "dtr"):
        mine = curves[curves.model == model]
        assert sorted(mine.iteration.unique()) == list(range(ITERATIONS))
        assert sorted(mine.train_rows.unique()) == sorted(set(sizes))
    # Every iteration fits the same rows at share 1.0, so its scores agree.
    full = curves[curves.train_rows == cut]
    for model, tol in (("linear", 1e-6), ("dtr", 0.0)):
        scores = full[full.model == model]
        assert len(scores) == ITERATIONS
        assert scores.train_r2.max() - scores.train_r2.min() <= tol
        assert scores.test_r2.max() - scores.test_r2.min() <= tol
    # The full-share tree equals a tree fitted directly on all training rows.
    train, test, _ = calendar_split(spark, data_dir)
    fit = fit_tree(train, TREE_TEMPLATES)
    row = full[full.model == "dtr"].iloc[0]
    assert row.train_r2 == pytest.approx(r2_of(fit.predict(train)), abs=1e-9)
    assert row.test_r2 == pytest.approx(r2_of(fit.predict(test)), abs=1e-9)


def test_svr_learning_curve(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    curve = svr_learning_curve(spark, data_dir).toPandas()
    split = calendar_split(spark, data_dir)
    assert sorted(zip(curve.iteration, curve.train_rows)) == [(i, n) for i in range(ITERATIONS) for n in share_sizes(split[2])]
    assert (curve[["train_r2", "test_r2"]] <= 1).all().all()
    # The experiment fits the same rows; it scores predictions that are not below 0.
    full = curve[curve.train_rows == split[2]]
    assert full.train_r2.nunique() == 1 and full.test_r2.iloc[0] == pytest.approx(svr_scores(spark, split).first().r2, abs=0.05)
