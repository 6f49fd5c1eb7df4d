"""Grid searches on the small data set: grid shape, the selection rule and the refit."""

from __future__ import annotations

import math

from demandgrid.models.svr import KERNELS
from demandgrid.plans import inputs
from demandgrid.plans.experiment_jobs import tuned_svr
from demandgrid.plans.tuning_jobs import tuned_linear, tuned_tree


def _check_choice(grid, params, order, size=27):
    assert len(grid) == size and not grid.duplicated(params).any()
    chosen = grid[grid.chosen]
    assert len(chosen) == 1
    # The largest validation R-squared wins; ties go by the given parameter order.
    ranked = grid.assign(_neg=-grid.validation_r2).sort_values(["_neg", *order], kind="stable")
    assert ranked.iloc[0][params].tolist() == chosen.iloc[0][params].tolist()


def _check_refit(spark, data_dir, scores, model):
    n = inputs.panel(spark, data_dir).count()
    cut = math.floor(0.7 * n)
    row = scores.toPandas().iloc[0]
    assert row.model == model and row.train_rows == cut and row.test_rows == n - cut


def test_linear_search(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    table, scores = tuned_linear(spark, data_dir)
    grid = table.toPandas()
    params = ["n_iter", "eta0", "power_t"]
    _check_choice(grid, params, params)
    assert sorted(grid.n_iter.unique()) == [2000, 3000, 4000]
    _check_refit(spark, data_dir, scores, "autolinear")


def test_tree_search(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    table, scores = tuned_tree(spark, data_dir)
    grid = table.toPandas()
    params = ["max_features", "max_depth", "min_leaf"]
    _check_choice(grid, params, ["max_depth", "min_leaf", "max_features"])
    assert sorted(grid.max_features.unique()) == ["0.7", "0.9", "sqrt"]
    _check_refit(spark, data_dir, scores, "autodtr")


def test_svr_search(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    table, scores = tuned_svr(spark, data_dir)
    grid = table.toPandas()
    grid["place"] = grid.kernel.map({kind: i for i, kind in enumerate(KERNELS)})
    _check_choice(grid, ["kernel", "C", "epsilon"], ["place", "C", "epsilon"], size=80)
    _check_refit(spark, data_dir, scores, "autosvr")
