"""Least squares with patterns on the executors against the fit on the driver."""

from __future__ import annotations

import random

import numpy as np
import pytest

from demandgrid.models.linear import solve_normal_equations
from demandgrid.plans.linear_jobs import fit_linear


def test_both_fits_predict_the_same(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice("abcd"), draw.choice("pqr"), draw.randrange(9)) for i in range(400)]
    rows += [(400 + i, "a", "p", 7) for i in range(300)]  # one pattern holds many rows
    train = spark.createDataFrame(rows, "id long, X string, Y string, num_pickups long").repartition(5)
    predictions = []
    for limit in (100, 3):
        model, _ = fit_linear(train, ["X", "Y"], limit)
        predictions.append([r.raw_prediction for r in model.predict(train).orderBy("id").collect()])
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)
    x = np.array([[1.0, *(r[1] == c for c in "abcd"), *(r[2] == c for c in "pqr")] for r in rows])
    y = np.array([r[3] for r in rows])
    assert predictions[1] == pytest.approx(x @ np.linalg.lstsq(x, y, rcond=None)[0], abs=1e-6)


def test_solver_fails_when_it_runs_out_of_steps():
    matrix = np.diag([*np.linspace(1, 1e4, 50), 0.0]) + np.pad(np.ones((50, 50)), (0, 1))[:51, :51]
    with pytest.raises(RuntimeError, match="did not converge"):
        solve_normal_equations(np.append(np.arange(50.0), 0.0), np.append(np.ones(50), 0.0), lambda w: matrix @ w, max_iter=2)
