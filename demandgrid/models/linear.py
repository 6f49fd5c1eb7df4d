"""Linear regression on one-hot features, fitted from pattern statistics.

The loss is the unpenalised sum of squared errors with an intercept. Its
normal equations depend on the data only through the pattern statistics of
:mod:`demandgrid.models.patterns`, so one Spark aggregation does all the
reading and the solve works on a system the size of the vocabulary.

Two solvers are offered:

* :func:`fit_least_squares`: preconditioned conjugate gradients to the exact
  minimiser (the one-hot columns are collinear, so the weights are one of
  many minimisers; the fitted values are unique);
* :func:`fit_scheduled_descent_grid`: a fixed number of diagonally scaled gradient
  steps with the inverse-scaling schedule ``eta0 / t ** power_t``, the
  iteration budget and step schedule that the tuning grid searches over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.models.patterns import Patterns
from demandgrid.operators.encode import Vocabulary
from demandgrid.session import BROADCAST_ROW_LIMIT

INTERCEPT = "(intercept)"


def _normal_matvec(pat: Patterns, w: np.ndarray) -> np.ndarray:
    v = pat.count * pat.predict(w)
    out = np.zeros(pat.width)
    for j in range(pat.idx.shape[1]):
        out += np.bincount(pat.idx[:, j], weights=v, minlength=pat.width)
    return out


def _normal_rhs(pat: Patterns) -> tuple[np.ndarray, np.ndarray]:
    k = pat.idx.shape[1]
    flat = pat.idx.ravel()
    b = np.bincount(flat, weights=np.repeat(pat.sum_y, k), minlength=pat.width)
    d = np.bincount(flat, weights=np.repeat(pat.count, k), minlength=pat.width)
    b[-1] = 0.0
    d[-1] = 0.0
    return b, d


def fit_least_squares(pat: Patterns) -> np.ndarray:
    """Weights (V tokens, intercept, padding) minimising the squared error."""
    return solve_normal_equations(*_normal_rhs(pat), lambda w: _normal_matvec(pat, w))


def solve_normal_equations(b: np.ndarray, d: np.ndarray, product, tol: float = 1e-12, max_iter: int = 20_000) -> np.ndarray:
    """Preconditioned conjugate gradients for the matrix with diagonal ``d`` that ``product`` applies.

    The last slot is padding and stays 0. Fails if the steps end far from a solution.
    """
    inv_d = np.where(d > 0, 1.0 / np.where(d > 0, d, 1.0), 0.0)
    w = np.zeros(len(b))
    r = b.copy()
    z = r * inv_d
    p = z.copy()
    rz = float(r @ z)
    b_norm = float(np.linalg.norm(b)) or 1.0
    for _ in range(max_iter):
        if float(np.linalg.norm(r)) <= tol * b_norm:
            break
        ap = product(p)
        ap[-1] = 0.0
        denom = float(p @ ap)
        if denom <= 0:
            break
        alpha = rz / denom
        w += alpha * p
        r -= alpha * ap
        z = r * inv_d
        rz_next = float(r @ z)
        p = z + (rz_next / rz) * p
        rz = rz_next
    if float(np.linalg.norm(r)) > 1e-6 * b_norm:
        raise RuntimeError("least squares did not converge")
    w[-1] = 0.0
    return w


def fit_scheduled_descent_grid(
    pat: Patterns, n_iter: int, schedules, snapshots=()
) -> dict[tuple, np.ndarray]:
    """Diagonally scaled gradient descent with step ``eta0 / t ** power_t``,
    for several (eta0, power_t) schedules at once.

    All schedules advance together, and the weights are kept after ``n_iter``
    and every step count in ``snapshots``: the result maps
    (eta0, power_t, steps) to weights.
    """
    schedules = list(schedules)
    b, d = _normal_rhs(pat)
    inv_d = np.where(d > 0, 1.0 / np.where(d > 0, d, 1.0), 0.0)
    n_s, width = len(schedules), pat.width
    # Slot indices offset per schedule, so one bincount serves all schedules.
    offsets = (np.arange(n_s) * width)[:, None]
    slots = [(offsets + pat.idx[:, j][None, :]).ravel() for j in range(pat.idx.shape[1])]
    eta0 = np.array([e for e, _ in schedules])
    power = np.array([p for _, p in schedules])
    w = np.zeros(n_s * width)
    scale = np.tile(inv_d, n_s)
    rhs = np.tile(b, n_s)
    count = np.tile(pat.count, n_s)
    pad = (np.arange(n_s) + 1) * width - 1
    keep = set(snapshots) | {n_iter}
    out = {}
    for t in range(1, n_iter + 1):
        xw = w[slots[0]]
        for col in slots[1:]:
            xw = xw + w[col]
        v = xw * count
        grad = np.bincount(slots[0], weights=v, minlength=n_s * width)
        for col in slots[1:]:
            grad += np.bincount(col, weights=v, minlength=n_s * width)
        grad -= rhs
        grad *= scale
        w.reshape(n_s, width)[:] -= (eta0 / t**power)[:, None] * grad.reshape(n_s, width)
        w[pad] = 0.0
        if t in keep:
            for j, (e, p) in enumerate(schedules):
                out[(e, p, t)] = w[j * width:(j + 1) * width].copy()
    return out


@dataclass
class LinearModel:
    """Fitted weights with the vocabulary they index."""

    tokens: list
    templates: tuple
    weights: np.ndarray

    @property
    def intercept(self) -> float:
        return float(self.weights[len(self.tokens)])

    def weight_rows(self) -> list:
        """(token, index, weight) rows, intercept first with index -1."""
        rows = [(INTERCEPT, -1, self.intercept)]
        rows += [(t, i, float(self.weights[i])) for i, t in enumerate(self.tokens)]
        return rows

    def weights_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.weight_rows(), "token string, index int, weight double")

    def predict(self, features: DataFrame, out: str = "raw_prediction") -> DataFrame:
        """Add the unfloored prediction: intercept plus the weights of the row's
        tokens (0 for tokens outside the vocabulary).

        One broadcast lookup per template, so scoring shuffles no rows.
        """
        spark = features.sparkSession
        lookup = Vocabulary(self.templates, self.tokens).lookup_frame(spark, self.weights, "double")
        df = features
        parts = []
        for k, t in enumerate(self.templates):
            n = sum(1 for tok in self.tokens if tok.startswith(f"{t}="))
            part = lookup.where(F.col("template") == t).select(F.col("value").alias(t), F.col("entry").alias(f"_w{k}"))
            df = df.join(F.broadcast(part) if n <= BROADCAST_ROW_LIMIT else part, t, "left")
            parts.append(F.coalesce(F.col(f"_w{k}"), F.lit(0.0)))
        total = F.lit(self.intercept)
        for p in parts:
            total = total + p
        return df.withColumn(out, total).drop(*[f"_w{k}" for k in range(len(self.templates))])
