"""Epsilon-insensitive support vector regression with a kernel, at scale.

Exact kernel SVR needs the full row-by-row kernel matrix. Instead each row is
mapped to Nystroem features (Williams and Seeger, 2001): kernel values
against m landmark rows, whitened by the landmarks' own kernel matrix. On
one-hot rows every kernel is a function of the number of shared tokens, so
the map is cheap. A linear epsilon-SVR is then fitted in that feature space:

    minimise  1/2 |w|^2 + C * sum_i max(0, |y_i - phi_i . w - b| - epsilon)

Rows with the same token set and label are one weighted point, so Spark
groups them first. The points stay distributed, and those with one token set
share its features: the matrix products grow with the number of different token
sets, not with that of labels. Each step solves a reweighted
least-squares problem (Perez-Cruz et al., 2000) from sums over all points, then
takes the best of several step lengths, judged by the exact objective. So the
objective falls with every step, and the fit does not depend on how the points
are partitioned. A grid of (C, epsilon) settings is fitted in the same passes.
Scoring runs on executors with ``mapInPandas``, in Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.session import ship_package

KERNELS = ("linear", "rbf", "poly", "sigmoid")
LANDMARKS = 200
LANDMARK_SEED = 5
POLY_DEGREE = 3


def kernel_from_overlap(kind: str, shared, len_a, len_b, gamma: float):
    """Kernel of two binary vectors given their overlap and sizes."""
    if kind == "linear":
        return shared
    if kind == "rbf":
        return np.exp(-gamma * (len_a + len_b - 2.0 * shared))
    if kind == "poly":
        return (gamma * shared) ** POLY_DEGREE
    if kind == "sigmoid":
        return np.tanh(gamma * shared)
    raise ValueError(f"unknown kernel {kind!r}")


def _padded(rows: list, pad: int) -> np.ndarray:
    width = max((len(r) for r in rows), default=0)
    out = np.full((len(rows), max(width, 1)), pad, dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def _overlap(rows: list, landmarks: list) -> np.ndarray:
    """Number of shared tokens of every row with every landmark."""
    top = max([max(r, default=0) for r in rows] + [max(l, default=0) for l in landmarks] + [0])
    pad = top + 1
    member = np.zeros((len(landmarks), pad + 1), dtype=np.float64)
    for i, l in enumerate(landmarks):
        member[i, l] = 1.0
    idx = _padded(rows, pad)
    out = np.zeros((len(rows), len(landmarks)))
    for j in range(idx.shape[1]):
        out += member[:, idx[:, j]].T
    return out


@dataclass
class NystroemMap:
    """Landmark token sets and the whitening matrix of one kernel."""

    kind: str
    gamma: float
    landmarks: list
    projection: np.ndarray

    def transform(self, rows: list) -> np.ndarray:
        lens = np.array([len(r) for r in rows], dtype=float)[:, None]
        land = np.array([len(l) for l in self.landmarks], dtype=float)[None, :]
        k = kernel_from_overlap(self.kind, _overlap(rows, self.landmarks), lens, land, self.gamma)
        return k @ self.projection


def nystroem(kind: str, landmarks: list, gamma: float) -> NystroemMap:
    lens = np.array([len(l) for l in landmarks], dtype=float)
    kmm = kernel_from_overlap(kind, _overlap(landmarks, landmarks), lens[:, None], lens[None, :], gamma)
    vals, vecs = np.linalg.eigh((kmm + kmm.T) / 2.0)
    keep = vals > 1e-10 * max(vals.max(), 1e-300)
    # The sigmoid kernel is indefinite: only its positive part is kept.
    projection = vecs[:, keep] / np.sqrt(vals[keep])
    return NystroemMap(kind, gamma, landmarks, projection)


def pick_landmarks(rows: DataFrame, indices: str = "indices", m: int = LANDMARKS, seed: int = LANDMARK_SEED) -> list:
    """``m`` distinct token sets chosen by a seeded hash: a top-m, not a sort."""
    distinct = rows.select(indices).distinct()
    chosen = distinct.orderBy(F.xxhash64(F.lit(seed), F.col(indices))).limit(m).collect()
    return [list(r[indices]) for r in chosen]


#: Distinct token sets per partition; the fit is the same for any number.
POINTS_PER_PARTITION = 5_000
#: So many labels take about as long as the features of one token set.
LABELS_PER_SET = 16
#: Values per slice when Spark adds up the partitions' sums.
SLICE = 4096

#: Step lengths that are tried along each direction.
STEPS = np.array([0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1, 1.4, 2, 3, 5])
#: A fit ends when a step lowers its objective by less than this share.
TOLERANCE = 1e-4
MAX_STEPS = 300
#: Share of its usual weight that a point inside the epsilon band gets in the least-squares problem.
INSIDE = 0.01


@dataclass
class PointSet:
    """Distinct (token set, label) points with row counts, spread over
    partitions of about ``POINTS_PER_PARTITION`` token sets and persisted, with
    their totals. All points of one token set are in the same partition."""

    frame: DataFrame
    rows: float
    mean_y: float
    rms_y: float

    @property
    def sst(self) -> float:
        """Total sum of squares of the labels around their mean, over rows."""
        return max(self.rows * (self.rms_y**2 - self.mean_y**2), 0.0)

    def release(self) -> None:
        self.frame.unpersist()


def point_set(
    rows: DataFrame,
    indices: str = "indices",
    label: str = "num_pickups",
    per_partition: int = POINTS_PER_PARTITION,
) -> PointSet:
    """Group ``rows`` into weighted points; a partial aggregate runs before the shuffle."""
    grouped = (
        rows.groupBy(F.col(indices).alias("indices"), F.col(label).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .persist()
    )
    w, y = F.col("weight"), F.col("y")
    t = grouped.withColumn("_set", F.xxhash64("indices")).agg(
        F.count(F.lit(1)).alias("points"), F.approx_count_distinct("_set").alias("sets"), F.sum(w).alias("n"), F.sum(w * y).alias("sy"), F.sum(w * y * y).alias("syy")
    ).first()
    n = float(t.n or 0.0)
    work = int(t.sets or 0) + int(t.points or 0) / LABELS_PER_SET
    frame = grouped.repartition(max(1, math.ceil(work / per_partition)), "indices").persist()
    frame.count()
    grouped.unpersist()
    mean = float(t.sy) / n if n else 0.0
    rms = math.sqrt(float(t.syy) / n) if n else 0.0
    return PointSet(frame, n, mean, rms)


def _featured(points: PointSet, feature_map: NystroemMap) -> DataFrame:
    """(x, y, weight) of every token set, persisted: its features and a last 1, and its points' labels and weights as lists."""
    ship_package(points.frame.sparkSession)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                phi = feature_map.transform(batch["indices"].to_pylist())
                x = np.hstack([phi, np.ones((len(phi), 1))])
                column = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([column, batch["y"], batch["weight"]], ["x", "y", "weight"])

    labels = F.collect_list(F.struct("y", "weight")).alias("labels")
    sets = points.frame.groupBy("indices").agg(labels).select("indices", "labels.y", "labels.weight")
    return sets.mapInArrow(run, "x array<double>, y array<double>, weight array<double>").persist()


def _summed(featured: DataFrame, measure) -> np.ndarray:
    """Sum over all points of the vector ``measure(x, at, y, weight)``; ``at`` is the row of ``x`` with a point's features."""

    def run(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
                at = np.repeat(np.arange(len(x)), np.diff(batch["y"].offsets.to_numpy()))
                total = total + measure(x, at, batch["y"].flatten().to_numpy(), batch["weight"].flatten().to_numpy())
        if np.ndim(total):
            starts = np.append(np.arange(0, len(total), SLICE), len(total))
            values = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(total))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), values], ["slice", "total"])

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    slices = featured.mapInArrow(run, "slice int, total array<double>").groupBy("slice").agg(F.collect_list("total").alias("totals"))
    sums = slices.select("slice", F.reduce("totals", F.transform(F.col("totals")[0], lambda x: F.lit(0.0)), add).alias("total"))
    return sums.toArrow().sort_by("slice")["total"].combine_chunks().flatten().to_numpy()


def _normal_equations(w: np.ndarray, epsilon: np.ndarray, least: float):
    """For each row of ``w``: the matrix and right side of its least-squares problem, as one vector.

    ``least`` bounds the weights: nearer to the edge of the band, a residual counts as that far away.
    """

    def measure(x, at, y, weight):
        out = []
        for wk, eps in zip(w, epsilon):
            r = y - (x @ wk)[at]
            outside = np.abs(r) > eps
            curve = 0.5 / np.maximum(np.abs(r - eps), least) + 0.5 / np.maximum(np.abs(r + eps), least)
            curve *= weight * np.where(outside, 1.0, INSIDE)
            curve, pull = (np.bincount(at, values, len(x)) for values in (curve, weight * outside * np.sign(r)))
            out += [((x * curve[:, None]).T @ x).ravel(), x.T @ pull]
        return np.concatenate(out)

    return measure


def _losses(w: np.ndarray, directions: np.ndarray, epsilon: np.ndarray):
    """For each row of ``w`` and each of ``STEPS``: the epsilon-insensitive loss after that step."""

    def measure(x, at, y, weight):
        out = []
        for wk, d, eps in zip(w, directions, epsilon):
            r, change = y - (x @ wk)[at], (x @ d)[at]
            out += [weight @ np.maximum(np.abs(r - s * change) - eps, 0.0) for s in STEPS]
        return np.array(out)

    return measure


def fit_svr_grid(points: PointSet, feature_map: NystroemMap, settings: list, tolerance: float = TOLERANCE) -> list:
    """Fit one SVR per (C, epsilon) in ``settings``; returns one (w, b) each, in order.

    Fits with the smallest C come first, and each further one starts from the
    solution of its neighbour, that with the next smaller C and the same
    epsilon. Fits with the same C share their passes.
    """
    featured, found, near = _featured(points, feature_map), {}, {}
    for c in sorted({c for c, _ in settings}):
        same = [s for s in dict.fromkeys(settings) if s[0] == c]
        start = [near.get(epsilon) for _, epsilon in same]
        for setting, w in zip(same, _fit_together(points, featured, feature_map, same, start, tolerance)):
            found[setting] = near[setting[1]] = w
    featured.unpersist()
    return [(found[s][:-1], float(found[s][-1])) for s in settings]


def _fit_together(points: PointSet, featured: DataFrame, feature_map: NystroemMap, settings: list, start: list, tolerance: float) -> np.ndarray:
    """Weights and intercept of one SVR per (C, epsilon), from a start each, or from the mean label where that is None.

    Every step takes two passes over the points, shared by all settings that
    have not converged: those whose last step still lowered the objective by more
    than the share ``tolerance``. The driver holds one matrix of landmark size for each
    setting. Fails if a fit has not converged after ``MAX_STEPS`` steps.
    """
    width = feature_map.projection.shape[1] + 1
    w = np.zeros((len(settings), width))
    w[:, -1] = points.mean_y
    for k, known in enumerate(start):
        if known is not None:
            w[k] = known
    c, epsilon = np.array(settings, float).reshape(-1, 2).T
    penalty = np.ones(width)
    penalty[-1] = 0.0
    least = 1e-3 * max(points.rms_y, 1e-9)
    open_fits = np.arange(len(settings)) if points.rows else np.arange(0)
    for _ in range(MAX_STEPS):
        if not len(open_fits):
            break
        at, eps, ridge = w[open_fits], epsilon[open_fits], penalty / c[open_fits, None]
        sums = _summed(featured, _normal_equations(at, eps, least)).reshape(len(at), width + 1, width)
        directions = np.empty_like(at)
        for k, (matrix, right) in enumerate(zip(sums[:, :-1], sums[:, -1])):
            jitter = 1e-10 * np.trace(matrix) / width
            directions[k] = np.linalg.solve(matrix + np.diag(ridge[k] + jitter), right - ridge[k] * at[k])
        losses = _summed(featured, _losses(at, directions, eps)).reshape(len(at), len(STEPS))
        tried = at[:, None, :] + STEPS[:, None] * directions[:, None, :]
        objective = losses + 0.5 * (ridge[:, None, :] * tried**2).sum(axis=2)
        best = objective.argmin(axis=1)
        w[open_fits] = tried[np.arange(len(at)), best]
        now = objective.min(axis=1)
        open_fits = open_fits[objective[:, 0] - now > tolerance * now + 1e-9 * points.rows * points.rms_y]
    if len(open_fits):
        raise RuntimeError(f"SVR did not converge in {MAX_STEPS} steps for (C, epsilon) = {[settings[k] for k in open_fits]}")
    return w


def validation_r2(points: PointSet, feature_map: NystroemMap, fits: list) -> list:
    """R-squared over the rows of ``points`` of each (w, b) in ``fits`` (unfloored predictions)."""
    if not points.rows:
        return [1.0] * len(fits)
    w = np.array([np.append(wk, b) for wk, b in fits])
    featured = _featured(points, feature_map)
    sse = _summed(featured, lambda x, at, y, weight: weight @ (y[:, None] - (x @ w.T)[at]) ** 2)
    featured.unpersist()
    least = max(1.0, points.rows * points.rms_y**2)
    if points.sst <= 1e-12 * least:
        return [1.0 if e <= 1e-9 * least else 0.0 for e in sse]
    return [1.0 - float(e) / points.sst for e in sse]


@dataclass
class SvrModel:
    feature_map: NystroemMap
    w: np.ndarray
    b: float

    def predict_sets(self, sets: list) -> np.ndarray:
        return self.feature_map.transform(sets) @ self.w + self.b

    def predict(self, rows: DataFrame, indices: str = "indices", out: str = "raw_prediction") -> DataFrame:
        """Add unfloored predictions, computed on executors in Arrow batches."""
        ship_package(rows.sparkSession)
        model = self
        keep = [c for c in rows.columns]
        schema = T.StructType(rows.select(*keep).schema.fields + [T.StructField(out, T.DoubleType())])

        def score(batches):
            for pdf in batches:
                sets = [list(x) for x in pdf[indices]]
                preds = model.predict_sets(sets) if sets else np.zeros(0)
                yield pdf.assign(**{out: pd.Series(preds, index=pdf.index, dtype="float64")})

        return rows.select(*keep).mapInPandas(score, schema)


def fit_svr(points: PointSet, feature_map: NystroemMap, c: float, epsilon: float) -> SvrModel:
    (w, b), = fit_svr_grid(points, feature_map, [(c, epsilon)])
    return SvrModel(feature_map, w, b)
