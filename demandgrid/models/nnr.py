"""A one-hidden-layer neural network regressor trained data-parallel.

Layers: one-hot input (V) -> sigmoid hidden layer (H) -> linear output.
Rows with the same token set and label travel as one point with its row count,
so what is stored and shuffled is bounded by the grid and the label range.
Training runs a fixed number of epochs of backpropagation. In every epoch each
replica (a partition of the points) visits every row of its points once, in
small mini-batches, streaming Arrow batches, from the current weights; Spark then averages the replicas' weights by row weight
in fixed-size slices (iterative parameter mixing; McDonald, Hall and Mann,
2010). The weights are broadcast to the tasks, so the driver only ever holds
the mixed model, never rows or the replicas' copies.

The width of the hidden layer and the number of replicas are parameters: both
shape the result, so neither follows the data or the cluster. Weights take
(tokens + 3) x hidden units values, on the driver and in every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.session import ship_package

EPOCHS = 3
HIDDEN_UNITS = 64
REPLICAS = 8
#: Length of the weight slices that replicas send for averaging.
MIX_CHUNK = 8192
BATCH = 4
LEARNING_RATE = 0.2
NN_SEED = 3


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


@dataclass
class Network:
    w1: np.ndarray  # (V + 1, H); the last row is padding and stays 0
    b1: np.ndarray  # (H,)
    w2: np.ndarray  # (H,)
    b2: float

    def hidden(self, idx: np.ndarray) -> np.ndarray:
        return _sigmoid(self.w1[idx].sum(axis=1) + self.b1)

    def forward(self, idx: np.ndarray) -> np.ndarray:
        return self.hidden(idx) @ self.w2 + self.b2

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2, [self.b2]])

    @staticmethod
    def from_flat(v: np.ndarray, size: int, hidden: int) -> "Network":
        a = (size + 1) * hidden
        return Network(v[:a].reshape(size + 1, hidden).copy(), v[a:a + hidden].copy(), v[a + hidden:a + 2 * hidden].copy(), float(v[-1]))


def _pad(arrays, pad: int) -> np.ndarray:
    width = max((len(a) for a in arrays), default=1) or 1
    out = np.full((len(arrays), width), pad, dtype=np.int64)
    for i, a in enumerate(arrays):
        out[i, : len(a)] = a
    return out


def _sgd_pass(net: Network, idx: np.ndarray, y: np.ndarray, w: np.ndarray, rng, lr: float, batch: int) -> float:
    """One pass of mini-batch backpropagation that visits a point as often as it has rows; returns the SSE."""
    order = rng.permutation(np.repeat(np.arange(len(y)), w.astype(np.int64)))
    sse = 0.0
    pad = net.w1.shape[0] - 1
    for start in range(0, len(order), batch):
        sel = order[start:start + batch]
        xi, yi = idx[sel], y[sel]
        h = net.hidden(xi)
        err = h @ net.w2 + net.b2 - yi
        sse += float(err @ err)
        g_out = err / len(sel)
        g_h = np.outer(g_out, net.w2) * h * (1.0 - h)
        net.w2 -= lr * (h.T @ g_out)
        net.b2 -= lr * float(g_out.sum())
        net.b1 -= lr * g_h.sum(axis=0)
        np.add.at(net.w1, xi.ravel(), -lr * np.repeat(g_h, xi.shape[1], axis=0))
        net.w1[pad] = 0.0
    return sse


def train_network(
    rows: DataFrame,
    size: int,
    hidden: int = HIDDEN_UNITS,
    epochs: int = EPOCHS,
    replicas: int = REPLICAS,
    seed: int = NN_SEED,
    indices: str = "indices",
    label: str = "num_pickups",
) -> tuple[Network, list]:
    """Train on rows with vocabulary index arrays; returns the net and each epoch's training error."""
    spark = rows.sparkSession
    ship_package(spark)
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (size + 1, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), 0.0
    )
    net.w1[size] = 0.0
    points = rows.groupBy(indices, F.col(label).cast("double").alias("_y")).agg(
        F.count(F.lit(1)).cast("double").alias("_w")
    )
    # Each replica is a hash partition of the points in a fixed order, so reruns see the same mini-batches.
    parts = points.repartition(replicas, indices).sortWithinPartitions(indices, "_y").persist()
    errors = []
    for epoch in range(epochs):
        weights = spark.sparkContext.broadcast(net.flat())

        def run(batches, epoch=epoch, weights=weights):
            local = Network.from_flat(weights.value, size, hidden)
            rows_seen, sse = 0.0, 0.0
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                idx = _pad(list(pdf[indices]), size)
                y = pdf["_y"].to_numpy(dtype=float)
                w = pdf["_w"].to_numpy(dtype=float)
                part_rng = np.random.default_rng([seed, epoch, int(idx.sum()) % (2**31), len(y)])
                sse += _sgd_pass(local, idx, y, w, part_rng, LEARNING_RATE, BATCH)
                rows_seen += float(w.sum())
            if rows_seen:
                # The replica's weights in fixed-size slices, scaled by its rows.
                flat = local.flat() * rows_seen
                starts = range(0, len(flat), MIX_CHUNK)
                yield pd.DataFrame(
                    {
                        "chunk": [i // MIX_CHUNK for i in starts],
                        "rows": [rows_seen] * len(starts),
                        "sse": [sse if i == 0 else 0.0 for i in starts],
                        "params": [flat[i : i + MIX_CHUNK].tolist() for i in starts],
                    }
                )

        schema = "chunk int, rows double, sse double, params array<double>"
        mixed_net, mse = _mix(parts.mapInPandas(run, schema))
        net = Network.from_flat(mixed_net, size, hidden)
        errors.append(mse)
        weights.unpersist()
    parts.unpersist()
    return net, errors


def _mix(slices: DataFrame) -> tuple[np.ndarray, float]:
    """Row-weighted average of the replicas' weights, and the weighted mean
    training error. Spark sums each slice over the replicas (a group holds
    one slice per replica), so the driver receives one model, not one per
    replica."""
    summed = slices.groupBy("chunk").agg(
        F.sum("rows").alias("rows"),
        F.sum("sse").alias("sse"),
        F.collect_list("params").alias("parts"),
    ).select(
        "chunk",
        "rows",
        "sse",
        F.aggregate(
            F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))),
            F.element_at("parts", 1),
            lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
        ).alias("params"),
    )
    pdf = summed.toPandas().sort_values("chunk")
    total = float(pdf["rows"].iloc[0])
    flat = np.concatenate([np.asarray(p, dtype=float) for p in pdf["params"]]) / total
    return flat, float(pdf["sse"].sum()) / total


def predict_network(net: Network, rows: DataFrame, size: int, indices: str = "indices", out: str = "raw_prediction") -> DataFrame:
    """Add unfloored predictions, computed on executors in Arrow batches."""
    spark = rows.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(net.flat())
    hidden = net.b1.shape[0]
    schema = T.StructType(rows.schema.fields + [T.StructField(out, T.DoubleType())])

    def score(batches):
        local = Network.from_flat(weights.value, size, hidden)
        for pdf in batches:
            idx = _pad(list(pdf[indices]), size)
            preds = local.forward(idx) if len(pdf) else np.zeros(0)
            yield pdf.assign(**{out: pd.Series(preds, index=pdf.index, dtype="float64")})

    return rows.mapInPandas(score, schema)
