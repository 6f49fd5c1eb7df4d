"""Demand in the next hour from a zone's usual demand and its latest pickups.

Least squares on four numbers needs only their means and covariances, which
one aggregation gives, whatever the number of rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.models.baselines import mean_predictions
from demandgrid.operators.metrics import floor_at_zero

#: Hours back at which a zone's pickups are looked up: the last hour, the day before, the week before.
LAGS = (1, 24, 168)
INPUTS = ("usual", *[f"lag_{k}" for k in LAGS])


def recent_demand(panel: DataFrame, train: DataFrame) -> DataFrame:
    """Panel rows with ``usual``, the training mean of their zone and hour of day, and one column for each lag.

    Lags go by the clock; an hour that the panel lacks had no pickups. Rows with
    less history than the longest lag are left out.
    """
    hour = F.datediff("start_datetime", F.lit("1970-01-01")).cast("long") * 24 + F.hour("start_datetime")
    rows = mean_predictions(train, panel).withColumnRenamed("prediction", "usual").withColumn("hour_number", hour)
    first = panel.agg(F.min(hour)).first()[0]
    by_hour = Window.partitionBy("zone_id").orderBy("hour_number")
    earlier = {f"lag_{k}": F.coalesce(F.sum("num_pickups").over(by_hour.rangeBetween(-k, -k)), F.lit(0).cast("long")) for k in LAGS}
    return rows.withColumns(earlier).where(F.col("hour_number") >= (first or 0) + max(LAGS)).select("id", "num_pickups", *INPUTS)


def fit_recent_demand(rows: DataFrame) -> tuple[float, np.ndarray]:
    """Intercept and weights of the least-squares fit of ``num_pickups``; all 0 without rows."""
    names = [*INPUTS, "num_pickups"]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = rows.agg(*[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    if sums[0] is None:
        return 0.0, np.zeros(len(INPUTS))
    means, cov = np.array(sums[: len(names)], float), np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[len(names) :]):
        cov[i, j] = cov[j, i] = value
    weights = np.linalg.lstsq(cov[:-1, :-1], cov[:-1, -1], rcond=None)[0]
    return float(means[-1] - means[:-1] @ weights), weights


def predict_recent_demand(rows: DataFrame, intercept: float, weights: np.ndarray) -> DataFrame:
    """Add ``prediction``, floored at 0."""
    total = sum((F.col(c) * float(w) for c, w in zip(INPUTS, weights)), F.lit(intercept))
    return rows.withColumn("prediction", floor_at_zero(total))
