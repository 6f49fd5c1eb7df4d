"""Historical-mean baselines.

A test row is predicted as the mean ``num_pickups`` of the training rows that
share its key: the zone (``baseline``) or the zone and hour of day
(``betterbaseline``). A key unseen in training predicts 0.0; there is no
fallback from the finer key to the coarser one. The means table has one row
per key, at most zones x 24, so it is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.metrics import floor_at_zero
from demandgrid.session import join_small

ZONE_KEYS = ("zone_id",)
ZONE_HOUR_KEYS = ("zone_id", "hour")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", F.hour("start_datetime"))


def mean_predictions(train: DataFrame, test: DataFrame, keys=ZONE_HOUR_KEYS) -> DataFrame:
    """Test rows with ``prediction`` (mean over matching training rows, floored
    at 0) and ``abs_error``."""
    keys = list(keys)
    means = _with_hour(train).groupBy(*keys).agg(F.avg(F.col("num_pickups").cast("double")).alias("_mean"))
    joined = join_small(_with_hour(test), means, keys, "left")
    return (
        joined.withColumn("prediction", floor_at_zero(F.coalesce(F.col("_mean"), F.lit(0.0))))
        .withColumn("abs_error", F.abs(F.col("num_pickups") - F.col("prediction")))
        .drop("_mean", "hour")
    )
