"""Prediction scores: MAE, RMSD and R-squared in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_at_zero(prediction: Column) -> Column:
    """Clamp a prediction at 0; a NaN prediction fails the job."""
    return F.when(F.isnan(prediction), F.raise_error(F.lit("prediction is NaN")).cast("double")).otherwise(
        F.greatest(prediction, F.lit(0.0))
    )


def r2_from_sums(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; with SST = 0 it is 1 for a perfect fit and 0 otherwise."""
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)


def score_columns(y: Column, p: Column) -> list[Column]:
    """Aggregate expressions for mae, rmsd and r2 of predictions ``p``."""
    err = y.cast("double") - p
    sse = F.sum(err * err)
    sst = F.var_pop(y.cast("double")) * F.count(F.lit(1))
    return [
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmsd"),
        r2_from_sums(sse, sst).alias("r2"),
    ]


def experiment_scores(
    predictions: DataFrame, model: str, train_rows: int, y: str = "num_pickups", p: str = "prediction"
) -> DataFrame:
    """One row: model, train_rows, test_rows, mae, rmsd, r2 over ``predictions``."""
    return predictions.agg(
        F.lit(model).alias("model"),
        F.lit(int(train_rows)).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        *score_columns(F.col(y), F.col(p)),
    )
