"""Historical-mean baseline experiments on the chronological 70/30 split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.models.baselines import ZONE_HOUR_KEYS, ZONE_KEYS, mean_predictions
from demandgrid.operators.ids import ids_by_hour
from demandgrid.operators.metrics import experiment_scores
from demandgrid.operators.splits import train_test
from demandgrid.plans import inputs
from demandgrid.plans.panel_jobs import PANEL_CTES
from demandgrid.session import run_folder
from demandgrid.sources.export import usable_counts
from demandgrid.sources.tables import read_table, replace_table

SAMPLE_SEED = 42
SAMPLE_SIZE = 30


def _mean_prediction_sql(keys: str) -> str:
    return f"""
, tr AS (SELECT p.*, hour(start_datetime) AS hour FROM panel p, split WHERE id <= cut),
te AS (SELECT p.*, hour(start_datetime) AS hour FROM panel p, split WHERE id > cut),
m AS (SELECT {keys}, avg(CAST(num_pickups AS DOUBLE)) AS mean FROM tr GROUP BY {keys}),
pred AS (SELECT te.*, greatest(coalesce(m.mean, 0.0), 0.0) AS prediction FROM te LEFT JOIN m USING ({keys}))
"""


def _scores_sql(model: str) -> str:
    return f"""
SELECT '{model}' AS model, (SELECT cut FROM split) AS train_rows, CAST(count(*) AS BIGINT) AS test_rows,
       avg(abs(num_pickups - prediction)) AS mae,
       sqrt(avg((num_pickups - prediction) * (num_pickups - prediction))) AS rmsd,
       CASE WHEN sum((num_pickups - (SELECT avg(num_pickups) FROM pred)) ^ 2) = 0
            THEN CASE WHEN sum((num_pickups - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((num_pickups - prediction) ^ 2) / sum((num_pickups - (SELECT avg(num_pickups) FROM pred)) ^ 2) END AS r2
FROM pred
"""


ZONE_MEAN_PREDICTIONS_SQL = PANEL_CTES + _mean_prediction_sql("zone_id") + """
SELECT id, num_pickups, prediction, abs(num_pickups - prediction) AS abs_error FROM pred
"""
ZONE_HOUR_MEAN_PREDICTIONS_SQL = PANEL_CTES + _mean_prediction_sql("zone_id, hour") + """
SELECT id, zone_id, start_datetime, num_pickups, prediction, abs(num_pickups - prediction) AS abs_error FROM pred
"""
ZONE_MEAN_BASELINE_EXPERIMENT_SQL = PANEL_CTES + _mean_prediction_sql("zone_id") + _scores_sql("baseline")
ZONE_HOUR_BASELINE_EXPERIMENT_SQL = PANEL_CTES + _mean_prediction_sql("zone_id, hour") + _scores_sql("betterbaseline")
PREDICTION_ERROR_BY_ZONE_SQL = PANEL_CTES + _mean_prediction_sql("zone_id, hour") + """
SELECT zone_id, CAST(count(*) AS BIGINT) AS test_rows, avg(abs(num_pickups - prediction)) AS mae,
       sqrt(avg((num_pickups - prediction) * (num_pickups - prediction))) AS rmsd,
       avg(CAST(num_pickups AS DOUBLE)) AS mean_pickups, avg(prediction) AS mean_prediction
FROM pred GROUP BY zone_id
"""
EXPORT_ZONE_HOUR_BASELINE_EXPERIMENT_SQL = """
WITH panel AS (
  SELECT CAST(row_number() OVER (ORDER BY start_datetime, zone_id, num_pickups) AS BIGINT) AS id,
         start_datetime, zone_id, num_pickups
  FROM zone_hour_counts WHERE num_pickups IS NOT NULL
),
split AS (SELECT CAST(floor(CAST(0.7 AS DOUBLE) * count(*)) AS BIGINT) AS cut FROM panel)
""" + _mean_prediction_sql("zone_id, hour") + _scores_sql("betterbaseline")


def zone_mean_predictions(panel: DataFrame) -> DataFrame:
    """Test rows predicted by their zone's training mean."""
    train, test, _ = train_test(panel)
    return mean_predictions(train, test, ZONE_KEYS)


def zone_hour_mean_predictions(panel: DataFrame) -> DataFrame:
    """Test rows predicted by their zone and hour-of-day training mean."""
    train, test, _ = train_test(panel)
    return mean_predictions(train, test, ZONE_HOUR_KEYS)


def baseline_experiment(spark: SparkSession, panel: DataFrame, keys, model: str, name: str) -> DataFrame:
    """Split, predict, store the per-row predictions and return the scores row."""
    train, test, cut = train_test(panel)
    predictions = mean_predictions(train, test, keys).select("id", "zone_id", "start_datetime", "num_pickups", "prediction", "abs_error")
    target = f"{run_folder(spark, name)}/predictions"
    replace_table(predictions, target)
    return experiment_scores(read_table(spark, target), model, cut)


def zone_mean_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row predicted as its zone's mean over the training rows."""
    return zone_mean_predictions(inputs.panel(spark, data_dir)).select("id", "num_pickups", "prediction", "abs_error")


def zone_hour_mean_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row predicted as its zone and hour-of-day training mean, for error maps."""
    return zone_hour_mean_predictions(inputs.panel(spark, data_dir)).select(
        "id", "zone_id", "start_datetime", "num_pickups", "prediction", "abs_error"
    )


def zone_mean_baseline_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the zone-mean baseline ('baseline')."""
    return baseline_experiment(spark, inputs.panel(spark, data_dir), ZONE_KEYS, "baseline", "zone_mean_baseline")


def zone_hour_baseline_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the zone-and-hour mean baseline ('betterbaseline')."""
    return baseline_experiment(spark, inputs.panel(spark, data_dir), ZONE_HOUR_KEYS, "betterbaseline", "zone_hour_baseline")


def export_zone_hour_baseline_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-and-hour baseline on the upstream export instead of raw trips.

    Null counts are quarantined; the remaining rows are numbered by
    (start_datetime, zone_id, num_pickups) and split 70/30.
    """
    folder = run_folder(spark, "export_baseline")
    raw = inputs.export(spark, data_dir)
    replace_table(raw.where(F.col("num_pickups").isNull()), f"{folder}/quarantine")
    panel = ids_by_hour(usable_counts(raw), "start_datetime", "zone_id", ["num_pickups"])
    return baseline_experiment(spark, panel, ZONE_HOUR_KEYS, "betterbaseline", "export_zone_hour_baseline")


def sample_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 test rows drawn at random (fixed seed) with true and predicted pickups.

    Rows are ranked by a seeded hash of their id and the 30 smallest kept: a
    uniform draw without replacement that needs a top-k, not a full sort.
    """
    predictions = zone_hour_mean_predictions(inputs.panel(spark, data_dir))
    return (
        predictions.orderBy(F.xxhash64(F.lit(SAMPLE_SEED), F.col("id")), "id")
        .limit(SAMPLE_SIZE)
        .select("id", "num_pickups", "prediction")
    )


def prediction_error_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: test rows, MAE and RMSD of the zone-and-hour baseline, with the
    mean true and predicted pickups; the table behind a map of where the
    usual-demand forecast misses."""
    predictions = zone_hour_mean_predictions(inputs.panel(spark, data_dir))
    err = F.col("num_pickups") - F.col("prediction")
    return predictions.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmsd"),
        F.avg(F.col("num_pickups").cast("double")).alias("mean_pickups"),
        F.avg("prediction").alias("mean_prediction"),
    )
