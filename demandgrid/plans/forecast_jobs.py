"""Looking ahead: next week's demand, how good such forecasts were, and where cabs run short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.functions.calendar import hour_start
from demandgrid.functions.grid import in_box, zone_id
from demandgrid.models.linear import INTERCEPT
from demandgrid.models.recent import fit_recent_demand, predict_recent_demand, recent_demand
from demandgrid.operators.encode import feature_frame
from demandgrid.operators.metrics import experiment_scores, floor_at_zero, score_columns
from demandgrid.operators.splits import train_test
from demandgrid.plans import inputs
from demandgrid.plans.linear_jobs import fit_linear, fit_linear_to_ends
from demandgrid.session import cut_lineage, run_folder
from demandgrid.sources.tables import read_table, replace_table

FORECAST_HOURS = 168

# A trip counts as a pickup and as a drop-off by its own time and position on each side.
ZONE_HOUR_CAB_BALANCE_SQL = """
WITH sides AS (
  SELECT date_trunc('hour', pickup_datetime) AS start_datetime, pickup_latitude AS lat, pickup_longitude AS lon, 1 AS pickups, 0 AS dropoffs FROM trip_records
  UNION ALL
  SELECT date_trunc('hour', dropoff_datetime), dropoff_latitude, dropoff_longitude, 0, 1 FROM trip_records
)
SELECT start_datetime, CAST((floor(lat * CAST(100 AS DOUBLE)) - 4000) * 200 + floor(lon * CAST(100 AS DOUBLE)) + 7500 AS INTEGER) AS zone_id,
       CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs, CAST(sum(dropoffs - pickups) AS BIGINT) AS net_cabs
FROM sides
WHERE start_datetime IS NOT NULL AND lat BETWEEN CAST(40.7 AS DOUBLE) AND CAST(40.84 AS DOUBLE) AND lon BETWEEN CAST(-74.02 AS DOUBLE) AND CAST(-73.89 AS DOUBLE)
GROUP BY ALL
"""


def zone_hour_cab_balance(trips: DataFrame) -> DataFrame:
    """Per zone and hour: cabs taken, cabs that became free, and the difference.

    Both ends of a trip come from one scan, and are counted before the shuffle.
    """
    end = lambda side, drop: F.struct(
        F.col(f"{side}_datetime").alias("at"), F.col(f"{side}_latitude").alias("lat"), F.col(f"{side}_longitude").alias("lon"), F.lit(drop).alias("dropoff")
    )
    ends = trips.select(F.inline(F.array(end("pickup", 0), end("dropoff", 1)))).where(F.col("at").isNotNull() & in_box(F.col("lat"), F.col("lon")))
    counts = ends.groupBy(hour_start(F.col("at")).alias("start_datetime"), zone_id(F.col("lat"), F.col("lon")).alias("zone_id")).agg(
        F.sum(1 - F.col("dropoff")).alias("pickups"), F.sum("dropoff").alias("dropoffs")
    )
    return counts.withColumn("net_cabs", F.col("dropoffs") - F.col("pickups"))


def zone_hour_cab_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when more cabs are taken than become free, and the reverse."""
    return zone_hour_cab_balance(inputs.trips(spark, data_dir))


def next_hours(panel: DataFrame, hours: int = FORECAST_HOURS) -> DataFrame:
    """(id, start_datetime, zone_id, num_pickups): each zone's hours that follow the panel; ids and counts are null."""
    # Every kept zone has every kept hour, so the zones' last hours agree.
    ends = panel.groupBy("zone_id").agg(F.max("start_datetime").alias("last"))
    step = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("ahead")
    ahead = F.expr("last + make_dt_interval(0, ahead, 0, 0)")
    none = F.lit(None).cast("long")
    return ends.select("zone_id", "last", step).select(none.alias("id"), ahead.alias("start_datetime"), "zone_id", none.alias("num_pickups"))


def next_week_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups expected in every kept zone in each of the 168 hours after the panel ends.

    The linear model is fitted on the whole panel.
    """
    panel = cut_lineage(inputs.panel(spark, data_dir))
    model, _ = fit_linear(feature_frame(panel, FT.CALENDAR_TEMPLATES), FT.CALENDAR_TEMPLATES)
    ahead = model.predict(feature_frame(next_hours(panel), FT.CALENDAR_TEMPLATES))
    return ahead.select("zone_id", "start_datetime", floor_at_zero(F.col("raw_prediction")).alias("prediction"))


def monday(ts: Column) -> Column:
    """Date of the Monday on or before a time."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))


def weekly_backtest(panel: DataFrame) -> DataFrame:
    """Scores of two models for every week after the first, each fitted on all earlier weeks.

    The zone-and-hour means come from running sums over weekly ones; the linear
    models share one aggregation by week. Columns: week_start, model,
    train_rows, test_rows, mae, rmsd and r2.
    """
    spark = panel.sparkSession
    rows = cut_lineage(feature_frame(panel, FT.CALENDAR_TEMPLATES).withColumn("week_start", monday(F.col("start_datetime"))))
    # One row for each week; ids are in time order, so a week's first id tells the rows before it.
    weeks = rows.groupBy("week_start").agg((F.min("id") - 1).alias("train_rows")).where("train_rows > 0").orderBy("week_start").toPandas()
    tested = rows.join(F.broadcast(spark.createDataFrame(weeks, "week_start date, train_rows long")), "week_start")

    keys = ["zone_id", FT.HOUR]
    before = Window.partitionBy(*keys).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "week_start").agg(F.sum("num_pickups").alias("total"), F.count("*").alias("n"))
    means = sums.select(*keys, "week_start", F.coalesce(F.sum("total").over(before) / F.sum("n").over(before), F.lit(0.0)).alias("p"))
    kept = ["week_start", "train_rows", "num_pickups"]
    usual = tested.join(means, [*keys, "week_start"]).select(*kept, F.lit("betterbaseline").alias("model"), "p")

    models = fit_linear_to_ends(rows, FT.CALENDAR_TEMPLATES, weeks["train_rows"].tolist()) if len(weeks) else {}
    weights = [(end, token, weight) for end, (model, _) in models.items() for token, _, weight in model.weight_rows() if weight]
    weights = spark.createDataFrame(weights, "train_rows long, token string, weight double")
    tokens = F.explode(F.concat(FT.tokens(FT.CALENDAR_TEMPLATES), F.array(F.lit(INTERCEPT)))).alias("token")
    parts = tested.select("id", *kept, tokens).join(weights, ["train_rows", "token"], "left")
    linear = parts.groupBy("id", *kept).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("p")).select(*kept, F.lit("linear").alias("model"), "p")

    predictions = usual.unionByName(linear).withColumn("p", floor_at_zero(F.col("p")))
    return predictions.groupBy("week_start", "model", "train_rows").agg(F.count("*").alias("test_rows"), *score_columns(F.col("num_pickups"), F.col("p")))


def weekly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each past week would have been forecast from the weeks before it."""
    scores = weekly_backtest(inputs.panel(spark, data_dir))
    return scores.select("week_start", "model", "train_rows", "test_rows", "mae", "rmsd", "r2")


def recent_demand_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row predicted from its zone's usual demand and its pickups an hour, a day and a week before.

    The scores (mae, rmsd, r2) are stored next to the predictions.
    """
    panel = inputs.panel(spark, data_dir)
    train, _, cut = train_test(panel)
    folder = run_folder(spark, "recent_demand")
    replace_table(recent_demand(panel, train), f"{folder}/rows")
    rows = read_table(spark, f"{folder}/rows")
    fitted = rows.where(F.col("id") <= cut)
    predicted = predict_recent_demand(rows.where(F.col("id") > cut), *fit_recent_demand(fitted))
    replace_table(predicted, f"{folder}/predictions")
    predictions = read_table(spark, f"{folder}/predictions")
    replace_table(experiment_scores(predictions, "recent", fitted.count()), f"{folder}/scores")
    return predictions
