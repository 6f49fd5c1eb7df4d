"""Attaching station weather to panel rows.

Both lookups are exact-key left joins. The weather tables hold one row per
hour or day of the time span (never more, since conflicting repeats fail on
load), so they are broadcast after a size check and a join can never
multiply panel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.features import (
    DAILY_RAIN_THRESHOLD,
    HOURLY_RAIN_BUCKETS,
    daily_rain_bucket,
    hourly_rain_bucket,
)
from demandgrid.session import join_small
from demandgrid.sources.weather import DAILY_MEASURES


def with_hourly_rain(panel: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``prcp`` (0 for an unobserved hour) and ``rain_bucket``."""
    weather = hourly.select(F.col("weather_hour").alias("start_datetime"), F.col("prcp").alias("_prcp"))
    joined = join_small(panel, weather, ["start_datetime"], "left")
    prcp = F.coalesce(F.col("_prcp"), F.lit(0))
    return joined.withColumn("prcp", prcp).withColumn("rain_bucket", hourly_rain_bucket(prcp)).drop("_prcp")


def with_daily_weather(panel: DataFrame, daily: DataFrame, threshold: int = DAILY_RAIN_THRESHOLD) -> DataFrame:
    """Add the six daily measures and ``daily_rain_bucket``.

    A panel date missing from the weather, or a missing precipitation value,
    fails the job.
    """
    weather = daily.withColumn("_seen", F.lit(True))
    joined = join_small(
        panel.withColumn("weather_date", F.to_date("start_datetime")), weather, ["weather_date"], "left"
    )
    missing = F.raise_error(F.concat(F.lit("no daily weather for "), F.col("weather_date").cast("string")))
    return (
        joined.where(F.coalesce(F.col("_seen"), missing.cast("boolean")))
        .withColumn("daily_rain_bucket", daily_rain_bucket(F.col("prcp"), threshold))
        .drop("_seen")
    )


def daily_zone_weather_totals(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily pickups per zone next to that day's weather.

    The panel is first summed per (zone, date), so the weather join runs on
    zone-days, not on hourly rows.
    """
    per_day = panel.groupBy("zone_id", F.to_date("start_datetime").alias("weather_date")).agg(
        F.sum("num_pickups").cast("long").alias("total_pickups"),
        F.count(F.lit(1)).cast("int").alias("panel_hours"),
    )
    weather = daily.select("weather_date", *DAILY_MEASURES).withColumn("_seen", F.lit(True))
    joined = join_small(per_day, weather, ["weather_date"], "left")
    missing = F.raise_error(F.concat(F.lit("no daily weather for "), F.col("weather_date").cast("string")))
    return joined.where(F.coalesce(F.col("_seen"), missing.cast("boolean"))).select(
        "zone_id", "weather_date", "total_pickups", "panel_hours", "prcp", "snow", "tmax", "tmin"
    )


def pickups_by_rain_bucket(rainy_panel: DataFrame) -> DataFrame:
    """Rows, total and mean pickups per hourly rain bucket; always three rows."""
    spark = rainy_panel.sparkSession
    totals = rainy_panel.groupBy("rain_bucket").agg(
        F.count(F.lit(1)).alias("panel_rows"), F.sum("num_pickups").alias("total_pickups")
    )
    axis = spark.createDataFrame([(b,) for b in HOURLY_RAIN_BUCKETS], "rain_bucket string")
    return (
        axis.join(F.broadcast(totals), "rain_bucket", "left")
        .select(
            "rain_bucket",
            F.coalesce(F.col("panel_rows"), F.lit(0)).cast("long").alias("panel_rows"),
            F.coalesce(F.col("total_pickups"), F.lit(0)).cast("long").alias("total_pickups"),
        )
        .withColumn(
            "mean_pickups",
            F.when(F.col("panel_rows") > 0, F.col("total_pickups") / F.col("panel_rows")),
        )
    )
