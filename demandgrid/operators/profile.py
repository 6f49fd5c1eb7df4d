"""Demand profiles of the panel: totals by weekday, hour and zone, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.calendar import WEEKDAY_LABELS, weekday0


def _fill_axis(totals: DataFrame, key: str, size: int, value: str) -> DataFrame:
    """Right-join totals onto the full axis 0..size-1 (a literal, tiny table)."""
    spark = totals.sparkSession
    axis = spark.range(size).select(F.col("id").cast("int").alias(key))
    return axis.join(F.broadcast(totals), key, "left").select(
        key, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)
    )


def pickups_by_weekday(panel: DataFrame) -> DataFrame:
    """Total pickups per weekday; always seven rows, Monday = 0 first."""
    totals = panel.groupBy(weekday0(F.col("start_datetime")).alias("weekday")).agg(
        F.sum("num_pickups").alias("total_pickups")
    )
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return _fill_axis(totals, "weekday", 7, "total_pickups").select(
        "weekday", F.element_at(labels, F.col("weekday") + 1).alias("label"), "total_pickups"
    )


def pickups_by_hour(panel: DataFrame) -> DataFrame:
    """Total pickups per hour of day; always 24 rows."""
    totals = panel.groupBy(F.hour("start_datetime").alias("hour")).agg(F.sum("num_pickups").alias("total_pickups"))
    return _fill_axis(totals, "hour", 24, "total_pickups")


def pickups_by_zone(panel: DataFrame) -> DataFrame:
    """Total pickups per zone over all hours."""
    return panel.groupBy("zone_id").agg(F.sum("num_pickups").cast("long").alias("total_pickups"))


def zone_weekday_hour_profile(panel: DataFrame) -> DataFrame:
    """Mean pickups per (zone, weekday, hour of day), zero-filled rows included."""
    return panel.groupBy(
        "zone_id",
        weekday0(F.col("start_datetime")).alias("weekday"),
        F.hour("start_datetime").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.sum("num_pickups").cast("long").alias("total_pickups"),
        F.avg(F.col("num_pickups").cast("double")).alias("mean_pickups"),
    )


def histogram(values: DataFrame, column: str, bins: int, count_name: str = "row_count") -> DataFrame:
    """Equal-width histogram of ``column``: one row per bin 0..bins-1.

    Bins split [min, max] evenly; a value's bin is
    ``floor((v - min) * bins / (max - min))`` and the maximum falls in the
    last bin. A single distinct value widens the range to [v - 0.5, v + 0.5].
    Only the two range ends reach the driver; the counting is one
    aggregation over at most ``bins`` keys.
    """
    v = F.col(column).cast("double")
    ends = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = values.sparkSession
    if ends["lo"] is None:
        lo, hi = -0.5, 0.5
    else:
        lo, hi = float(ends["lo"]), float(ends["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((v - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = values.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    axis = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return axis.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    )
