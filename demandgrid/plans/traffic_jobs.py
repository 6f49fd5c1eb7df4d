"""Cabs on the road: how many carry passengers at once, and how long trips take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.functions.calendar import hour_start, micros_between, micros_in_hour
from demandgrid.functions.grid import in_box, zone_id
from demandgrid.plans import inputs

HOUR_MICROS = 3_600_000_000

# The most trips at once are found at the start of some trip, or of the hour.
CABS_UNDER_WAY_BY_HOUR_SQL = """
WITH trips AS (
  SELECT DISTINCT lower(trim(medallion)) AS cab, pickup_datetime AS p, dropoff_datetime AS d, pickup_latitude, pickup_longitude
  FROM trip_records WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', p), date_trunc('hour', d - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start, p, d
  FROM trips
),
parts AS (
  SELECT hour_start, greatest(p, hour_start) AS a, least(d, hour_start + INTERVAL 1 HOUR) AS b, p >= hour_start AS started FROM hours
),
moments AS (SELECT DISTINCT hour_start, a AS moment FROM parts),
peaks AS (
  SELECT hour_start, max(n) AS peak_trips
  FROM (SELECT hour_start, moment, count(*) AS n FROM moments JOIN parts USING (hour_start) WHERE a <= moment AND moment < b GROUP BY ALL)
  GROUP BY hour_start
)
SELECT hour_start, CAST(count(*) FILTER (started) AS BIGINT) AS trips_started, CAST(any_value(peak_trips) AS BIGINT) AS peak_trips,
       sum(epoch_us(b) - epoch_us(a)) / CAST(3600000000 AS DOUBLE) AS occupied_hours
FROM parts JOIN peaks USING (hour_start) GROUP BY hour_start
"""

ZONE_TRAVEL_TIMES_SQL = """
WITH trips AS (
  SELECT CAST((floor(pickup_latitude * CAST(100 AS DOUBLE)) - 4000) * 200 + floor(pickup_longitude * CAST(100 AS DOUBLE)) + 7500 AS INTEGER) AS from_zone,
         CAST((floor(dropoff_latitude * CAST(100 AS DOUBLE)) - 4000) * 200 + floor(dropoff_longitude * CAST(100 AS DOUBLE)) + 7500 AS INTEGER) AS to_zone,
         CAST(hour(pickup_datetime) AS INTEGER) AS hour, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / CAST(1000000 AS DOUBLE) AS seconds
  FROM trip_records
  WHERE dropoff_datetime > pickup_datetime
    AND pickup_latitude BETWEEN CAST(40.7 AS DOUBLE) AND CAST(40.84 AS DOUBLE) AND pickup_longitude BETWEEN CAST(-74.02 AS DOUBLE) AND CAST(-73.89 AS DOUBLE)
    AND dropoff_latitude BETWEEN CAST(40.7 AS DOUBLE) AND CAST(40.84 AS DOUBLE) AND dropoff_longitude BETWEEN CAST(-74.02 AS DOUBLE) AND CAST(-73.89 AS DOUBLE)
)
SELECT from_zone, to_zone, hour, CAST(count(*) AS BIGINT) AS trips, median(seconds) AS median_seconds,
       list_sort(list(seconds))[count(*) - count(*) // 10] AS p90_seconds
FROM trips GROUP BY from_zone, to_zone, hour
"""


def cabs_under_way_by_hour(trips: DataFrame) -> DataFrame:
    """Trips begun, the most trips at one moment, and the hours driven with passengers, for each clock hour.

    A trip lasts more than 0 and at most 24 hours, its drop-off excluded; repeated
    deliveries of a trip count once. Each trip is cut at the full hours, so every
    hour can be counted by itself. Starts and ends are added up by moment before
    they are put in order: an hour's running count is as long as its moments are
    many, not its trips.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    cab = F.translate(F.trim("medallion"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    valid = (end > start) & (end <= start + F.expr("INTERVAL '24' HOUR"))
    once = trips.where(valid).select(cab.alias("cab"), start, end, "pickup_latitude", "pickup_longitude").distinct()

    first, last = hour_start(start), hour_start(end - F.expr("INTERVAL '0.000001' SECOND"))
    parts = once.select(start, end, first.alias("first"), F.explode(F.sequence(first, last, F.expr("INTERVAL '1' HOUR"))).alias("hour_start"))
    begins = F.col("hour_start") == F.col("first")
    left = F.when(F.col("hour_start") == hour_start(end), micros_in_hour(end)).otherwise(F.lit(HOUR_MICROS))
    event = lambda moment, change, started: F.struct(moment.alias("moment"), F.lit(change).alias("change"), started.cast("long").alias("started"))
    events = F.array(event(F.when(begins, micros_in_hour(start)).otherwise(F.lit(0)), 1, begins), event(left, -1, F.lit(0)))
    changes = parts.select("hour_start", F.inline(events)).groupBy("hour_start", "moment").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))

    running = changes.withColumn("under_way", F.sum("change").over(Window.partitionBy("hour_start").orderBy("moment")))
    return running.groupBy("hour_start").agg(
        F.sum("started").alias("trips_started"),
        F.max("under_way").alias("peak_trips"),
        (F.sum(-F.col("change") * F.col("moment")) / HOUR_MICROS).alias("occupied_hours"),
    )


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Number of trips, exact median and 90th percentile of their seconds, by zones and hour of the pickup.

    Trips are counted by duration before the shuffle, so a busy pair of zones
    costs as much as it has different durations.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    place = lambda side: (F.col(f"{side}_latitude"), F.col(f"{side}_longitude"))
    key = ["from_zone", "to_zone", "hour"]
    inside = trips.where((end > start) & in_box(*place("pickup")) & in_box(*place("dropoff")))
    counts = inside.groupBy(
        zone_id(*place("pickup")).alias("from_zone"), zone_id(*place("dropoff")).alias("to_zone"),
        F.hour(start).alias("hour"), micros_between(start, end).alias("micros"),
    ).agg(F.count("*").alias("n"))
    pair = Window.partitionBy(*key)
    ranked = counts.withColumn("trips", F.sum("n").over(pair)).withColumn("upto", F.sum("n").over(pair.orderBy("micros")))
    shortest = lambda k: F.min(F.when(F.col("upto") >= k, F.col("micros")))
    total = F.col("trips")
    middle = shortest(F.floor((total + 1) / 2)) + shortest(F.floor(total / 2) + 1)
    return ranked.groupBy(*key, "trips").agg((middle / 2_000_000).alias("median_seconds"), (shortest(total - F.floor(total / 10)) / 1_000_000).alias("p90_seconds"))


def cabs_under_way_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs are needed on the road: trips under way at the peak of each hour."""
    return cabs_under_way_by_hour(inputs.trips(spark, data_dir))


def zone_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a cab takes from one zone to another at each hour of day."""
    return zone_travel_times(inputs.trips(spark, data_dir))
