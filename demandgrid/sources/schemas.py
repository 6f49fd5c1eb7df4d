"""Declared schemas of every input and of the panel."""

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("medallion", T.StringType()),
        T.StructField("hack_license", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("rate_code", T.ByteType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.ByteType()),
        T.StructField("trip_time_in_secs", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("start_datetime", T.TimestampNTZType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("num_pickups", T.LongType()),
    ]
)

PANEL_SCHEMA = T.StructType([T.StructField("id", T.LongType())] + COUNTS_SCHEMA.fields)

DAILY_WEATHER_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("YEAR", "MONTH", "DAY", "PRCP", "SNWD", "SNOW", "TMAX", "TMIN", "AWND")]
)

HOURLY_WEATHER_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("YEAR", "MONTH", "DAY", "HOUR", "PRCP")]
)

PANEL_COLUMNS = ("id", "start_datetime", "zone_id", "num_pickups")
