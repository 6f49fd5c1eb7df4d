"""Station weather: one row per day, and sparse hourly precipitation.

Repeated identical rows collapse to one. Two rows for the same date (or hour)
that differ make the job fail rather than pick one, so a later join can never
multiply panel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.sources.files import read_typed
from demandgrid.sources.schemas import DAILY_WEATHER_RAW_SCHEMA, HOURLY_WEATHER_RAW_SCHEMA

DAILY_MEASURES = ("prcp", "snwd", "snow", "tmax", "tmin", "awnd")


def _one_row_per_key(df: DataFrame, key: str, values: list[str], what: str) -> DataFrame:
    """Collapse identical repeats of ``key``; fail on repeats that differ."""
    packed = F.to_json(F.struct(*[F.col(v) for v in values]))
    agg = df.groupBy(key).agg(
        F.min(packed).alias("_lo"),
        F.max(packed).alias("_hi"),
        *[F.first(v, ignorenulls=False).alias(v) for v in values],
    )
    # first() is only used when every row of the key is identical.
    check = F.when(
        F.col("_lo") != F.col("_hi"),
        F.raise_error(F.concat(F.lit(f"conflicting {what} rows for "), F.col(key).cast("string"))),
    )
    return agg.select(key, *[F.coalesce(check.cast(df.schema[v].dataType), F.col(v)).alias(v) for v in values])


def read_daily_weather(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Daily weather as (weather_date, prcp, snwd, snow, tmax, tmin, awnd).

    Units: tenths of mm, mm, mm, tenths of a degree C (twice), tenths of m/s.
    """
    raw = read_typed(spark, paths, DAILY_WEATHER_RAW_SCHEMA, fmt=fmt)
    return daily_weather(raw)


def daily_weather(raw: DataFrame) -> DataFrame:
    """Typed daily weather from raw YEAR, MONTH, DAY and measure columns."""
    df = raw.select(
        F.make_date("YEAR", "MONTH", "DAY").alias("weather_date"),
        *[F.col(m.upper()).alias(m) for m in DAILY_MEASURES],
    )
    return _one_row_per_key(df, "weather_date", list(DAILY_MEASURES), "daily weather")


def read_hourly_weather(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Hourly precipitation as (weather_hour, prcp), hundredths of an inch."""
    raw = read_typed(spark, paths, HOURLY_WEATHER_RAW_SCHEMA, fmt=fmt)
    return hourly_weather(raw)


def hourly_weather(raw: DataFrame) -> DataFrame:
    """Typed hourly weather from raw YEAR, MONTH, DAY, HOUR and PRCP columns."""
    df = raw.select(
        F.make_timestamp_ntz("YEAR", "MONTH", "DAY", "HOUR", F.lit(0), F.lit(0)).alias("weather_hour"),
        F.col("PRCP").alias("prcp"),
    )
    return _one_row_per_key(df, "weather_hour", ["prcp"], "hourly weather")
