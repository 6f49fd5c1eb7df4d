"""Categorical feature templates and the four feature presets.

Every feature is categorical text. A template turns a panel row (plus weather
columns where needed) into one string column, and its one-hot token is
``Template=value``, e.g. ``HourOfDay=09``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgrid.functions.calendar import two_digits, weekday0

# Hourly rain buckets, from precipitation in hundredths of an inch:
# 0 is dry, below 10 is light, 10 and more is heavy.
NO_RAIN = "No_rainfall"
HOURLY_LIGHT = "Less_than_0.1_inches"
HOURLY_HEAVY = "Greater_than_0.1_inches"
HOURLY_RAIN_BUCKETS = (NO_RAIN, HOURLY_LIGHT, HOURLY_HEAVY)
HOURLY_RAIN_THRESHOLD = 10

# Daily rain buckets, from precipitation in tenths of a millimetre: 0 is dry,
# below the threshold is light. The default threshold of 100 (10 mm) keeps the
# historical labels; 254 would be one inch.
DAILY_LIGHT = "Less_than_1_inch"
DAILY_HEAVY = "Greater_than_1_inch"
DAILY_RAIN_THRESHOLD = 100

ZONE = "Zone"
HOUR = "HourOfDay"
WEEKDAY = "DayOfWeek"
ZONE_HOUR = "Zone_HourOfDay"
ZONE_WEEKDAY_HOUR = "Zone_DayOfWeek_Hour"
HOURLY_RAIN = "HourlyRainfall"
DAILY_RAIN = "DailyRainfall"
ZONE_WEEKDAY_RAIN = "Zone_DayOfWeek_HourlyRainfall"
CLUSTER = "Cluster"

# The calendar-and-zone templates used by the linear model, the tree and the
# explanation reports.
CALENDAR_TEMPLATES = (ZONE, HOUR, WEEKDAY, ZONE_HOUR, ZONE_WEEKDAY_HOUR)

# The four feature presets, as ordered template lists.
PRESETS = {
    1: (ZONE, HOUR, WEEKDAY, HOURLY_RAIN),
    2: (ZONE, HOUR, WEEKDAY, ZONE_HOUR, ZONE_WEEKDAY_HOUR, HOURLY_RAIN, ZONE_WEEKDAY_RAIN),
    3: (ZONE, HOUR, WEEKDAY, ZONE_HOUR, ZONE_WEEKDAY_HOUR, HOURLY_RAIN, ZONE_WEEKDAY_RAIN, CLUSTER),
    4: CALENDAR_TEMPLATES,
}

# Templates that need the hourly or daily weather joined first.
NEEDS_HOURLY_RAIN = frozenset({HOURLY_RAIN, ZONE_WEEKDAY_RAIN})
NEEDS_DAILY_RAIN = frozenset({DAILY_RAIN})


def hourly_rain_bucket(prcp: Column) -> Column:
    """Bucket label of an hourly precipitation value; null counts as dry."""
    p = F.coalesce(prcp, F.lit(0))
    return (
        F.when(p == 0, F.lit(NO_RAIN))
        .when(p < HOURLY_RAIN_THRESHOLD, F.lit(HOURLY_LIGHT))
        .otherwise(F.lit(HOURLY_HEAVY))
    )


def daily_rain_bucket(prcp: Column, threshold: int = DAILY_RAIN_THRESHOLD) -> Column:
    """Bucket label of a daily precipitation value; a null value fails the job."""
    return (
        F.when(prcp.isNull(), F.raise_error(F.lit("daily precipitation is missing")).cast("string"))
        .when(prcp == 0, F.lit(NO_RAIN))
        .when(prcp < threshold, F.lit(DAILY_LIGHT))
        .otherwise(F.lit(DAILY_HEAVY))
    )


def template_columns(
    zone_id: Column,
    ts: Column,
    rain_bucket: Column | None = None,
    daily_bucket: Column | None = None,
    cluster: Column | None = None,
) -> dict[str, Column]:
    """All template columns that can be built from the given inputs."""
    zone = zone_id.cast("string")
    hour = two_digits(F.hour(ts))
    weekday = two_digits(weekday0(ts))
    cols = {
        ZONE: zone,
        HOUR: hour,
        WEEKDAY: weekday,
        ZONE_HOUR: F.concat_ws("_", zone, hour),
        ZONE_WEEKDAY_HOUR: F.concat_ws("_", zone, weekday, hour),
    }
    if rain_bucket is not None:
        cols[HOURLY_RAIN] = rain_bucket
        cols[ZONE_WEEKDAY_RAIN] = F.concat_ws("_", zone, weekday, rain_bucket)
    if daily_bucket is not None:
        cols[DAILY_RAIN] = daily_bucket
    if cluster is not None:
        cols[CLUSTER] = cluster
    return cols


def tokens(templates) -> Column:
    """Array of ``Template=value`` tokens over the named template columns."""
    return F.array(*[F.concat(F.lit(f"{t}="), F.col(t)) for t in templates])
