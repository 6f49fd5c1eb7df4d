"""Weather loading, weather joins, feature columns and one-hot encoding of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.operators import weather as W
from demandgrid.operators.encode import encode_rows, feature_frame, token_dictionary
from demandgrid.operators.splits import train_test
from demandgrid.plans import inputs
from demandgrid.plans.panel_jobs import PANEL_CTES
from demandgrid.session import run_folder
from demandgrid.sources.tables import read_table, replace_table

PRESET = 2

WEATHER_CTES = """
, hw AS (SELECT DISTINCT make_timestamp(YEAR, MONTH, DAY, HOUR, 0, 0) AS weather_hour, PRCP AS prcp FROM weather_hourly),
dw AS (SELECT DISTINCT make_date(YEAR, MONTH, DAY) AS weather_date, PRCP AS prcp, SNWD AS snwd, SNOW AS snow,
              TMAX AS tmax, TMIN AS tmin, AWND AS awnd FROM weather_daily),
rain AS (
  SELECT p.*, coalesce(hw.prcp, 0) AS prcp,
         CASE WHEN coalesce(hw.prcp, 0) = 0 THEN 'No_rainfall'
              WHEN coalesce(hw.prcp, 0) < 10 THEN 'Less_than_0.1_inches'
              ELSE 'Greater_than_0.1_inches' END AS rain_bucket
  FROM panel p LEFT JOIN hw ON hw.weather_hour = p.start_datetime
),
feat AS (
  SELECT id, num_pickups,
         CAST(zone_id AS VARCHAR) AS Zone,
         lpad(CAST(hour(start_datetime) AS VARCHAR), 2, '0') AS HourOfDay,
         lpad(CAST(isodow(start_datetime) - 1 AS VARCHAR), 2, '0') AS DayOfWeek,
         CAST(zone_id AS VARCHAR) || '_' || lpad(CAST(hour(start_datetime) AS VARCHAR), 2, '0') AS Zone_HourOfDay,
         CAST(zone_id AS VARCHAR) || '_' || lpad(CAST(isodow(start_datetime) - 1 AS VARCHAR), 2, '0') || '_'
           || lpad(CAST(hour(start_datetime) AS VARCHAR), 2, '0') AS Zone_DayOfWeek_Hour,
         rain_bucket AS HourlyRainfall,
         CAST(zone_id AS VARCHAR) || '_' || lpad(CAST(isodow(start_datetime) - 1 AS VARCHAR), 2, '0') || '_' || rain_bucket
           AS Zone_DayOfWeek_HourlyRainfall
  FROM rain
),
tok AS (
  SELECT id, unnest([ 'Zone=' || Zone, 'HourOfDay=' || HourOfDay, 'DayOfWeek=' || DayOfWeek,
                      'Zone_HourOfDay=' || Zone_HourOfDay, 'Zone_DayOfWeek_Hour=' || Zone_DayOfWeek_Hour,
                      'HourlyRainfall=' || HourlyRainfall,
                      'Zone_DayOfWeek_HourlyRainfall=' || Zone_DayOfWeek_HourlyRainfall ]) AS token
  FROM feat
),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS index
  FROM (SELECT DISTINCT token FROM tok, split WHERE tok.id <= split.cut)
)
"""

LOAD_DAILY_WEATHER_SQL = """
SELECT DISTINCT make_date(YEAR, MONTH, DAY) AS weather_date, PRCP AS prcp, SNWD AS snwd, SNOW AS snow,
       TMAX AS tmax, TMIN AS tmin, AWND AS awnd FROM weather_daily
"""
LOAD_HOURLY_WEATHER_SQL = """
SELECT DISTINCT make_timestamp(YEAR, MONTH, DAY, HOUR, 0, 0) AS weather_hour, PRCP AS prcp FROM weather_hourly
"""
PANEL_HOURLY_RAIN_SQL = PANEL_CTES + WEATHER_CTES + "SELECT id, prcp, rain_bucket FROM rain"
PANEL_DAILY_RAIN_SQL = PANEL_CTES + WEATHER_CTES + """
SELECT p.id, dw.prcp, dw.snwd, dw.snow, dw.tmax, dw.tmin, dw.awnd,
       CASE WHEN dw.prcp = 0 THEN 'No_rainfall' WHEN dw.prcp < 100 THEN 'Less_than_1_inch'
            ELSE 'Greater_than_1_inch' END AS daily_rain_bucket
FROM panel p JOIN dw ON dw.weather_date = CAST(p.start_datetime AS DATE)
"""
DAILY_ZONE_WEATHER_TOTALS_SQL = PANEL_CTES + WEATHER_CTES + """
SELECT d.zone_id, d.weather_date, d.total_pickups, d.panel_hours, dw.prcp, dw.snow, dw.tmax, dw.tmin
FROM (SELECT zone_id, CAST(start_datetime AS DATE) AS weather_date, CAST(sum(num_pickups) AS BIGINT) AS total_pickups,
             CAST(count(*) AS INTEGER) AS panel_hours FROM panel GROUP BY ALL) d
JOIN dw USING (weather_date)
"""
PICKUPS_BY_RAIN_BUCKET_SQL = PANEL_CTES + WEATHER_CTES + """
, b AS (SELECT * FROM (VALUES ('No_rainfall'), ('Less_than_0.1_inches'), ('Greater_than_0.1_inches')) t(rain_bucket))
SELECT b.rain_bucket, CAST(count(r.id) AS BIGINT) AS panel_rows, CAST(coalesce(sum(r.num_pickups), 0) AS BIGINT) AS total_pickups,
       CASE WHEN count(r.id) > 0 THEN sum(r.num_pickups) / count(r.id) END AS mean_pickups
FROM b LEFT JOIN rain r USING (rain_bucket) GROUP BY b.rain_bucket
"""
PANEL_FEATURES_SQL = PANEL_CTES + WEATHER_CTES + """
SELECT id, Zone, HourOfDay, DayOfWeek, Zone_HourOfDay, Zone_DayOfWeek_Hour, HourlyRainfall, Zone_DayOfWeek_HourlyRainfall FROM feat
"""
FEATURE_VOCABULARY_SQL = PANEL_CTES + WEATHER_CTES + "SELECT token, index FROM vocab"
ONE_HOT_FEATURES_SQL = PANEL_CTES + WEATHER_CTES + """
SELECT f.id, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       coalesce(list_sort(list(v.index) FILTER (WHERE v.index IS NOT NULL)), []::INTEGER[]) AS indices
FROM feat f JOIN tok t ON t.id = f.id LEFT JOIN vocab v ON v.token = t.token
GROUP BY f.id
"""


def load_daily_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather, one row per date, stored as a table and read back."""
    target = f"{run_folder(spark, 'daily_weather')}/weather_daily"
    replace_table(inputs.daily_weather(spark, data_dir), target)
    return read_table(spark, target)


def load_hourly_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly precipitation, one row per observed hour, stored and read back."""
    target = f"{run_folder(spark, 'hourly_weather')}/weather_hourly"
    replace_table(inputs.hourly_weather(spark, data_dir), target)
    return read_table(spark, target)


def panel_hourly_rain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row's hourly rainfall (0 when unobserved) and rain bucket."""
    rainy = W.with_hourly_rain(inputs.panel(spark, data_dir), inputs.hourly_weather(spark, data_dir))
    return rainy.select("id", "prcp", "rain_bucket")


def panel_daily_rain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row's daily weather and daily rain bucket; a missing day fails."""
    daily = W.with_daily_weather(inputs.panel(spark, data_dir), inputs.daily_weather(spark, data_dir))
    return daily.select("id", "prcp", "snwd", "snow", "tmax", "tmin", "awnd", "daily_rain_bucket")


def daily_zone_weather_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per kept zone next to that day's weather."""
    return W.daily_zone_weather_totals(inputs.panel(spark, data_dir), inputs.daily_weather(spark, data_dir))


def pickups_by_rain_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand in dry, light-rain and heavy-rain hours."""
    rainy = W.with_hourly_rain(inputs.panel(spark, data_dir), inputs.hourly_weather(spark, data_dir))
    return W.pickups_by_rain_bucket(rainy)


def preset_features(spark: SparkSession, data_dir: str, preset: int = PRESET) -> DataFrame:
    """Feature columns of a preset (without clusters) for every panel row."""
    return feature_frame(inputs.panel(spark, data_dir), FT.PRESETS[preset], hourly=inputs.hourly_weather(spark, data_dir))


def panel_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven categorical columns of feature preset 2 for every panel row."""
    return preset_features(spark, data_dir).select("id", *FT.PRESETS[PRESET])


def feature_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabulary of the training rows, indices in sorted token order."""
    train, _, _ = train_test(preset_features(spark, data_dir))
    return token_dictionary(train, FT.PRESETS[PRESET])


def one_hot_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row as the sorted vocabulary indices of its tokens."""
    rows = preset_features(spark, data_dir)
    train, _, _ = train_test(rows)
    dictionary = token_dictionary(train, FT.PRESETS[PRESET])
    return encode_rows(rows, FT.PRESETS[PRESET], dictionary).select("id", F.lit(dictionary.count()).cast("int").alias("size"), "indices")
