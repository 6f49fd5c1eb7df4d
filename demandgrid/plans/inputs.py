"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid.operators.panel import PanelBuild, build_panel
from demandgrid.sources.export import read_export
from demandgrid.sources.trips import read_trips
from demandgrid.sources.weather import read_daily_weather, read_hourly_weather

TRIPS = "trip_records"
EXPORT = "zone_hour_counts"
DAILY_WEATHER = "weather_daily"
HOURLY_WEATHER = "weather_hourly"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream source path matching exactly one table's Parquet file.

    Stream sources take directories or globs; the bracket turns the file
    name into a glob that matches only itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, TRIPS))


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, EXPORT))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_weather(spark, table_path(data_dir, DAILY_WEATHER))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_hourly_weather(spark, table_path(data_dir, HOURLY_WEATHER))


def panel_build(spark: SparkSession, data_dir: str) -> PanelBuild:
    """Build the zone-hour panel from the folder's trip log."""
    return build_panel(trips(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_build(spark, data_dir).panel
