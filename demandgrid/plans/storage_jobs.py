"""Storing, exporting, querying and streaming the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.calendar import month_label
from demandgrid.plans import inputs
from demandgrid.plans.panel_jobs import PANEL_CTES
from demandgrid.session import run_folder
from demandgrid.sources.export import null_counts, usable_counts, with_month
from demandgrid.sources.schemas import PANEL_COLUMNS, TRIP_SCHEMA
from demandgrid.sources.tables import read_partitions, read_table, replace_partition, replace_table
from demandgrid.sources.text import csv_lines, read_panel_csv, write_panel_csv
from demandgrid.streaming.incremental import stream_counts

WRITE_PANEL_BY_MONTH_SQL = PANEL_CTES + "SELECT *, strftime(start_datetime, '%Y-%m') AS month FROM panel"
APPEND_EXPORT_MONTH_SQL = """
SELECT start_datetime, zone_id, num_pickups, strftime(start_datetime, '%Y-%m') AS month
FROM zone_hour_counts WHERE num_pickups IS NOT NULL
"""
EXPORT_PANEL_CSV_SQL = PANEL_CTES + """
SELECT CAST(id AS VARCHAR) || ',' || strftime(start_datetime, '%Y-%m-%d %H:%M:%S') || ',' || CAST(zone_id AS VARCHAR)
       || ',' || CAST(num_pickups AS VARCHAR) AS line
FROM panel
"""

DEFAULT_PANEL_SQL = (
    "SELECT zone_id, SUM(num_pickups) AS total_pickups, COUNT(*) AS panel_rows "
    "FROM panel GROUP BY zone_id ORDER BY zone_id"
)


def write_panel_by_month(panel: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the panel, partitioned by 'yyyy-MM' month."""
    replace_table(panel.withColumn("month", month_label(F.col("start_datetime"))), path, partition_by="month")


def write_panel_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip-built panel partitioned by month (twice, to show a rerun
    leaves the same table) and read it back."""
    panel = inputs.panel(spark, data_dir)
    target = f"{run_folder(spark, 'panel_by_month')}/panel"
    write_panel_by_month(panel, target)
    write_panel_by_month(panel, target)
    return read_table(spark, target).select(*PANEL_COLUMNS, "month")


def append_month(export_month: DataFrame, table_path: str, quarantine_path: str, month: str) -> None:
    """Store one month of an export, replacing that month if already stored.

    Rows with a null count go to the quarantine table's partition for the month.
    """
    rows = with_month(export_month)
    replace_partition(usable_counts(rows), table_path, "month", month)
    replace_partition(null_counts(rows), quarantine_path, "month", month)


def in_month(ts: Column, month: str) -> Column:
    """True within the month 'yyyy-MM'; a plain range of times, so the scan reads only files that hold some."""
    first = f"TIMESTAMP_NTZ '{month}-01 00:00:00'"
    return (ts >= F.expr(first)) & (ts < F.expr(f"{first} + INTERVAL '1' MONTH"))


def append_export_months(export: DataFrame, folder: str) -> DataFrame:
    """Append every month of ``export`` in time order; return the stored table.

    The month list (one entry per calendar month of the span) is the only
    thing collected to the driver.
    """
    months = [r.month for r in with_month(export).select("month").distinct().orderBy("month").collect()]
    for month in months:
        append_month(export.where(in_month(F.col("start_datetime"), month)), f"{folder}/panel", f"{folder}/quarantine", month)
    return read_partitions(export.sparkSession, f"{folder}/panel")


def append_export_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a month-partitioned table one month at a time."""
    folder = run_folder(spark, "export_by_month")
    return append_export_months(inputs.export(spark, data_dir), folder).select(
        "start_datetime", "zone_id", "num_pickups", "month"
    )


def export_panel_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as headerless CSV files, check the read-back, return the lines."""
    panel = inputs.panel(spark, data_dir).select(*PANEL_COLUMNS)
    target = f"{run_folder(spark, 'panel_csv')}/panel"
    write_panel_csv(panel, target)
    back = read_panel_csv(spark, target)
    if back.exceptAll(panel).limit(1).count() or panel.exceptAll(back).limit(1).count():
        raise RuntimeError(f"CSV read-back of {target} differs from the panel")
    return csv_lines(spark, target)


def run_sql(spark: SparkSession, query: str, views: dict, first_only: bool = False) -> DataFrame:
    """Run ``query`` over ``views`` (name -> DataFrame), all rows or only the first.

    In first-row mode a single null value counts as no row.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(query)
    if not first_only:
        return result
    first = result.limit(1)
    if len(first.columns) == 1:
        first = first.where(F.col(first.columns[0]).isNotNull())
    return first


def sql_over_panel_job(spark: SparkSession, data_dir: str, query: str = DEFAULT_PANEL_SQL, first_only: bool = False) -> DataFrame:
    """Run a SQL text over the trip-built panel (registered as ``panel``)."""
    return run_sql(spark, query, {"panel": inputs.panel(spark, data_dir)}, first_only)


def streaming_zone_hour_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and hour from the trip log read as a stream.

    Every micro-batch is merged into a stored counts table, exactly once, and
    the final table is returned.
    """
    folder = run_folder(spark, "streaming_counts")
    source = inputs.stream_source(data_dir, inputs.TRIPS)
    stream_counts(spark, source, TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint")
    return read_table(spark, f"{folder}/counts")


def refresh_panel_with_new_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the panel table current while the trip log grows.

    The log is read as a stream: each batch of new files is merged into the
    stored counts, and the panel table is rewritten from these, not from all
    trips. The panel after the last batch is returned.
    """
    folder = run_folder(spark, "panel_refresh")
    source = inputs.stream_source(data_dir, inputs.TRIPS)
    stream_counts(spark, source, TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint", panel_path=f"{folder}/panel")
    return read_table(spark, f"{folder}/panel")
