"""Profiles of the panel and of the upstream export, and grid geometry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.grid import zone_corners, zone_origin_lat, zone_origin_lon
from demandgrid.operators import profile as R
from demandgrid.operators.ids import ids_by_hour
from demandgrid.plans import inputs
from demandgrid.plans.panel_jobs import PANEL_CTES
from demandgrid.session import run_folder
from demandgrid.sources.export import export_conflicts, null_counts, usable_counts, zone_pickup_quantiles
from demandgrid.sources.tables import read_table, replace_table


def _histogram_sql(source: str, column: str, bins: int, count_name: str) -> str:
    return f"""
, vals AS (SELECT CAST({column} AS DOUBLE) AS v FROM {source}),
ends AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM ends),
b AS (SELECT CAST(least(floor((v - lo) * CAST({bins} AS DOUBLE) / (hi - lo)), {bins - 1}) AS INTEGER) AS bin FROM vals, e),
axis AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT a.bin, e.lo + a.bin * ((e.hi - e.lo) / {bins}) AS lower, e.lo + (a.bin + 1) * ((e.hi - e.lo) / {bins}) AS upper,
       CAST((SELECT count(*) FROM b WHERE b.bin = a.bin) AS BIGINT) AS {count_name}
FROM axis a, e
"""


PICKUPS_BY_WEEKDAY_SQL = PANEL_CTES + """
, days AS (SELECT * FROM (VALUES (0, 'Mon'), (1, 'Tues'), (2, 'Wed'), (3, 'Thurs'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun')) t(weekday, label))
SELECT d.weekday, d.label,
       CAST(coalesce((SELECT sum(num_pickups) FROM panel WHERE isodow(start_datetime) - 1 = d.weekday), 0) AS BIGINT) AS total_pickups
FROM days d
"""
PICKUPS_BY_HOUR_SQL = PANEL_CTES + """
SELECT CAST(h.range AS INTEGER) AS hour,
       CAST(coalesce((SELECT sum(num_pickups) FROM panel WHERE hour(start_datetime) = h.range), 0) AS BIGINT) AS total_pickups
FROM range(24) h
"""
PICKUPS_BY_ZONE_SQL = PANEL_CTES + "SELECT zone_id, CAST(sum(num_pickups) AS BIGINT) AS total_pickups FROM panel GROUP BY zone_id"
PICKUPS_HISTOGRAM_SQL = PANEL_CTES + _histogram_sql("panel", "num_pickups", 100, "row_count")
ZONE_TOTALS_HISTOGRAM_SQL = (
    PANEL_CTES
    + ", zt AS (SELECT zone_id, sum(num_pickups) AS total_pickups FROM panel GROUP BY zone_id)"
    + _histogram_sql("zt", "total_pickups", 20, "zone_count")
)
ZONE_WEEKDAY_HOUR_PROFILE_SQL = PANEL_CTES + """
SELECT zone_id, CAST(isodow(start_datetime) - 1 AS INTEGER) AS weekday, CAST(hour(start_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS panel_rows, CAST(sum(num_pickups) AS BIGINT) AS total_pickups,
       avg(CAST(num_pickups AS DOUBLE)) AS mean_pickups
FROM panel GROUP BY ALL
"""
ZONE_ORIGINS_SQL = """
SELECT zone_id, CAST(zone_id // 200 + 4000 AS DOUBLE) / 100 AS latitude,
       CAST(zone_id % 200 - 7500 AS DOUBLE) / 100 AS longitude
FROM (SELECT DISTINCT zone_id FROM zone_hour_counts)
"""
ZONE_CORNERS_SQL = """
WITH z AS (SELECT zone_id, CAST(zone_id // 200 + 4000 AS DOUBLE) / 100 AS lat,
                  CAST(zone_id % 200 - 7500 AS DOUBLE) / 100 AS lon
           FROM (SELECT DISTINCT zone_id FROM zone_hour_counts)),
c AS (SELECT * FROM (VALUES (0, 'SW', 0, 0), (1, 'NW', 1, 0), (2, 'SE', 0, 1), (3, 'NE', 1, 1)) t(corner_order, corner, dn, de))
SELECT zone_id, corner_order, corner, round(lat + dn * 0.01, 2) AS latitude, round(lon + de * 0.01, 2) AS longitude
FROM z, c
"""
PANEL_EXPORT_CONFLICTS_SQL = """
SELECT start_datetime, zone_id, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE num_pickups IS NULL) AS BIGINT) AS null_reports,
       CAST(count(DISTINCT num_pickups) AS BIGINT) AS distinct_counts,
       min(num_pickups) AS min_count, max(num_pickups) AS max_count,
       count(DISTINCT num_pickups) > 1 AS conflicting
FROM zone_hour_counts GROUP BY start_datetime, zone_id HAVING count(*) > 1
"""
LOAD_PANEL_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_datetime, zone_id, num_pickups) AS BIGINT) AS id,
       start_datetime, zone_id, num_pickups
FROM zone_hour_counts WHERE num_pickups IS NOT NULL
"""


def pickups_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel pickups per weekday, Monday first, always seven rows."""
    return R.pickups_by_weekday(inputs.panel(spark, data_dir))


def pickups_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel pickups per hour of day, always 24 rows."""
    return R.pickups_by_hour(inputs.panel(spark, data_dir))


def pickups_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel pickups per kept zone."""
    return R.pickups_by_zone(inputs.panel(spark, data_dir))


def pickups_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of hourly pickup counts (zeros included), 100 equal bins."""
    return R.histogram(inputs.panel(spark, data_dir), "num_pickups", 100, "row_count")


def zone_totals_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of per-zone pickup totals, 20 equal bins."""
    totals = R.pickups_by_zone(inputs.panel(spark, data_dir))
    return R.histogram(totals, "total_pickups", 20, "zone_count")


def zone_weekday_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual demand: mean pickups per zone, weekday and hour of day."""
    return R.zone_weekday_hour_profile(inputs.panel(spark, data_dir))


def _export_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.export(spark, data_dir).select("zone_id").distinct()


def zone_origins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """South-west corner of every zone in the export."""
    z = F.col("zone_id")
    return _export_zones(spark, data_dir).select("zone_id", zone_origin_lat(z).alias("latitude"), zone_origin_lon(z).alias("longitude"))


def zone_corners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four corners of every zone in the export, for maps."""
    return (
        _export_zones(spark, data_dir)
        .select("zone_id", F.explode(zone_corners(F.col("zone_id"))).alias("c"))
        .select("zone_id", "c.corner_order", "c.corner", "c.latitude", "c.longitude")
    )


def zone_pickup_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of hourly pickups per zone in the export."""
    return zone_pickup_quantiles(inputs.export(spark, data_dir))


def panel_export_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells reported more than once in the export, and whether the reports disagree."""
    return export_conflicts(inputs.export(spark, data_dir))


def load_panel_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export as a numbered panel table; null counts go to a quarantine.

    Rows are kept as given (repeats and second reports included) and numbered
    by (start_datetime, zone_id, num_pickups).
    """
    folder = run_folder(spark, "panel_export")
    raw = inputs.export(spark, data_dir)
    replace_table(null_counts(raw), f"{folder}/quarantine")
    numbered = ids_by_hour(usable_counts(raw), "start_datetime", "zone_id", ["num_pickups"])
    replace_table(numbered.select("id", "start_datetime", "zone_id", "num_pickups"), f"{folder}/panel")
    return read_table(spark, f"{folder}/panel")
