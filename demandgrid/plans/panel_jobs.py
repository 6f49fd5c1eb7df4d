"""Jobs that build the panel from trips, and the reads and splits over it.

The ``*_SQL`` constants state each job's result in plain SQL over the input
tables (DuckDB dialect); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators import panel as P
from demandgrid.operators import splits as S
from demandgrid.plans import inputs
from demandgrid.session import run_folder
from demandgrid.sources.tables import read_table, replace_table
from demandgrid.sources.trips import ingest_trips

# The panel in SQL: box filter, zone and hour, counts, pruning below 30,
# kept hours, zero-fill and ids by (start_datetime, zone_id).
PANEL_CTES = """
WITH tagged AS (
  SELECT pickup_datetime, pickup_latitude, pickup_longitude,
         CAST((floor(pickup_latitude * CAST(100 AS DOUBLE)) - 4000) * 200
              + floor(pickup_longitude * CAST(100 AS DOUBLE)) + 7500 AS INTEGER) AS zone_id,
         date_trunc('hour', pickup_datetime) AS start_datetime
  FROM trip_records
  WHERE pickup_datetime IS NOT NULL
    AND pickup_latitude BETWEEN CAST(40.7 AS DOUBLE) AND CAST(40.84 AS DOUBLE)
    AND pickup_longitude BETWEEN CAST(-74.02 AS DOUBLE) AND CAST(-73.89 AS DOUBLE)
),
counts AS (
  SELECT start_datetime, zone_id, CAST(count(*) AS BIGINT) AS num_pickups
  FROM tagged GROUP BY start_datetime, zone_id
),
totals AS (
  SELECT zone_id, CAST(sum(num_pickups) AS BIGINT) AS total_pickups FROM counts GROUP BY zone_id
),
kept AS (SELECT zone_id FROM totals WHERE total_pickups >= 30),
hours AS (
  SELECT DISTINCT start_datetime FROM counts WHERE zone_id IN (SELECT zone_id FROM kept)
),
panel AS (
  SELECT CAST(row_number() OVER (ORDER BY h.start_datetime, k.zone_id) AS BIGINT) AS id,
         h.start_datetime, k.zone_id, CAST(coalesce(c.num_pickups, 0) AS BIGINT) AS num_pickups
  FROM hours h CROSS JOIN kept k
  LEFT JOIN counts c ON c.start_datetime = h.start_datetime AND c.zone_id = k.zone_id
),
split AS (
  SELECT CAST(floor(CAST(0.7 AS DOUBLE) * count(*)) AS BIGINT) AS cut, count(*) AS n FROM panel
)
"""

TRIP_ZONE_HOURS_SQL = PANEL_CTES + "SELECT pickup_datetime, pickup_latitude, pickup_longitude, zone_id, start_datetime FROM tagged"
HOURLY_ZONE_COUNTS_SQL = PANEL_CTES + "SELECT * FROM counts"
SPARSE_ZONES_SQL = PANEL_CTES + "SELECT zone_id, total_pickups FROM totals WHERE total_pickups < 30"
KEPT_ZONES_SQL = PANEL_CTES + "SELECT zone_id, total_pickups FROM totals WHERE total_pickups >= 30"
KEPT_HOURS_SQL = PANEL_CTES + "SELECT start_datetime FROM hours"
PANEL_MISSING_CELLS_SQL = PANEL_CTES + """
SELECT h.start_datetime, k.zone_id FROM hours h CROSS JOIN kept k
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.start_datetime = h.start_datetime AND c.zone_id = k.zone_id)
"""
BUILD_ZONE_HOUR_PANEL_SQL = PANEL_CTES + "SELECT id, start_datetime, zone_id, num_pickups FROM panel"
TRIP_FILTER_SUMMARY_SQL = PANEL_CTES + """
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE pickup_datetime IS NULL OR pickup_latitude IS NULL OR pickup_longitude IS NULL) AS BIGINT) AS rows_missing,
       CAST(count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
             AND NOT (pickup_latitude BETWEEN CAST(40.7 AS DOUBLE) AND CAST(40.84 AS DOUBLE)
                      AND pickup_longitude BETWEEN CAST(-74.02 AS DOUBLE) AND CAST(-73.89 AS DOUBLE))) AS BIGINT) AS rows_outside,
       (SELECT CAST(count(*) AS BIGINT) FROM tagged) AS rows_counted,
       (SELECT CAST(coalesce(sum(total_pickups), 0) AS BIGINT) FROM totals WHERE total_pickups < 30) AS rows_in_sparse_zones,
       (SELECT CAST(coalesce(sum(num_pickups), 0) AS BIGINT) FROM panel) AS rows_in_panel
FROM trip_records
"""
PANEL_SPLIT_ROLES_SQL = PANEL_CTES + """
SELECT id, CASE WHEN id <= cut THEN 'train' ELSE 'test' END AS role, cut AS last_train_id FROM panel, split
"""
CAPPED_SPLIT_ROLES_SQL = PANEL_CTES + """
SELECT id, CASE WHEN id <= least(cut, 1000) THEN 'train' WHEN id > cut THEN 'test' ELSE 'unused' END AS role
FROM panel, split
"""
PANEL_PAGE_AFTER_ID_SQL = PANEL_CTES + "SELECT * FROM panel WHERE id > 1000 ORDER BY id LIMIT 500"
PANEL_ROW_BY_ID_SQL = PANEL_CTES + "SELECT * FROM panel WHERE id = 100"


def trip_zone_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every countable trip inside the study box, tagged with zone and hour."""
    return P.trip_zone_hours(inputs.trips(spark, data_dir))


def hourly_zone_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per grid zone and hour, before pruning or zero-fill."""
    return P.hourly_zone_counts(inputs.trips(spark, data_dir))


def sparse_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones pruned from the panel: total pickups below 30 over the whole input."""
    return P.sparse_zones(P.hourly_zone_counts(inputs.trips(spark, data_dir)))


def kept_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that survive pruning, with their totals: the panel's zone axis."""
    return P.kept_zones(P.hourly_zone_counts(inputs.trips(spark, data_dir)))


def kept_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a pickup in a kept zone: the panel's time axis."""
    build = inputs.panel_build(spark, data_dir)
    return P.kept_hours(build.counts, build.zone_ids)


def panel_missing_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept zone x kept hour cells without any pickup (zero-filled in the panel)."""
    build = inputs.panel_build(spark, data_dir)
    return P.missing_cells(build.counts, build.zone_ids)


def build_zone_hour_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from the trip log, store it as a table and read it back."""
    build = inputs.panel_build(spark, data_dir)
    target = f"{run_folder(spark, 'zone_hour_panel')}/panel"
    replace_table(build.panel, target)
    return read_table(spark, target)


def trip_filter_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips read, missing pickup fields, outside the box, counted, in sparse zones, in the panel."""
    return P.trip_filter_summary(inputs.trips(spark, data_dir))


def ingest_trip_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trip table and its quarantine; return the typed trips.

    The row counts (read, kept, quarantined) are stored next to the tables
    as a one-row ``report`` table.
    """
    folder = run_folder(spark, "ingest_trips")
    result = ingest_trips(inputs.trips(spark, data_dir), folder)
    report = spark.createDataFrame(
        [(result.rows_read, result.rows_kept, result.rows_quarantined)],
        "rows_read bigint, rows_kept bigint, rows_quarantined bigint",
    )
    replace_table(report, f"{folder}/report")
    return read_table(spark, result.trips_path)


def panel_split_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test role of every panel row under the chronological 70/30 split."""
    return S.split_roles(inputs.panel(spark, data_dir))


def capped_split_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological split training on only the earliest 1000 rows."""
    return S.capped_split_roles(inputs.panel(spark, data_dir), max_train=1000)


def holdout_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five repeated holdout folds with reshuffled training order."""
    return S.holdout_folds(inputs.panel(spark, data_dir), iterations=5)


def panel_page_after_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 panel rows after id 1000, in id order."""
    return S.page_after_id(inputs.panel(spark, data_dir), after_id=1000, page_size=500)


def panel_row_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel row with id 100."""
    return S.row_by_id(inputs.panel(spark, data_dir), 100)
