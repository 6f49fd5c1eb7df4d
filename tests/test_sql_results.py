"""Every job with a SQL statement of its result must match DuckDB on the
small and the odd data sets (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from demandgrid.plans import baseline_jobs as B
from demandgrid.plans import feature_jobs as FJ
from demandgrid.plans import panel_jobs as J
from demandgrid.plans import reports as R
from tests.conftest import assert_same_rows, duck

CASES = {
    "trip_zone_hours": (J.trip_zone_hours_job, J.TRIP_ZONE_HOURS_SQL),
    "hourly_zone_counts": (J.hourly_zone_counts_job, J.HOURLY_ZONE_COUNTS_SQL),
    "sparse_zones": (J.sparse_zones_job, J.SPARSE_ZONES_SQL),
    "kept_zones": (J.kept_zones_job, J.KEPT_ZONES_SQL),
    "kept_hours": (J.kept_hours_job, J.KEPT_HOURS_SQL),
    "panel_missing_cells": (J.panel_missing_cells_job, J.PANEL_MISSING_CELLS_SQL),
    "build_zone_hour_panel": (J.build_zone_hour_panel_job, J.BUILD_ZONE_HOUR_PANEL_SQL),
    "trip_filter_summary": (J.trip_filter_summary_job, J.TRIP_FILTER_SUMMARY_SQL),
    "panel_split_roles": (J.panel_split_roles_job, J.PANEL_SPLIT_ROLES_SQL),
    "capped_split_roles": (J.capped_split_roles_job, J.CAPPED_SPLIT_ROLES_SQL),
    "panel_page_after_id": (J.panel_page_after_id_job, J.PANEL_PAGE_AFTER_ID_SQL),
    "panel_row_by_id": (J.panel_row_by_id_job, J.PANEL_ROW_BY_ID_SQL),
    "pickups_by_weekday": (R.pickups_by_weekday_job, R.PICKUPS_BY_WEEKDAY_SQL),
    "pickups_by_hour": (R.pickups_by_hour_job, R.PICKUPS_BY_HOUR_SQL),
    "pickups_by_zone": (R.pickups_by_zone_job, R.PICKUPS_BY_ZONE_SQL),
    "pickups_histogram": (R.pickups_histogram_job, R.PICKUPS_HISTOGRAM_SQL),
    "zone_totals_histogram": (R.zone_totals_histogram_job, R.ZONE_TOTALS_HISTOGRAM_SQL),
    "zone_weekday_hour_profile": (R.zone_weekday_hour_profile_job, R.ZONE_WEEKDAY_HOUR_PROFILE_SQL),
    "zone_origins": (R.zone_origins_job, R.ZONE_ORIGINS_SQL),
    "zone_corners": (R.zone_corners_job, R.ZONE_CORNERS_SQL),
    "panel_export_conflicts": (R.panel_export_conflicts_job, R.PANEL_EXPORT_CONFLICTS_SQL),
    "load_panel_export": (R.load_panel_export_job, R.LOAD_PANEL_EXPORT_SQL),
    "zone_mean_predictions": (B.zone_mean_predictions_job, B.ZONE_MEAN_PREDICTIONS_SQL),
    "zone_hour_mean_predictions": (B.zone_hour_mean_predictions_job, B.ZONE_HOUR_MEAN_PREDICTIONS_SQL),
    "zone_mean_baseline_experiment": (B.zone_mean_baseline_experiment_job, B.ZONE_MEAN_BASELINE_EXPERIMENT_SQL),
    "zone_hour_baseline_experiment": (B.zone_hour_baseline_experiment_job, B.ZONE_HOUR_BASELINE_EXPERIMENT_SQL),
    "export_zone_hour_baseline_experiment": (
        B.export_zone_hour_baseline_experiment_job,
        B.EXPORT_ZONE_HOUR_BASELINE_EXPERIMENT_SQL,
    ),
    "prediction_error_by_zone": (B.prediction_error_by_zone_job, B.PREDICTION_ERROR_BY_ZONE_SQL),
    "load_daily_weather": (FJ.load_daily_weather_job, FJ.LOAD_DAILY_WEATHER_SQL),
    "load_hourly_weather": (FJ.load_hourly_weather_job, FJ.LOAD_HOURLY_WEATHER_SQL),
    "panel_hourly_rain": (FJ.panel_hourly_rain_job, FJ.PANEL_HOURLY_RAIN_SQL),
    "panel_daily_rain": (FJ.panel_daily_rain_job, FJ.PANEL_DAILY_RAIN_SQL),
    "daily_zone_weather_totals": (FJ.daily_zone_weather_totals_job, FJ.DAILY_ZONE_WEATHER_TOTALS_SQL),
    "pickups_by_rain_bucket": (FJ.pickups_by_rain_bucket_job, FJ.PICKUPS_BY_RAIN_BUCKET_SQL),
    "panel_features": (FJ.panel_features_job, FJ.PANEL_FEATURES_SQL),
    "feature_vocabulary": (FJ.feature_vocabulary_job, FJ.FEATURE_VOCABULARY_SQL),
    "one_hot_features": (FJ.one_hot_features_job, FJ.ONE_HOT_FEATURES_SQL),
}


# On the odd data some days have no precipitation value, which must fail the
# daily-rain join instead of producing a bucket.
FAILS_ON_ODD = {"panel_daily_rain"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    if folder == "odd" and name in FAILS_ON_ODD:
        pytest.skip("covered by test_daily_rain_fails_without_precipitation")
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    actual = job(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_same_rows(actual, expected)


def test_daily_rain_fails_without_precipitation(spark, data_root):
    with pytest.raises(Exception, match="daily precipitation is missing"):
        FJ.panel_daily_rain_job(spark, f"{data_root}/odd").collect()
