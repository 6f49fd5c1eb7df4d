"""Trips under way and travel times against SQL and hand-counted cases."""

from __future__ import annotations

import datetime as dt

import pytest

from demandgrid.plans import traffic_jobs as J
from demandgrid.sources.schemas import TRIP_SCHEMA
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(J.cabs_under_way_by_hour_job, J.CABS_UNDER_WAY_BY_HOUR_SQL), (J.zone_travel_times_job, J.ZONE_TRAVEL_TIMES_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).toPandas(), duck(data_dir).execute(sql).df())


def trips(spark, spec):
    """Trips within one zone from (cab, pickup, dropoff) entries; cabs and times are made up for the test."""
    at = lambda text: text and dt.datetime.fromisoformat(f"2026-01-05 {text}")
    rows = [(cab, "LIC", "VTS", 1, None, at(a), at(b), 1, 60, 1.0, -73.975, 40.755, -73.975, 40.755) for cab, a, b in spec]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_peaks_at_full_hours(spark):
    found = J.cabs_under_way_by_hour(trips(spark, [
        ("A", "09:30:00", "10:00:00"),  # ends with the hour, so it is not under way at ten
        ("B", "09:59:59.500000", "12:15:00"),
        (" b", "09:59:59.500000", "12:15:00"),  # the same trip, delivered again
        ("C", "10:15:00", "10:30:00"),
        ("D", "10:30:00", "10:45:00"),  # begins as the one before ends
        ("E", "11:00:00", "11:00:00"),
        ("F", None, "11:00:00"),
    ]))
    rows = {r.hour_start.hour: (r.trips_started, r.peak_trips, round(r.occupied_hours, 6)) for r in found.collect()}
    assert rows == {9: (2, 2, round(0.5 + 0.5 / 3600, 6)), 10: (2, 2, 1.5), 11: (0, 1, 1.0), 12: (0, 1, 0.25)}
    assert J.cabs_under_way_by_hour(trips(spark, [])).count() == 0


def test_travel_times_of_even_and_odd_groups(spark):
    minutes = lambda hour, ends: [("A", f"{hour}:00:00", f"{hour}:{m:02}:00") for m in ends]
    found = J.zone_travel_times(trips(spark, minutes("08", range(1, 21)) + minutes("09", [5, 5, 50])))
    assert {r.hour: (r.trips, r.median_seconds, r.p90_seconds) for r in found.collect()} == {8: (20, 630.0, 1080.0), 9: (3, 300.0, 3000.0)}
