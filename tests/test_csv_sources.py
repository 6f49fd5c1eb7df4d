"""Reading the input tables from CSV files as upstream systems write them.

All rows are made up: headers, CRLF line ends, numbers without a leading zero
and fields that do not parse.
"""

from __future__ import annotations

import datetime as dt

import pytest

from demandgrid.operators.weather import with_daily_weather
from demandgrid.sources.export import read_export
from demandgrid.sources.text import read_panel_csv
from demandgrid.sources.trips import read_trips
from demandgrid.sources.weather import read_daily_weather, read_hourly_weather

TRIP_HEADER = (
    "medallion,hack_license,vendor_id,rate_code,store_and_fwd_flag,pickup_datetime,dropoff_datetime,passenger_count,"
    "trip_time_in_secs,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude"
)
DAILY_HEADER = "YEAR,MONTH,DAY,PRCP,SNWD,SNOW,TMAX,TMIN,AWND"


@pytest.fixture
def written(tmp_path):
    """Write lines with CRLF ends to a new file and return its path."""

    def write(*lines):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
        return str(path)

    return write


def test_trips(spark, written):
    path = written(
        TRIP_HEADER,
        "CAB1,LIC1,CMT,1,N,2026-01-02 03:04:05,2026-01-02 03:14:05,2,600,.70,-73.97,40.75,-73.98,40.76",
        "CAB2,LIC2,VTS,99,,not a time,,0,,1.5,,40.75,,",
    )
    one, two = sorted(read_trips(spark, path, fmt="csv").collect(), key=lambda r: r.medallion)
    assert one.pickup_datetime == dt.datetime(2026, 1, 2, 3, 4, 5) and one.trip_distance == 0.7 and one.dropoff_latitude == 40.76
    assert (two.rate_code, two.pickup_datetime, two.pickup_longitude, two.trip_distance) == (99, None, None, 1.5)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_trips(spark, path, fmt="csv", mode="FAILFAST").collect()


def test_export_and_panel(spark, written):
    export = read_export(spark, written("start_datetime,zone_id,num_pickups", "2026-01-05 03:00:00,14901,4", "2026-01-05 04:00:00,14901,"), fmt="csv")
    assert sorted(map(tuple, export.collect())) == [(dt.datetime(2026, 1, 5, 3), 14901, 4), (dt.datetime(2026, 1, 5, 4), 14901, None)]
    panel = read_panel_csv(spark, written("1,2026-01-05 03:00:00,14901,4"))
    assert [tuple(r) for r in panel.collect()] == [(1, dt.datetime(2026, 1, 5, 3), 14901, 4)]


def test_weather_repeats_collapse_and_conflicts_fail(spark, written):
    row = "2026,1,5,12,,0,50,-10,33"
    same = read_daily_weather(spark, written(DAILY_HEADER, row, row), fmt="csv").collect()
    assert [tuple(r) for r in same] == [(dt.date(2026, 1, 5), 12, None, 0, 50, -10, 33)]
    with pytest.raises(Exception, match="conflicting daily weather rows for 2026-01-05"):
        read_daily_weather(spark, written(DAILY_HEADER, row, row.replace("12", "13")), fmt="csv").collect()
    header = "YEAR,MONTH,DAY,HOUR,PRCP"
    same = read_hourly_weather(spark, written(header, "2026,1,5,7,3", "2026,1,5,7,3"), fmt="csv").collect()
    assert [tuple(r) for r in same] == [(dt.datetime(2026, 1, 5, 7), 3)]
    with pytest.raises(Exception, match="conflicting hourly weather rows"):
        read_hourly_weather(spark, written(header, "2026,1,5,7,3", "2026,1,5,7,"), fmt="csv").collect()


def test_a_day_without_weather_fails_the_join(spark, written):
    daily = read_daily_weather(spark, written(DAILY_HEADER, "2026,1,5,12,,0,50,-10,33"), fmt="csv")
    panel = spark.createDataFrame([(1, dt.datetime(2026, 1, 6, 3), 14901, 4)], "id long, start_datetime timestamp_ntz, zone_id int, num_pickups long")
    with pytest.raises(Exception, match="no daily weather for 2026-01-06"):
        with_daily_weather(panel, daily).collect()
