"""Small invented inputs built inside the tests."""

from __future__ import annotations

import datetime as dt

from demandgrid.sources.schemas import TRIP_SCHEMA


def trip_rows(spec):
    """Trip rows from (count, 'yyyy-mm-dd hh:mm:ss', latitude, longitude) entries.

    Cab and licence ids are made up for the test.
    """
    rows = []
    for count, when, lat, lon in spec:
        ts = dt.datetime.strptime(when, "%Y-%m-%d %H:%M:%S") if when else None
        for k in range(count):
            rows.append(
                (f"CAB{k:029d}", f"LIC{k:029d}", "VTS", 1, None, ts, ts, 1, 60, 1.0, lon, lat, lon, lat)
            )
    return rows


def trips_frame(spark, spec):
    return spark.createDataFrame(trip_rows(spec), TRIP_SCHEMA)


# The worked example: all trips on 2013-01-07. Zone 15102 totals exactly 30
# and is kept; zone 16307 totals 29 and is dropped, taking hour 02 with it;
# zone 14901 needs zero-fill; the (0, 0) trips lie outside the box.
EXAMPLE = [
    (20, "2013-01-07 00:59:59", 40.755, -73.975),
    (10, "2013-01-07 01:00:00", 40.755, -73.975),
    (29, "2013-01-07 02:30:00", 40.815, -73.925),
    (31, "2013-01-07 03:15:00", 40.745, -73.985),
    (40, "2013-01-07 04:00:00", 0.0, 0.0),
]
