"""The 0.01-degree pickup grid and the study box.

A zone id names one 0.01 x 0.01 degree cell. Rows of 200 cells start at
latitude 40 and longitude -75, so a cell's id is
``(floor(lat * 100) - 4000) * 200 + floor(lon * 100) + 7500``. Both products
are taken in double arithmetic and then floored, which puts a value such as
exactly 40.73 one cell low (40.73 * 100 = 4072.9999...). That is deliberate:
it keeps ids identical to the ones the counts were always keyed by.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid constants: cells per degree, the cell origin (latitude 40, longitude -75
# in cell units) and the number of cells per grid row.
CELLS_PER_DEGREE = 100
LAT_ORIGIN_CELLS = 4000
LON_ORIGIN_CELLS = 7500
CELLS_PER_ROW = 200


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle; both ends of each range are inside."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def cell_count(self) -> int:
        """Number of grid cells the box can touch: an upper bound on its zones."""
        lats = math.floor(self.lat_max * CELLS_PER_DEGREE) - math.floor(self.lat_min * CELLS_PER_DEGREE) + 1
        lons = math.floor(self.lon_max * CELLS_PER_DEGREE) - math.floor(self.lon_min * CELLS_PER_DEGREE) + 1
        return lats * lons


# The study box: central Manhattan and nearby, latitude 40.7..40.84 and
# longitude -74.02..-73.89, ends included (15 x 14 = 210 cells).
STUDY_BOX = Box(lat_min=40.7, lat_max=40.84, lon_min=-74.02, lon_max=-73.89)


def zone_id(lat: Column, lon: Column) -> Column:
    """Grid cell id of a position, as an int."""
    row = F.floor(lat * F.lit(float(CELLS_PER_DEGREE))) - LAT_ORIGIN_CELLS
    col = F.floor(lon * F.lit(float(CELLS_PER_DEGREE))) + LON_ORIGIN_CELLS
    return (row * CELLS_PER_ROW + col).cast("int")


def in_box(lat: Column, lon: Column, box: Box = STUDY_BOX) -> Column:
    """True when the position is inside ``box`` (ends included); false for nulls."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & (lat >= box.lat_min)
        & (lat <= box.lat_max)
        & (lon >= box.lon_min)
        & (lon <= box.lon_max)
    )


def _floor_div(z: Column) -> Column:
    return ((z - F.pmod(z, F.lit(CELLS_PER_ROW))) / CELLS_PER_ROW).cast("long")


def zone_origin_lat(zone: Column) -> Column:
    """Latitude of a cell's south-west corner: (zone div 200 + 4000) / 100."""
    return (_floor_div(zone) + LAT_ORIGIN_CELLS) / F.lit(float(CELLS_PER_DEGREE))


def zone_origin_lon(zone: Column) -> Column:
    """Longitude of a cell's south-west corner: (zone mod 200 - 7500) / 100."""
    return (F.pmod(zone, F.lit(CELLS_PER_ROW)) - LON_ORIGIN_CELLS) / F.lit(float(CELLS_PER_DEGREE))


# Corner names in output order, with their offsets in cells (north, east).
CORNERS = (("SW", 0, 0), ("NW", 1, 0), ("SE", 0, 1), ("NE", 1, 1))


def zone_corners(zone: Column) -> Column:
    """Array of the four corner structs (corner_order, corner, latitude, longitude).

    Coordinates are rounded to 2 decimals.
    """
    lat = zone_origin_lat(zone)
    lon = zone_origin_lon(zone)
    step = 1.0 / CELLS_PER_DEGREE
    return F.array(
        *[
            F.struct(
                F.lit(order).alias("corner_order"),
                F.lit(name).alias("corner"),
                F.round(lat + dn * step, 2).alias("latitude"),
                F.round(lon + de * step, 2).alias("longitude"),
            )
            for order, (name, dn, de) in enumerate(CORNERS)
        ]
    )
