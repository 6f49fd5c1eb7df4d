"""From trips to the zone-by-hour pickup panel.

The panel has one row per kept zone and kept hour, ``num_pickups`` zero where
no trip was counted, and ids 1..N in order of (start_datetime, zone_id). The
steps:

1. tag each countable trip inside the study box with its zone and hour;
2. count trips per (hour, zone): a partial aggregate runs before the shuffle,
   so only one row per cell and input split crosses the network, however
   skewed the trips are;
3. total each zone over the whole input and drop zones below the threshold;
4. keep the hours with a count in a kept zone (no calendar is generated);
5. zero-fill and number the rows.

Only step 1 and 2 touch trip-sized data. Everything after is cells: at most
(box cells) x (hours). The kept zones are at most the box's cell count (210
for the study box), so they travel as a literal array; the zero-fill
explodes that array per kept hour instead of joining or crossing two tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions.calendar import hour_start
from demandgrid.functions.grid import STUDY_BOX, Box, in_box, zone_id
from demandgrid.session import cut_lineage

#: Zones whose total pickups over the whole input fall below this are dropped.
SPARSE_ZONE_THRESHOLD = 30


def trip_zone_hours(trips: DataFrame, box: Box = STUDY_BOX) -> DataFrame:
    """Countable trips inside ``box`` with their zone and pickup hour.

    Reads only the three pickup columns; the null and range conditions reach
    the Parquet scan as pushed filters.
    """
    ts, lat, lon = F.col("pickup_datetime"), F.col("pickup_latitude"), F.col("pickup_longitude")
    return trips.where(ts.isNotNull() & in_box(lat, lon, box)).select(
        ts.alias("pickup_datetime"),
        lat.alias("pickup_latitude"),
        lon.alias("pickup_longitude"),
        zone_id(lat, lon).alias("zone_id"),
        hour_start(ts).alias("start_datetime"),
    )


def hourly_zone_counts(trips: DataFrame, box: Box = STUDY_BOX) -> DataFrame:
    """Pickups per (start_datetime, zone_id); repeated trips count each time."""
    return (
        trip_zone_hours(trips, box)
        .groupBy("start_datetime", "zone_id")
        .agg(F.count(F.lit(1)).alias("num_pickups"))
    )


def zone_totals(counts: DataFrame) -> DataFrame:
    """Total pickups per zone over the whole input."""
    return counts.groupBy("zone_id").agg(F.sum("num_pickups").cast("long").alias("total_pickups"))


def sparse_zones(counts: DataFrame, threshold: int = SPARSE_ZONE_THRESHOLD) -> DataFrame:
    """Zones whose total is strictly below ``threshold``."""
    return zone_totals(counts).where(F.col("total_pickups") < threshold)


def kept_zones(counts: DataFrame, threshold: int = SPARSE_ZONE_THRESHOLD) -> DataFrame:
    """Zones whose total is at least ``threshold``: the panel's zone axis."""
    return zone_totals(counts).where(F.col("total_pickups") >= threshold)


def kept_zone_ids(counts: DataFrame, threshold: int = SPARSE_ZONE_THRESHOLD, box: Box = STUDY_BOX) -> list[int]:
    """Sorted ids of the kept zones.

    Their number is bounded by the box's cell count, which is checked, so the
    list is safe to ship inside query plans.
    """
    ids = sorted(r.zone_id for r in kept_zones(counts, threshold).select("zone_id").collect())
    if len(ids) > box.cell_count():
        raise ValueError(f"{len(ids)} kept zones exceed the {box.cell_count()} cells of the box")
    return ids


def _kept_counts(counts: DataFrame, zone_ids: list[int]) -> DataFrame:
    return counts.where(F.col("zone_id").isin(zone_ids))


def kept_hours(counts: DataFrame, zone_ids: list[int]) -> DataFrame:
    """Hours with at least one count row in a kept zone: the panel's time axis."""
    return _kept_counts(counts, zone_ids).select("start_datetime").distinct()


def _hour_maps(counts: DataFrame, zone_ids: list[int]) -> DataFrame:
    """One row per kept hour with a zone -> count map (at most len(zone_ids) entries)."""
    return (
        _kept_counts(counts, zone_ids)
        .groupBy("start_datetime")
        .agg(F.map_from_entries(F.collect_list(F.struct("zone_id", "num_pickups"))).alias("counts"))
    )


def _zone_axis(zone_ids: list[int]):
    return F.array(*[F.lit(z).cast("int") for z in zone_ids])


def missing_cells(counts: DataFrame, zone_ids: list[int]) -> DataFrame:
    """Kept hour x kept zone cells without a count row: the ones filled with 0."""
    return (
        _hour_maps(counts, zone_ids)
        .select("start_datetime", "counts", F.explode(_zone_axis(zone_ids)).alias("zone_id"))
        .where(F.element_at("counts", F.col("zone_id")).isNull())
        .select("start_datetime", "zone_id")
    )


def zero_filled_panel(counts: DataFrame, zone_ids: list[int]) -> DataFrame:
    """The numbered, zero-filled panel from hourly counts and the kept zones.

    The kept hours, one row each, are ranked by themselves; within an hour the
    zones come in ascending order, so ``id = (hour_rank - 1) * zones + zone_position + 1``
    numbers rows by (start_datetime, zone_id) with no sort of the panel.
    """
    if not zone_ids:
        spark = counts.sparkSession
        return spark.createDataFrame([], "id bigint, start_datetime timestamp_ntz, zone_id int, num_pickups bigint")
    width = len(zone_ids)
    ranks = kept_hours(counts, zone_ids).withColumn("hour_rank", F.row_number().over(Window.orderBy("start_datetime")).cast("long"))
    return _hour_maps(counts, zone_ids).join(ranks, "start_datetime").select(
        "start_datetime",
        "hour_rank",
        "counts",
        F.posexplode(_zone_axis(zone_ids)).alias("zone_pos", "zone_id"),
    ).select(
        ((F.col("hour_rank") - 1) * width + F.col("zone_pos") + 1).cast("long").alias("id"),
        "start_datetime",
        "zone_id",
        F.coalesce(F.element_at("counts", F.col("zone_id")), F.lit(0)).cast("long").alias("num_pickups"),
    )


@dataclass
class PanelBuild:
    """The panel and the intermediate tables it was built from."""

    counts: DataFrame
    zone_ids: list[int]
    panel: DataFrame
    threshold: int


def build_panel(trips: DataFrame, threshold: int = SPARSE_ZONE_THRESHOLD, box: Box = STUDY_BOX) -> PanelBuild:
    """Run the whole build. The hourly counts are materialised once, since the
    zone totals, the kept hours and the zero-fill all read them; so is the
    finished panel."""
    counts = cut_lineage(hourly_zone_counts(trips, box))
    zone_ids = kept_zone_ids(counts, threshold, box)
    # The panel is cell-sized and read by many later passes, so it is materialised once.
    panel = cut_lineage(zero_filled_panel(counts, zone_ids))
    return PanelBuild(counts=counts, zone_ids=zone_ids, panel=panel, threshold=threshold)


def trip_filter_summary(trips: DataFrame, threshold: int = SPARSE_ZONE_THRESHOLD, box: Box = STUDY_BOX) -> DataFrame:
    """How many trips were read, lacked fields, fell outside the box, were
    counted, fell in sparse zones and reached the panel: one row.

    One pass over the trips, grouped by zone (null for uncounted trips), so
    at most one row per box cell plus one crosses the shuffle; the zone
    totals that decide sparseness come out of the same aggregation.
    """
    ts, lat, lon = F.col("pickup_datetime"), F.col("pickup_latitude"), F.col("pickup_longitude")
    missing = ts.isNull() | lat.isNull() | lon.isNull()
    inside = in_box(lat, lon, box)
    per_zone = trips.groupBy(F.when(~missing & inside, zone_id(lat, lon)).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing).alias("m"),
        F.count_if(~missing & ~inside).alias("o"),
    )
    counted = F.col("zone_id").isNotNull()

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_zone.agg(
        total(F.col("n")).alias("rows_read"),
        total(F.col("m")).alias("rows_missing"),
        total(F.col("o")).alias("rows_outside"),
        total(F.when(counted, F.col("n"))).alias("rows_counted"),
        total(F.when(counted & (F.col("n") < threshold), F.col("n"))).alias("rows_in_sparse_zones"),
    ).withColumn("rows_in_panel", F.col("rows_counted") - F.col("rows_in_sparse_zones"))
