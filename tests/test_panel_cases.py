"""Hand-checkable cases for the grid, the panel, splits, profiles and baselines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandgrid.functions.calendar import hour_start
from demandgrid.functions.grid import STUDY_BOX, zone_id, zone_origin_lat, zone_origin_lon
from demandgrid.models.baselines import ZONE_HOUR_KEYS, ZONE_KEYS, mean_predictions
from demandgrid.operators import panel as P
from demandgrid.operators import splits as S
from demandgrid.operators.ids import dense_row_ids
from demandgrid.operators.metrics import experiment_scores
from demandgrid.operators.profile import histogram, pickups_by_hour, pickups_by_weekday
from tests.helpers import EXAMPLE, trips_frame


def test_zone_ids_at_box_corners_and_edges(spark):
    pts = [(40.7, -74.02), (40.84, -73.89), (40.8, -73.95), (40.73, -73.99)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.z for r in df.select(zone_id(F.col("lat"), F.col("lon")).alias("z")).collect()]
    # 40.73 * 100 is just below 4073 in double arithmetic, so it floors to 4072.
    assert got == [14098, 16911, 15905, (4072 - 4000) * 200 + (-7399) + 7500]
    assert STUDY_BOX.cell_count() == 210


def test_zone_origins_invert_the_zone_formula(spark):
    df = spark.createDataFrame([(14901,), (16307,)], "zone_id int")
    rows = df.select(
        zone_origin_lat(F.col("zone_id")).alias("lat"), zone_origin_lon(F.col("zone_id")).alias("lon")
    ).collect()
    assert [(round(r.lat, 6), round(r.lon, 6)) for r in rows] == [(40.74, -73.99), (40.81, -73.93)]


def test_hour_start_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2013, 3, 10, 2, 30),)], "ts timestamp_ntz")
        assert df.select(hour_start(F.col("ts")).alias("h")).first().h == dt.datetime(2013, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_worked_example_panel(spark):
    build = P.build_panel(trips_frame(spark, EXAMPLE))
    rows = [tuple(r) for r in build.panel.orderBy("id").collect()]
    day = dt.datetime(2013, 1, 7)
    expected = [
        (1, day, 14901, 0),
        (2, day, 15102, 20),
        (3, day.replace(hour=1), 14901, 0),
        (4, day.replace(hour=1), 15102, 10),
        (5, day.replace(hour=3), 14901, 31),
        (6, day.replace(hour=3), 15102, 0),
    ]
    assert rows == expected
    assert [r.zone_id for r in P.sparse_zones(build.counts).collect()] == [16307]
    missing = {(r.start_datetime.hour, r.zone_id) for r in P.missing_cells(build.counts, build.zone_ids).collect()}
    assert missing == {(0, 14901), (1, 14901), (3, 15102)}
    summary = P.trip_filter_summary(trips_frame(spark, EXAMPLE)).first().asDict()
    assert summary == {
        "rows_read": 130, "rows_missing": 0, "rows_outside": 40, "rows_counted": 90,
        "rows_in_sparse_zones": 29, "rows_in_panel": 61,
    }


def test_worked_example_baselines(spark):
    panel = P.build_panel(trips_frame(spark, EXAMPLE)).panel
    train, test, cut = S.train_test(panel)
    assert cut == 4
    zone = experiment_scores(mean_predictions(train, test, ZONE_KEYS), "baseline", cut).first()
    assert (zone.mae, round(zone.rmsd, 6), round(zone.r2, 6)) == (23.0, 24.351591, -1.468262)
    zone_hour = experiment_scores(mean_predictions(train, test, ZONE_HOUR_KEYS), "betterbaseline", cut).first()
    assert (zone_hour.mae, round(zone_hour.rmsd, 6), round(zone_hour.r2, 6)) == (15.5, 21.92031, -1.0)


def test_panel_does_not_depend_on_input_order(spark):
    trips = trips_frame(spark, EXAMPLE)
    a = P.build_panel(trips).panel.collect()
    b = P.build_panel(trips.repartition(7).orderBy(F.rand(3))).panel.collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("fraction,n,train", [(0.7, 20, 14), (0.1, 10, 1), (0.75, 10, 7), (0.7, 90, 62)])
def test_train_cut_uses_double_arithmetic(fraction, n, train):
    assert S.train_cut(n, fraction) == train


def test_capped_roles_keep_the_test_rows(spark):
    panel = spark.range(1, 21).select(F.col("id").cast("long"))
    roles = {r.id: r.role for r in S.capped_split_roles(panel, max_train=5).collect()}
    assert [roles[i] for i in range(1, 21)] == ["train"] * 5 + ["unused"] * 9 + ["test"] * 6


def test_holdout_folds_permute_training_positions(spark):
    panel = spark.range(1, 41).select(F.col("id").cast("long"))
    folds = S.holdout_folds(panel, iterations=3, seed=9).collect()
    for it in range(3):
        train = sorted(r.position for r in folds if r.iteration == it and r.role == "train")
        assert train == list(range(28))
        test = {r.id: r.position for r in folds if r.iteration == it and r.role == "test"}
        assert all(pos == i - 1 for i, pos in test.items())
    again = S.holdout_folds(panel, iterations=3, seed=9).collect()
    assert sorted(folds) == sorted(again)
    orders = {it: [r.id for r in sorted((r for r in folds if r.iteration == it and r.role == "train"), key=lambda r: r.position)] for it in range(3)}
    assert orders[0] != orders[1]


def test_dense_ids_with_a_heavy_key(spark):
    # One key holds most rows, the case that would pile onto one task without the tie-breaker.
    rows = [(1, "hot")] * 5000 + [(k, "cold") for k in range(2, 400)]
    df = spark.createDataFrame(rows, "k int, tag string").repartition(5)
    ids = dense_row_ids(df, ["k"], num_partitions=6).select("id", "k").collect()
    assert sorted(r.id for r in ids) == list(range(1, len(rows) + 1))
    by_id = sorted(ids, key=lambda r: r.id)
    assert [r.k for r in by_id] == sorted(r.k for r in by_id)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0, 0, 2, 5, 9, 10)], "v int")
    assert [r.row_count for r in histogram(df, "v", 5).orderBy("bin").collect()] == [2, 1, 1, 0, 2]
    same = histogram(spark.createDataFrame([(3,), (3,)], "v int"), "v", 4).orderBy("bin").collect()
    assert [r.row_count for r in same] == [0, 0, 2, 0]
    assert (same[0].lower, same[-1].upper) == (2.5, 3.5)


def test_profiles_have_full_axes(spark):
    panel = P.build_panel(trips_frame(spark, EXAMPLE)).panel
    days = pickups_by_weekday(panel).orderBy("weekday").collect()
    assert [r.label for r in days] == ["Mon", "Tues", "Wed", "Thurs", "Fri", "Sat", "Sun"]
    assert days[0].total_pickups == 61 and sum(r.total_pickups for r in days) == 61
    hours = pickups_by_hour(panel).collect()
    assert len(hours) == 24 and sum(r.total_pickups for r in hours) == 61
