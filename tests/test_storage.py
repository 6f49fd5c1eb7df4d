"""Stored tables, CSV round trips, SQL over the panel, and the trip stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandgrid.operators.panel import build_panel, hourly_zone_counts
from demandgrid.plans.storage_jobs import append_export_months, run_sql, write_panel_by_month
from demandgrid.session import run_folder
from demandgrid.sources.schemas import TRIP_SCHEMA
from demandgrid.sources.tables import commits, read_partitions, read_table, replace_partition, replace_table
from demandgrid.sources.text import read_panel_csv, write_panel_csv
from demandgrid.streaming import incremental
from demandgrid.streaming.incremental import BATCHES, merge_batch, merged_batches, stream_counts
from tests.helpers import EXAMPLE, trip_rows, trips_frame


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replace_table_keeps_old_versions_and_reads_newest(spark):
    path = f"{run_folder(spark, 'test_tables')}/t"
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    v1 = replace_table(first, path)
    replace_table(second, path)
    assert [r.x for r in read_table(spark, path).collect()] == [3]
    assert sorted(r.x for r in spark.read.parquet(f"{path}/{v1}").collect()) == [1, 2]
    assert len(commits(spark, path)) == 2


def test_month_partitions_replace_instead_of_duplicating(spark):
    folder = run_folder(spark, "test_months")
    rows = [
        (dt.datetime(2026, 1, 5, 3), 14901, 4),
        (dt.datetime(2026, 1, 5, 3), 14901, 4),
        (dt.datetime(2026, 2, 1, 0), 14902, None),
        (dt.datetime(2026, 2, 1, 1), 14902, 7),
    ]
    export = spark.createDataFrame(rows, "start_datetime timestamp_ntz, zone_id int, num_pickups long")
    stored = append_export_months(export, folder)
    again = append_export_months(export, folder)
    expected = export.where(F.col("num_pickups").isNotNull())
    assert _same(stored.drop("month"), expected) and _same(again.drop("month"), expected)
    assert read_partitions(spark, f"{folder}/quarantine").count() == 1
    jan = export.where(F.month("start_datetime") == 1).withColumn("month", F.lit("2026-01"))
    replace_partition(jan.limit(1), f"{folder}/panel", "month", "2026-01")
    assert read_partitions(spark, f"{folder}/panel").count() == 2


def test_panel_by_month_rerun_and_csv_round_trip(spark):
    panel = build_panel(trips_frame(spark, EXAMPLE)).panel
    folder = run_folder(spark, "test_panel_files")
    write_panel_by_month(panel, f"{folder}/by_month")
    write_panel_by_month(panel, f"{folder}/by_month")
    stored = read_table(spark, f"{folder}/by_month")
    assert _same(stored.drop("month"), panel)
    assert {r.month for r in stored.select("month").distinct().collect()} == {"2013-01"}
    write_panel_csv(panel, f"{folder}/csv")
    lines = sorted(r.value for r in spark.read.text(f"{folder}/csv").collect())
    assert "5,2013-01-07 03:00:00,14901,31" in lines and len(lines) == 6
    assert _same(read_panel_csv(spark, f"{folder}/csv"), panel)


def test_sql_over_panel_first_row_mode(spark):
    panel = build_panel(trips_frame(spark, EXAMPLE)).panel
    assert run_sql(spark, "SELECT count(*) AS n FROM panel", {"panel": panel}).first().n == 6
    assert run_sql(spark, "SELECT max(num_pickups) FROM panel WHERE id > 99", {"panel": panel}, first_only=True).count() == 0
    assert run_sql(spark, "SELECT * FROM panel ORDER BY id", {"panel": panel}, first_only=True).first().id == 1


def test_stream_counts_exactly_once_across_restart(spark):
    folder = run_folder(spark, "test_stream")
    source = f"{folder}/source"
    # Three deliveries; the second repeats rows of the first and holds a late trip.
    parts = [
        [(3, "2026-01-05 10:15:00", 40.755, -73.975), (2, "2026-01-05 11:00:00", 40.745, -73.985)],
        [(3, "2026-01-05 10:15:00", 40.755, -73.975), (1, "2026-01-03 08:59:59", 40.755, -73.975)],
        [(4, "2026-01-06 00:00:00", 40.7, -74.02), (2, None, 40.755, -73.975), (5, "2026-01-06 00:00:00", 0.0, 0.0)],
    ]
    for k, spec in enumerate(parts[:2]):
        spark.createDataFrame(trip_rows(spec), TRIP_SCHEMA).coalesce(1).write.parquet(f"{source}/part{k}")
    stream_counts(spark, f"{source}/*", TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint")
    spark.createDataFrame(trip_rows(parts[2]), TRIP_SCHEMA).coalesce(1).write.parquet(f"{source}/part2")
    stream_counts(spark, f"{source}/*", TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint")
    everything = spark.createDataFrame(trip_rows(parts[0] + parts[1] + parts[2]), TRIP_SCHEMA)
    assert _same(read_table(spark, f"{folder}/counts"), hourly_zone_counts(everything))
    # Another checkpoint is another stream: its batches begin at 0 again and all count.
    stream_counts(spark, f"{source}/part2", TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint2")
    everything = spark.createDataFrame(trip_rows(parts[0] + parts[1] + parts[2] + parts[2]), TRIP_SCHEMA)
    assert _same(read_table(spark, f"{folder}/counts"), hourly_zone_counts(everything))


@pytest.mark.parametrize("with_panel", [True, False])
def test_many_files_come_in_few_batches(spark, with_panel):
    folder = run_folder(spark, "test_many_files")
    trips = trips_frame(spark, EXAMPLE)
    trips.repartition(4 * BATCHES + 1).write.parquet(f"{folder}/source")
    panel_path = f"{folder}/panel" if with_panel else None
    stream_counts(spark, f"{folder}/source", TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint", panel_path)
    assert 1 <= max(merged_batches(spark, f"{folder}/counts").values()) < BATCHES
    assert _same(read_table(spark, f"{folder}/counts"), hourly_zone_counts(trips))
    if with_panel:
        assert _same(read_table(spark, panel_path), build_panel(trips).panel)


def test_stream_reads_countable_pickups_alone(spark, monkeypatch):
    folder = run_folder(spark, "test_pickups_alone")
    trips = trips_frame(spark, [*EXAMPLE, (2, None, 40.755, -73.975), (5, "2026-01-06 00:00:00", 0.0, 0.0)])
    trips.coalesce(1).write.parquet(f"{folder}/source")
    seen = []

    def merge_and_note(batch, *args, **options):
        seen.append((batch.columns, batch.count()))
        return merge_batch(batch, *args, **options)

    monkeypatch.setattr(incremental, "merge_batch", merge_and_note)
    stream_counts(spark, f"{folder}/source", TRIP_SCHEMA, f"{folder}/counts", f"{folder}/checkpoint")
    counted = hourly_zone_counts(trips)
    assert seen == [(list(incremental.PICKUP_COLUMNS), counted.agg(F.sum("num_pickups")).first()[0])]
    assert _same(read_table(spark, f"{folder}/counts"), counted)


def test_replay_changes_no_counts_and_mends_the_panel(spark):
    folder = run_folder(spark, "test_replay")
    first, second = trips_frame(spark, EXAMPLE[:2]), trips_frame(spark, EXAMPLE[2:])
    assert merge_batch(first, 0, f"{folder}/counts", f"{folder}/panel")
    assert merge_batch(second, 1, f"{folder}/counts")  # stopped before the panel was written
    assert merge_batch(second, 1, f"{folder}/counts", f"{folder}/panel") is False
    everything = trips_frame(spark, EXAMPLE)
    assert _same(read_table(spark, f"{folder}/counts"), hourly_zone_counts(everything))
    assert _same(read_table(spark, f"{folder}/panel"), build_panel(everything).panel)


def test_incremental_panel_equals_full_rebuild(spark):
    folder = run_folder(spark, "test_refresh")
    batches = [EXAMPLE[:2], EXAMPLE[2:4], EXAMPLE[4:] + EXAMPLE[:1]]
    for k, spec in enumerate(batches):
        merge_batch(trips_frame(spark, spec), k, f"{folder}/counts", f"{folder}/panel")
    everything = trips_frame(spark, [s for b in batches for s in b])
    assert _same(read_table(spark, f"{folder}/panel"), build_panel(everything).panel)
