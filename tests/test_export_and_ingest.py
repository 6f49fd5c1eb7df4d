"""Ingestion, export checks, quantiles and running models by name."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandgrid.plans import inputs
from demandgrid.plans.experiment_jobs import MODEL_RUNNERS, run_experiment
from demandgrid.plans.reports import load_panel_export_job
from demandgrid.session import run_folder
from demandgrid.sources.export import export_conflicts, zone_pickup_quantiles
from demandgrid.sources.tables import read_table
from demandgrid.sources.trips import ingest_trips


def test_unknown_model_names_fail_before_reading(spark):
    with pytest.raises(ValueError):
        run_experiment(spark, "/nonexistent/folder", " linear")
    with pytest.raises(ValueError):
        run_experiment(spark, "/nonexistent/folder", "forest")
    assert len(MODEL_RUNNERS) == 9


def test_ingestion_splits_the_input_as_a_multiset(spark, data_root):
    trips = inputs.trips(spark, f"{data_root}/odd")
    result = ingest_trips(trips, run_folder(spark, "test_ingest"))
    kept = read_table(spark, result.trips_path)
    quarantined = read_table(spark, result.quarantine_path)
    assert result.rows_read == trips.count() == result.rows_kept + result.rows_quarantined
    assert kept.unionByName(quarantined).exceptAll(trips).count() == 0
    assert trips.exceptAll(kept.unionByName(quarantined)).count() == 0
    assert quarantined.where("pickup_datetime IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL").count() == 0


def test_conflict_report_accounts_for_every_row(spark, data_root):
    export = inputs.export(spark, f"{data_root}/odd")
    report = export_conflicts(export)
    cells = export.groupBy("start_datetime", "zone_id").count()
    once = cells.where("count = 1").count()
    assert report.agg(F.sum("reports")).first()[0] + once == export.count()
    assert report.where("conflicting != (distinct_counts > 1)").count() == 0


def test_quantiles_within_one_percent_of_exact_ranks(spark, data_root):
    export = inputs.export(spark, f"{data_root}/odd")
    got = {r.zone_id: r for r in zone_pickup_quantiles(export).collect()}
    values = export.where("num_pickups IS NOT NULL").toPandas().groupby("zone_id").num_pickups
    for zone, series in values:
        v = np.sort(series.to_numpy())
        n = len(v)
        row = got[zone]
        assert row.n == n and row.p50 <= row.p90 <= row.p99
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = np.flatnonzero(v == value) + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_export_ids_are_dense_and_ordered(spark, data_root):
    panel = load_panel_export_job(spark, f"{data_root}/odd").toPandas()
    assert sorted(panel.id) == list(range(1, len(panel) + 1))
    ordered = panel.sort_values("id")
    keys = list(zip(ordered.start_datetime, ordered.zone_id, ordered.num_pickups))
    assert keys == sorted(keys)
