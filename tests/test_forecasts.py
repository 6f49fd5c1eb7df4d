"""Forecasts and backtests against plain means and single fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.baselines import mean_predictions
from demandgrid.operators.encode import feature_frame
from demandgrid.operators.metrics import experiment_scores, floor_at_zero
from demandgrid.plans import forecast_jobs as J
from demandgrid.plans import inputs
from demandgrid.plans.linear_jobs import fit_linear
from demandgrid.session import cut_lineage
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cab_balance_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(J.zone_hour_cab_balance_job(spark, data_dir).toPandas(), duck(data_dir).execute(J.ZONE_HOUR_CAB_BALANCE_SQL).df())


def test_forecast_is_the_mean_of_the_same_hours(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    panel = inputs.panel(spark, data_dir).toPandas()
    forecast = J.next_week_demand_forecast_job(spark, data_dir).toPandas()
    last = panel.start_datetime.max()
    zones = panel.zone_id.nunique()
    assert len(forecast) == zones * 168 and (forecast.groupby("start_datetime").size() == zones).all()
    assert forecast.start_datetime.min() == last + dt.timedelta(hours=1) and forecast.start_datetime.max() == last + dt.timedelta(hours=168)
    assert (forecast.prediction >= 0).all()
    place = lambda df: [df.zone_id, df.start_datetime.dt.weekday, df.start_datetime.dt.hour]
    means = panel.groupby(place(panel)).num_pickups.mean()
    expected = means.reindex(list(zip(*place(forecast)))).to_numpy()
    known = expected == expected
    assert known.mean() > 0.8
    assert forecast.prediction.to_numpy()[known] == pytest.approx(expected[known], abs=1e-6)


def test_backtest_equals_single_fits(spark, data_root):
    panel = cut_lineage(inputs.panel(spark, f"{data_root}/sf0.001"))
    found = {(r.week_start, r.model): r for r in J.weekly_backtest(panel).collect()}
    first = panel.agg(F.min("start_datetime")).first()[0].date()
    weeks = sorted({week for week, _ in found})
    assert weeks[0] == first + dt.timedelta(days=7 - first.weekday()) and all(w.weekday() == 0 for w in weeks)
    assert len(found) == 2 * len(weeks)
    rows = feature_frame(panel, FT.CALENDAR_TEMPLATES)
    for week in (weeks[0], weeks[5], weeks[-1]):
        train = rows.where(F.to_date("start_datetime") < week)
        test = rows.where((F.to_date("start_datetime") >= week) & (F.to_date("start_datetime") < week + dt.timedelta(days=7)))
        size = train.count()
        linear = fit_linear(train, FT.CALENDAR_TEMPLATES)[0].predict(test).withColumn("prediction", floor_at_zero(F.col("raw_prediction")))
        for model, predictions in (("betterbaseline", mean_predictions(train, test)), ("linear", linear)):
            one, row = experiment_scores(predictions, model, size).first(), found[week, model]
            assert (row.train_rows, row.test_rows) == (size, one.test_rows)
            # Weights for hours of the week never seen are open, and few rows of the first week have been.
            if model == "betterbaseline" or week != weeks[0]:
                assert [row.mae, row.rmsd, row.r2] == pytest.approx([one.mae, one.rmsd, one.r2], abs=1e-5)


def test_recent_demand_equals_a_plain_fit(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = J.recent_demand_experiment_job(spark, data_dir).toPandas().set_index("id").sort_index()
    panel = inputs.panel(spark, data_dir).toPandas().sort_values("id")
    cut = int(0.7 * len(panel))
    train = panel.id <= cut
    hour = panel.start_datetime.dt.hour
    means = panel[train].groupby([panel.zone_id, hour]).num_pickups.mean()
    panel["usual"] = means.reindex(list(zip(panel.zone_id, hour))).fillna(0.0).to_numpy()
    counts = dict(zip(zip(panel.zone_id, panel.start_datetime), panel.num_pickups))
    for k in (1, 24, 168):
        panel[f"lag_{k}"] = [counts.get((z, t - dt.timedelta(hours=k)), 0) for z, t in zip(panel.zone_id, panel.start_datetime)]
    known = panel.start_datetime >= panel.start_datetime.min() + dt.timedelta(hours=168)
    names = ["usual", "lag_1", "lag_24", "lag_168"]
    x = np.column_stack([np.ones(len(panel)), panel[names]])
    weights = np.linalg.lstsq(x[train & known], panel.num_pickups[train & known], rcond=None)[0]
    test = panel[~train & known].set_index("id")
    assert (found.index == test.index).all() and (found[["num_pickups", *names]].to_numpy() == pytest.approx(test[["num_pickups", *names]].to_numpy()))
    assert found.prediction.to_numpy() == pytest.approx(np.maximum(x[~train & known] @ weights, 0), abs=1e-8)
