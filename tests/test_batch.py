"""Batches of experiments against the same experiments run one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.operators.encode import feature_frame
from demandgrid.plans import inputs
from demandgrid.plans.baseline_jobs import zone_hour_baseline_experiment_job
from demandgrid.plans.batch_jobs import Experiment, run_experiment_batch_job, run_experiments
from demandgrid.plans.linear_jobs import LinearFit, fit_linear, linear_scores
from demandgrid.plans.tuning_jobs import calendar_split, search_linear
from demandgrid.session import cut_lineage

SCORES = ("train_rows", "test_rows", "mae", "rmsd", "r2")


def same(row, other):
    return [row[c] for c in SCORES] == pytest.approx([other[c] for c in SCORES], abs=1e-6)


def test_batch_equals_single_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    runs = {r.run: r for r in run_experiment_batch_job(spark, data_dir).collect()}
    assert [(runs[n].model, runs[n].preset) for n in sorted(runs)] == [
        ("betterbaseline", None), ("linear", 1), ("linear", 1), ("linear", 1), ("dtr", 2), ("svr", 1), ("nnr", 1)
    ]
    assert same(runs[1], zone_hour_baseline_experiment_job(spark, data_dir).first())
    assert runs[7].hidden_units == runs[7].feature_count // 2 and runs[1].feature_count is runs[5].hidden_units is None

    rows = cut_lineage(feature_frame(inputs.panel(spark, data_dir), FT.PRESETS[1], hourly=inputs.hourly_weather(spark, data_dir)))
    count = rows.count()
    cut, half = int(0.7 * count), int(0.7 * (count // 2))
    for run, last, first, end in ((2, cut, cut, count), (3, half, half, count // 2), (4, cut // 2, cut, count)):
        train, test = rows.where(F.col("id") <= last), rows.where((F.col("id") > first) & (F.col("id") <= end))
        model, vocab = fit_linear(train, FT.PRESETS[1])
        assert runs[run].feature_count == vocab.size
        assert same(runs[run], linear_scores(LinearFit(model, vocab, train, test, last)).first())


def test_clustered_features_and_small_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    panel = cut_lineage(inputs.panel(spark, data_dir))
    runs = run_experiments(spark, panel, inputs.hourly_weather(spark, data_dir), [Experiment("linear", 3, size=3000), Experiment("autodtr", 1, size=3000)])
    rows = {r.run: r for r in runs.collect()}
    assert rows[1].train_rows == rows[2].train_rows == 2100 and rows[1].test_rows == 900
    assert rows[1].feature_count > rows[2].feature_count


@pytest.mark.parametrize("options", [{"model": "Linear "}, {"model": "linear", "preset": 5}])
def test_unknown_options_fail_before_reading(options):
    with pytest.raises(ValueError, match="unknown"):
        Experiment(**options)


def test_weights_of_the_tuned_model_give_its_scores(spark, data_root):
    split = calendar_split(spark, f"{data_root}/sf0.001")
    search = search_linear(spark, split)
    weights = {r.token: r.weight for r in search.model.weights_frame(spark).collect()}
    rows = split[1].select("num_pickups", FT.tokens(FT.CALENDAR_TEMPLATES).alias("tokens")).toPandas()
    predicted = [max(0.0, weights["(intercept)"] + sum(weights.get(t, 0.0) for t in row)) for row in rows.tokens]
    assert (rows.num_pickups - predicted).abs().mean() == pytest.approx(search.scores.first().mae)
