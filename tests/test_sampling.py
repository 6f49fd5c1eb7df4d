"""The prediction sample: size, membership, copied values and repeatability."""

from __future__ import annotations

from demandgrid.plans.baseline_jobs import SAMPLE_SIZE, sample_predictions_job, zone_hour_mean_predictions_job


def test_sample_is_a_repeatable_subset_of_the_test_predictions(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        first = sample_predictions_job(spark, data_dir).toPandas()
        again = sample_predictions_job(spark, data_dir).toPandas()
        full = zone_hour_mean_predictions_job(spark, data_dir).toPandas().set_index("id")
        assert len(first) == min(SAMPLE_SIZE, len(full)) and first.id.is_unique
        assert sorted(first.id) == sorted(again.id)
        picked = full.loc[first.id]
        assert (picked.num_pickups.to_numpy() == first.num_pickups.to_numpy()).all()
        assert (picked.prediction.to_numpy() == first.prediction.to_numpy()).all()
