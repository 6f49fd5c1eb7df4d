"""Feature preset comparison on the small data set, against token counts
taken directly from the feature columns."""

from __future__ import annotations

import math

from demandgrid.functions import features as FT
from demandgrid.plans.feature_jobs import panel_features_job
from demandgrid.plans.feature_set_jobs import feature_set_comparison_job


def test_feature_counts_follow_the_training_tokens(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    result = feature_set_comparison_job(spark, data_dir).toPandas().set_index("preset")
    assert sorted(result.index) == sorted(FT.PRESETS)
    feats = panel_features_job(spark, data_dir).toPandas()
    n = len(feats)
    cut = math.floor(0.7 * n)
    train = feats[feats.id <= cut]
    for preset in (1, 2, 4):
        # Distinct Template=value tokens among training rows, counted by brute force.
        expected = sum(train[t].dropna().nunique() for t in FT.PRESETS[preset])
        assert result.loc[preset, "feature_count"] == expected
    assert result.loc[2, "feature_count"] < result.loc[3, "feature_count"] <= result.loc[2, "feature_count"] + 15
    assert (result.train_rows == cut).all() and (result.test_rows == n - cut).all()
    assert (result.mae >= 0).all() and (result.rmsd >= result.mae - 1e-12).all()
