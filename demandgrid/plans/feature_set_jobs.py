"""Cluster features and the comparison of the four feature presets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.clusters import fit_clusters
from demandgrid.operators.encode import feature_frame
from demandgrid.operators.splits import train_test
from demandgrid.plans import inputs
from demandgrid.plans.linear_jobs import LinearFit, fit_linear, linear_scores
from demandgrid.session import cut_lineage

CLUSTER_BASE_PRESET = 2


def clustered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset-2 feature columns plus ``Cluster``, materialised."""
    base = FT.PRESETS[CLUSTER_BASE_PRESET]
    feats = cut_lineage(
        feature_frame(inputs.panel(spark, data_dir), base, hourly=inputs.hourly_weather(spark, data_dir))
    )
    train, _, _ = train_test(feats)
    clusters = fit_clusters(train, base)
    return cut_lineage(clusters.assign(feats, out=FT.CLUSTER))


def zone_hour_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row's cluster among 15 learned from training rows' one-hot features."""
    return clustered_features(spark, data_dir).select("id", F.col(FT.CLUSTER).alias("cluster"))


def feature_set_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with each feature preset: vocabulary size and test scores."""
    feats = clustered_features(spark, data_dir)
    train, test, cut = train_test(feats)
    rows = None
    for preset, templates in sorted(FT.PRESETS.items()):
        model, vocab = fit_linear(train, templates)
        fit = LinearFit(model, vocab, train, test, cut)
        scores = linear_scores(fit).select(
            F.lit(preset).alias("preset"),
            F.lit(vocab.size).cast("long").alias("feature_count"),
            "train_rows",
            "test_rows",
            "mae",
            "rmsd",
            "r2",
        )
        rows = scores if rows is None else rows.unionByName(scores)
    return rows
