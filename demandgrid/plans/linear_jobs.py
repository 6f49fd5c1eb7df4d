"""Linear model experiments and their explanation reports."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.linear import LinearModel, fit_least_squares
from demandgrid.models.patterns import MAX_PATTERNS, TooManyPatterns, collect_patterns
from demandgrid.models.spread import fit_spread_least_squares
from demandgrid.operators import explain as X
from demandgrid.operators.encode import Vocabulary, feature_frame, fit_vocabulary, with_indices
from demandgrid.operators.metrics import experiment_scores, floor_at_zero
from demandgrid.operators.splits import train_test
from demandgrid.plans import inputs
from demandgrid.session import run_folder
from demandgrid.sources.tables import read_table, replace_table

# Zones and week shown by the contribution report (a Sunday start).
CONTRIBUTION_ZONES = (14901, 16307)
CONTRIBUTION_START = "2026-04-05 00:00:00"
CONTRIBUTION_HOURS = 168


@dataclass
class LinearFit:
    """A fitted linear model with the split it was fitted on."""

    model: LinearModel
    vocab: Vocabulary
    train: DataFrame
    test: DataFrame
    cut: int


def fit_linear(train: DataFrame, templates, limit: int = MAX_PATTERNS) -> tuple[LinearModel, Vocabulary]:
    """Least squares on the one-hot tokens of ``train`` (vocabulary from ``train``).

    Up to ``limit`` feature patterns are solved on the driver; more stay on the
    executors, which takes a Spark job for each step and gives the same fit.
    """
    templates = tuple(templates)
    vocab = fit_vocabulary(train, templates)
    rows = with_indices(train, vocab)
    try:
        weights = fit_least_squares(collect_patterns(rows, vocab.size, len(templates), limit=limit))
    except TooManyPatterns:
        weights = fit_spread_least_squares(rows, vocab.size)
    return LinearModel(vocab.tokens, templates, weights), vocab


def fit_linear_to_ends(rows: DataFrame, templates, ends: list[int]) -> dict[int, tuple[LinearModel, int]]:
    """The least-squares model of rows 1..end and its number of tokens, for every ``end``; the ends ascend.

    Sums by feature pattern are added up once for each range of ids between two
    ends, and each model takes the first few ranges.
    """
    vocab = fit_vocabulary(rows.where(F.col("id") <= ends[-1]), templates)
    part = sum((F.col("id") > end).cast("int") for end in ends)
    ranges = with_indices(rows.where(F.col("id") <= ends[-1]), vocab).withColumn("range", part)
    patterns = collect_patterns(ranges, vocab.size, len(templates), group="range")
    found = {}
    for k, end in enumerate(ends):
        known = patterns.subset(patterns.groups <= k)
        tokens = int((np.unique(known.idx) < vocab.size).sum())
        # Tokens that only later rows have keep a weight of 0.
        found[end] = LinearModel(vocab.tokens, tuple(templates), fit_least_squares(known)), tokens
    return found


def linear_fit(panel: DataFrame, templates=FT.CALENDAR_TEMPLATES, hourly: DataFrame | None = None, cluster_col=None) -> LinearFit:
    feats = feature_frame(panel, templates, hourly=hourly, cluster_col=cluster_col)
    train, test, cut = train_test(feats)
    model, vocab = fit_linear(train, templates)
    return LinearFit(model, vocab, train, test, cut)


def linear_predictions(fit: LinearFit) -> DataFrame:
    """Test rows with the floored prediction."""
    return fit.model.predict(fit.test).withColumn("prediction", floor_at_zero(F.col("raw_prediction")))


def linear_regression_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on calendar and zone tokens; predictions for every test row.

    The scores (mae, rmsd, r2) are stored next to the predictions.
    """
    fit = linear_fit(inputs.panel(spark, data_dir))
    folder = run_folder(spark, "linear_regression")
    replace_table(linear_predictions(fit).select("id", "num_pickups", "prediction"), f"{folder}/predictions")
    predictions = read_table(spark, f"{folder}/predictions")
    replace_table(experiment_scores(predictions, "linear", fit.cut), f"{folder}/scores")
    return predictions


def linear_scores(fit: LinearFit, name: str = "linear") -> DataFrame:
    return experiment_scores(linear_predictions(fit), name, fit.cut)


def feature_weights_job(spark: SparkSession, data_dir: str, zone_id: int | None = None) -> DataFrame:
    """The fitted linear model's weight for every token, plus the intercept."""
    fit = linear_fit(inputs.panel(spark, data_dir))
    return X.feature_weights(fit.model, spark, zone_id)


def extreme_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most negative and 15 most positive token weights."""
    return X.extreme_weights(feature_weights_job(spark, data_dir))


def weight_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-template contributions for two zones over a week of hours."""
    weights = feature_weights_job(spark, data_dir)
    grid = X.hour_grid(spark, CONTRIBUTION_ZONES, CONTRIBUTION_START, CONTRIBUTION_HOURS)
    return X.weight_contributions(grid, weights)


def stacked_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions stacked into running positive and negative sums."""
    return X.stacked_contributions(weight_contributions_job(spark, data_dir))
