"""Regression tree experiments and the tree's node table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.tree import TREE_TEMPLATES, TreeFit, fit_tree, tree_nodes
from demandgrid.operators.encode import feature_frame
from demandgrid.operators.metrics import experiment_scores, floor_at_zero
from demandgrid.operators.splits import train_test
from demandgrid.plans import inputs
from demandgrid.session import cut_lineage, run_folder
from demandgrid.sources.tables import read_table, replace_table


def tree_split(spark: SparkSession, data_dir: str):
    """(train, test, cut) with the calendar and zone template columns, materialised."""
    feats = cut_lineage(feature_frame(inputs.panel(spark, data_dir), FT.CALENDAR_TEMPLATES))
    return train_test(feats)


def tree_predictions(fit: TreeFit, test: DataFrame) -> DataFrame:
    return fit.predict(test).withColumn("prediction", floor_at_zero(F.col("raw_prediction")))


def tree_regression_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree (leaves of at least 2 rows, about 90% of templates per
    split); predictions for every test row, with the scores stored alongside."""
    train, test, cut = tree_split(spark, data_dir)
    fit = fit_tree(train, TREE_TEMPLATES)
    folder = run_folder(spark, "tree_regression")
    replace_table(tree_predictions(fit, test).select("id", "num_pickups", "prediction"), f"{folder}/predictions")
    predictions = read_table(spark, f"{folder}/predictions")
    replace_table(experiment_scores(predictions, "dtr", cut), f"{folder}/scores")
    return predictions


def tree_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree of the tree experiment as a node table."""
    train, _, _ = tree_split(spark, data_dir)
    return tree_nodes(fit_tree(train, TREE_TEMPLATES))
