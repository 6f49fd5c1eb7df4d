"""Grid searches on a chronological validation split.

The training rows are split once more by id: the first 90% fit, the last 10%
validate, so validation rows always follow the rows a model was fitted on.
Each grid point is scored by validation R-squared of unfloored predictions;
the best point (ties broken by the documented parameter order) is refitted
on all training rows and scored on the test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models.linear import LinearModel, fit_scheduled_descent_grid
from demandgrid.models.patterns import collect_patterns
from demandgrid.models.tree import TREE_TEMPLATES, fit_tree, grow, row_stats, share_of, tree_r2
from demandgrid.operators.encode import feature_frame, fit_vocabulary, with_indices
from demandgrid.operators.metrics import experiment_scores, floor_at_zero, r2_from_sums
from demandgrid.operators.splits import train_cut, train_test
from demandgrid.plans import inputs
from demandgrid.session import cut_lineage, run_folder
from demandgrid.sources.tables import read_table, replace_table

VALIDATION_FRACTION = 0.9
LINEAR_N_ITER = (2000, 3000, 4000)
LINEAR_ETA0 = (0.1, 0.2, 0.3)
LINEAR_POWER_T = (0.05, 0.1, 0.2)
TREE_MAX_FEATURES = ("0.7", "0.9", "sqrt")
TREE_MAX_DEPTH = (10, 50, 100)
TREE_MIN_LEAF = (2, 5, 10)


def validation_split(train: DataFrame, cut: int):
    """(fitting rows, validation rows, fitting row count) of the training ids 1..cut."""
    n_fit = train_cut(cut, VALIDATION_FRACTION)
    return train.where(F.col("id") <= n_fit), train.where(F.col("id") > n_fit), n_fit


def calendar_split(spark: SparkSession, data_dir: str):
    feats = cut_lineage(feature_frame(inputs.panel(spark, data_dir), FT.CALENDAR_TEMPLATES))
    return train_test(feats)


def r2_of(df: DataFrame, y: str = "num_pickups", p: str = "raw_prediction") -> float:
    """R-squared of unfloored predictions, with the zero-variance rule."""
    err = F.col(y).cast("double") - F.col(p)
    row = df.agg(
        r2_from_sums(F.sum(err * err), F.var_pop(F.col(y).cast("double")) * F.count(F.lit(1))).alias("r2")
    ).first()
    return float(row["r2"]) if row["r2"] is not None else 0.0


def _descent_model(train: DataFrame, templates, eta0: float, power_t: float, n_iter: int) -> LinearModel:
    vocab = fit_vocabulary(train, templates)
    pat = collect_patterns(with_indices(train, vocab), vocab.size, len(templates))
    w = fit_scheduled_descent_grid(pat, n_iter, [(eta0, power_t)])[(eta0, power_t, n_iter)]
    return LinearModel(vocab.tokens, tuple(templates), w)


@dataclass
class LinearSearch:
    """The grid of a linear search and the best point's refit on all training rows, with its test scores."""

    grid: DataFrame
    scores: DataFrame
    model: LinearModel


def search_linear(spark: SparkSession, split, templates=FT.CALENDAR_TEMPLATES) -> LinearSearch:
    """Search the linear model's settings on the training rows of ``split`` (train, test, last training id)."""
    train, test, cut = split
    fitting, validation, _ = validation_split(train, cut)
    vocab = fit_vocabulary(fitting, templates)
    fit_pat = collect_patterns(with_indices(fitting, vocab), vocab.size, len(templates))
    val_pat = collect_patterns(with_indices(validation, vocab), vocab.size, len(templates))
    schedules = [(e, p) for e in LINEAR_ETA0 for p in LINEAR_POWER_T]
    weights = fit_scheduled_descent_grid(fit_pat, max(LINEAR_N_ITER), schedules, snapshots=LINEAR_N_ITER)
    grid = [
        (n, e, p, val_pat.r2(weights[(e, p, n)])) for n in LINEAR_N_ITER for e in LINEAR_ETA0 for p in LINEAR_POWER_T
    ]
    best = min(grid, key=lambda g: (-g[3], g[0], g[1], g[2]))
    rows = [(n, e, p, r2, (n, e, p) == best[:3]) for n, e, p, r2 in grid]
    model = _descent_model(train, templates, best[1], best[2], best[0])
    predictions = model.predict(test).withColumn("prediction", floor_at_zero(F.col("raw_prediction")))
    target = f"{run_folder(spark, 'tuned_linear')}/scores"
    replace_table(experiment_scores(predictions, "autolinear", cut), target)
    table = spark.createDataFrame(rows, "n_iter int, eta0 double, power_t double, validation_r2 double, chosen boolean")
    return LinearSearch(table, read_table(spark, target), model)


def tuned_linear(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(grid table, test scores of the refitted best point) of the linear search."""
    search = search_linear(spark, calendar_split(spark, data_dir))
    return search.grid, search.scores


def tuned_linear_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every token in the linear model that the search chose and refitted, plus the intercept."""
    return search_linear(spark, calendar_split(spark, data_dir)).model.weights_frame(spark)


def tuned_linear_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-point search over iteration count, eta0 and power_t of scheduled descent."""
    return tuned_linear(spark, data_dir)[0]


def _tree_grid(fitting: DataFrame, validation: DataFrame, templates) -> list[tuple]:
    """(max_features, max_depth, min_leaf, validation R-squared) of all settings.

    One growth of a tree for each feature share and leaf size serves all depth limits.
    """
    settings = [(mf, leaf) for mf in TREE_MAX_FEATURES for leaf in TREE_MIN_LEAF]
    points = fitting.groupBy(*templates).agg(*row_stats()).unionByName(validation.groupBy(*templates).agg(*row_stats(scored=True)))
    trees = [F.struct(F.lit(i).alias("tree"), F.lit(share_of(mf, templates)).alias("share"), F.lit(leaf).alias("min_leaf")) for i, (mf, leaf) in enumerate(settings)]
    grown = grow(points.select("*", F.inline(F.array(*trees))), templates, max(TREE_MAX_DEPTH))
    scores = {(*settings[r.tree], d): r.scored_r2 for d in TREE_MAX_DEPTH for r in tree_r2(grown, d).collect()}
    return [(mf, d, leaf, scores.get((mf, leaf, d), 0.0)) for mf in TREE_MAX_FEATURES for d in TREE_MAX_DEPTH for leaf in TREE_MIN_LEAF]


def search_tree(spark: SparkSession, split, templates=TREE_TEMPLATES) -> tuple[DataFrame, DataFrame]:
    """(grid table, test scores of the refitted best point) on ``split`` (train, test, last training id)."""
    train, test, cut = split
    grid = _tree_grid(*validation_split(train, cut)[:2], templates)
    best = min(grid, key=lambda g: (-g[3], g[1], g[2], g[0]))
    fit = fit_tree(train, templates, max_depth=best[1], min_leaf=best[2], feature_share=best[0])
    predictions = fit.predict(test).withColumn("prediction", floor_at_zero(F.col("raw_prediction")))
    target = f"{run_folder(spark, 'tuned_tree')}/scores"
    replace_table(experiment_scores(predictions, "autodtr", cut), target)
    rows = [(mf, d, leaf, r2, (mf, d, leaf) == best[:3]) for mf, d, leaf, r2 in grid]
    table = spark.createDataFrame(
        rows, "max_features string, max_depth int, min_leaf int, validation_r2 double, chosen boolean"
    )
    return table, read_table(spark, target)


def tuned_tree(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The tree search on the calendar templates."""
    return search_tree(spark, calendar_split(spark, data_dir))


def tuned_tree_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-point search over feature share, depth limit and leaf size of the tree."""
    return tuned_tree(spark, data_dir)[0]
