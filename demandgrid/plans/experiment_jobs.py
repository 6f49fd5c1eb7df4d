"""Kernel SVR and neural network experiments, and running any model by name."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models import nnr, svr
from demandgrid.operators.encode import fit_vocabulary, with_indices
from demandgrid.operators.metrics import experiment_scores, floor_at_zero
from demandgrid.plans import inputs
from demandgrid.plans.baseline_jobs import baseline_experiment
from demandgrid.plans.linear_jobs import linear_fit, linear_scores
from demandgrid.plans.tree_jobs import tree_predictions, tree_split
from demandgrid.plans.tuning_jobs import calendar_split, tuned_linear, tuned_tree, validation_split
from demandgrid.models.baselines import ZONE_HOUR_KEYS, ZONE_KEYS
from demandgrid.models.tree import TREE_TEMPLATES, fit_tree
from demandgrid.session import run_folder
from demandgrid.sources.tables import read_table, replace_table

SVR_C = 1e7
SVR_EPSILON = 0.1
SVR_GRID_C = (1e3, 1e4, 1e5, 1e6, 1e7)
SVR_GRID_EPSILON = (0.01, 0.1, 1.0, 10.0)
#: The search ranks fits that are less exact; the best setting is then fitted in full.
SVR_GRID_TOLERANCE = 1e-3


def _encoded(train: DataFrame, test: DataFrame, cut: int, templates):
    vocab = fit_vocabulary(train, templates)
    return with_indices(train, vocab), with_indices(test, vocab), cut, vocab


def svr_scores(
    spark: SparkSession, split, kind: str = "rbf", c: float = SVR_C, epsilon: float = SVR_EPSILON, name: str = "svr", templates=FT.CALENDAR_TEMPLATES
) -> DataFrame:
    """Fit on the training rows of ``split`` (train, test, cut) and score the test rows."""
    train, test, cut, vocab = _encoded(*split, templates)
    points = svr.point_set(train)
    # The point set already holds the distinct token sets; landmarks come from it.
    feature_map = svr.nystroem(kind, svr.pick_landmarks(points.frame), 1.0 / max(vocab.size, 1))
    model = svr.fit_svr(points, feature_map, c, epsilon)
    points.release()
    predictions = model.predict(test.select("id", "num_pickups", "indices")).withColumn(
        "prediction", floor_at_zero(F.col("raw_prediction"))
    )
    target = f"{run_folder(spark, name)}/predictions"
    replace_table(predictions.select("id", "num_pickups", "prediction"), target)
    return experiment_scores(read_table(spark, target), name, cut)


def svr_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epsilon-SVR with an RBF kernel (C = 1e7, epsilon = 0.1) on calendar and zone tokens."""
    return svr_scores(spark, calendar_split(spark, data_dir))


def search_svr(spark: SparkSession, split, templates=FT.CALENDAR_TEMPLATES) -> tuple[DataFrame, DataFrame]:
    """(grid table, test scores of the refitted best point) on ``split`` (train, test, last training id)."""
    train, test, cut = split
    fitting, validation, _ = validation_split(train, cut)
    vocab = fit_vocabulary(fitting, templates)
    fit_rows, val_rows = with_indices(fitting, vocab), with_indices(validation, vocab)
    fit_points, val_points = svr.point_set(fit_rows), svr.point_set(val_rows)
    landmarks = svr.pick_landmarks(fit_points.frame)
    gamma = 1.0 / max(vocab.size, 1)
    settings = [(c, eps) for c in SVR_GRID_C for eps in SVR_GRID_EPSILON]

    def search(kind: str) -> list[tuple]:
        feature_map = svr.nystroem(kind, landmarks, gamma)
        fits = svr.fit_svr_grid(fit_points, feature_map, settings, SVR_GRID_TOLERANCE)
        return [(kind, *setting, r2) for setting, r2 in zip(settings, svr.validation_r2(val_points, feature_map, fits))]

    # The kernels' passes are small jobs, so they run side by side.
    with ThreadPoolExecutor(len(svr.KERNELS)) as pool:
        grid = [row for rows in pool.map(search, svr.KERNELS) for row in rows]
    fit_points.release()
    val_points.release()
    best = min(grid, key=lambda g: (-g[3], svr.KERNELS.index(g[0]), g[1], g[2]))
    scores = svr_scores(spark, (train, test, cut), kind=best[0], c=best[1], epsilon=best[2], name="autosvr", templates=templates)
    rows = [(k, c, e, r2, (k, c, e) == best[:3]) for k, c, e, r2 in grid]
    table = spark.createDataFrame(rows, "kernel string, C double, epsilon double, validation_r2 double, chosen boolean")
    return table, scores


def tuned_svr(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The SVR search on the calendar templates."""
    return search_svr(spark, calendar_split(spark, data_dir))


def tuned_svr_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """80-point SVR search over C, epsilon and four kernels on a chronological validation split."""
    return tuned_svr(spark, data_dir)[0]


def network_scores(spark: SparkSession, split, templates=FT.CALENDAR_TEMPLATES, hidden: int = nnr.HIDDEN_UNITS) -> DataFrame:
    """Train on the training rows of ``split`` (train, test, last training id) and score the test rows."""
    train, test, cut, vocab = _encoded(*split, templates)
    net, errors = nnr.train_network(train, vocab.size, hidden=hidden)
    folder = run_folder(spark, "neural_network")
    replace_table(spark.createDataFrame(list(enumerate(errors)), "epoch int, training_mse double"), f"{folder}/epochs")
    predictions = nnr.predict_network(net, test.select("id", "num_pickups", "indices"), vocab.size).withColumn(
        "prediction", floor_at_zero(F.col("raw_prediction"))
    )
    replace_table(predictions.select("id", "num_pickups", "prediction"), f"{folder}/predictions")
    return experiment_scores(read_table(spark, f"{folder}/predictions"), "nnr", cut)


def neural_network_scores(spark: SparkSession, data_dir: str, hidden: int = nnr.HIDDEN_UNITS) -> DataFrame:
    return network_scores(spark, calendar_split(spark, data_dir), hidden=hidden)


def neural_network_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid network with one hidden layer, three epochs, scored on the test rows."""
    return neural_network_scores(spark, data_dir)


def _tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, cut = tree_split(spark, data_dir)
    return experiment_scores(tree_predictions(fit_tree(train, TREE_TEMPLATES), test), "dtr", cut)


MODEL_RUNNERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "baseline": lambda s, d: baseline_experiment(s, inputs.panel(s, d), ZONE_KEYS, "baseline", "zone_mean_baseline"),
    "betterbaseline": lambda s, d: baseline_experiment(
        s, inputs.panel(s, d), ZONE_HOUR_KEYS, "betterbaseline", "zone_hour_baseline"
    ),
    "linear": lambda s, d: linear_scores(linear_fit(inputs.panel(s, d)), "linear"),
    "svr": svr_experiment_job,
    "dtr": _tree_scores,
    "nnr": neural_network_scores,
    "autolinear": lambda s, d: tuned_linear(s, d)[1],
    "autosvr": lambda s, d: tuned_svr(s, d)[1],
    "autodtr": lambda s, d: tuned_tree(s, d)[1],
}


def run_experiment(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Split, fit, predict and score the model named ``model`` (any case).

    Unknown names, including names with surrounding blanks, fail before any
    data is read.
    """
    key = model.lower()
    if key not in MODEL_RUNNERS:
        raise ValueError(f"unknown model {model!r}; choose one of {', '.join(MODEL_RUNNERS)}")
    return MODEL_RUNNERS[key](spark, data_dir)


def run_named_experiment_job(spark: SparkSession, data_dir: str, model: str = "BetterBaseline") -> DataFrame:
    """Run one of the nine models by name; by default the zone-and-hour baseline."""
    return run_experiment(spark, data_dir, model)
