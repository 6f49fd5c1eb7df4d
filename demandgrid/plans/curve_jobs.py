"""Learning curves of the linear model, the tree and the kernel SVR.

For each of five iterations the training rows are put in a seeded random
order (the holdout folds); each fit uses the first floor(share * T) rows of
that order, with its vocabulary from those rows only, and is scored by
R-squared (unfloored) on its own rows and on all test rows.

The linear fits share one Spark aggregation: training rows are grouped by
(iteration, share segment, feature pattern), and each fit sums the segments
up to its share. The trees grow together in shared passes over such groups.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.models import svr
from demandgrid.models.linear import fit_least_squares
from demandgrid.models.patterns import collect_patterns
from demandgrid.models.tree import FEATURE_SHARE, MIN_LEAF, TREE_TEMPLATES, grow, row_stats, share_of, tree_r2
from demandgrid.operators.encode import fit_vocabulary, with_indices
from demandgrid.operators.splits import HOLDOUT_SEED, holdout_folds
from demandgrid.plans.experiment_jobs import SVR_C, SVR_EPSILON
from demandgrid.plans.tuning_jobs import calendar_split
from demandgrid.session import cut_lineage

SHARES = (0.1, 0.325, 0.55, 0.775, 1.0)
ITERATIONS = 5
#: SVR fits that run at the same time.
PARALLEL_FITS = 4


def share_sizes(train_rows: int, shares=SHARES) -> list[int]:
    """Training rows per share: floor(share * T) in double arithmetic."""
    return [int(np.floor(float(s) * float(train_rows))) for s in shares]


def _segment(position, sizes):
    expr = F.when(position < sizes[0], F.lit(0))
    for k, size in enumerate(sizes[1:], start=1):
        expr = expr.when(position < size, F.lit(k))
    return expr


def curve_rows(train: DataFrame, cut: int, iterations: int = ITERATIONS, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Training rows with (iteration, segment): a row belongs to every fit of its
    iteration whose share index is at least its segment."""
    sizes = share_sizes(cut)
    folds = holdout_folds(train, iterations=iterations, fraction=1.0, seed=seed)
    placed = folds.select("iteration", "id", _segment(F.col("position"), sizes).alias("segment"))
    return cut_lineage(placed.join(train, "id"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    templates = FT.CALENDAR_TEMPLATES
    train, test, cut = calendar_split(spark, data_dir)
    sizes = share_sizes(cut)
    placed = curve_rows(train, cut)
    rows = []

    # Linear fits from grouped statistics.
    vocab = fit_vocabulary(train, templates)
    grouped = with_indices(placed, vocab).withColumn("_g", F.col("iteration") * 100 + F.col("segment"))
    pat = collect_patterns(grouped, vocab.size, len(templates), group="_g")
    test_pat = collect_patterns(with_indices(test, vocab), vocab.size, len(templates))
    for it in range(ITERATIONS):
        for k, size in enumerate(sizes):
            mask = (pat.groups // 100 == it) & (pat.groups % 100 <= k)
            sub = pat.subset(mask)
            w = fit_least_squares(sub)
            rows.append(("linear", it, size, sub.r2(w), test_pat.r2(w)))

    # All trees grow together. A share that takes every training row fits the same
    # rows in every iteration (only their order differs), so it is fitted once.
    keys = [(it, k) for it in range(ITERATIONS) for k in range(len(sizes))]
    whole = {k for k, size in enumerate(sizes) if size >= cut}
    distinct = [(it, k) for it, k in keys if it == 0 or k not in whole]
    trees = F.array(*[F.struct(F.lit(i).alias("tree"), F.lit(it).alias("it"), F.lit(k).alias("k")) for i, (it, k) in enumerate(distinct)])
    points = placed.groupBy("iteration", "segment", *TREE_TEMPLATES).agg(*row_stats()).select("*", F.inline(trees))
    points = points.where("it = iteration and segment <= k").drop("iteration", "segment")
    points = points.unionByName(test.groupBy(*TREE_TEMPLATES).agg(*row_stats(scored=True)).select("*", F.inline(trees)))
    points = points.select("*", F.lit(share_of(FEATURE_SHARE, TREE_TEMPLATES)).alias("share"), F.lit(MIN_LEAF).alias("min_leaf"))
    scores = {distinct[r.tree]: (r.train_r2, r.scored_r2) for r in tree_r2(grow(points, TREE_TEMPLATES)).collect()}
    for it, k in keys:
        rows.append(("dtr", it, sizes[k], *scores[(it, k) if (it, k) in scores else (0, k)]))
    return spark.createDataFrame(
        rows, "model string, iteration int, train_rows bigint, train_r2 double, test_r2 double"
    )


def svr_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """(iteration, train_rows, train_r2, test_r2) of the kernel SVR, fitted anew for every share of the training rows.

    Vocabulary, landmarks and kernel width come from the fit's own rows. A few
    fits run side by side; that on all training rows serves every iteration.
    """
    train, test, cut = calendar_split(spark, data_dir)
    sizes, placed = share_sizes(cut), curve_rows(train, cut)

    def scores(key: tuple[int, int]) -> list[float]:
        rows = placed.where((F.col("iteration") == key[0]) & (F.col("segment") <= key[1]))
        vocab = fit_vocabulary(rows, FT.CALENDAR_TEMPLATES)
        fitted, held = (svr.point_set(with_indices(part, vocab)) for part in (rows, test))
        feature_map = svr.nystroem("rbf", svr.pick_landmarks(fitted.frame), 1.0 / max(vocab.size, 1))
        fits = svr.fit_svr_grid(fitted, feature_map, [(SVR_C, SVR_EPSILON)])
        found = [svr.validation_r2(points, feature_map, fits)[0] for points in (fitted, held)]
        fitted.release()
        held.release()
        return found

    keys = [(it, k) for it in range(ITERATIONS) for k in range(len(sizes))]
    distinct = [(it, k) for it, k in keys if it == 0 or sizes[k] < cut]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        known = dict(zip(distinct, pool.map(scores, distinct)))
    table = [(it, sizes[k], *known.get((it, k), known[0, k])) for it, k in keys]
    return spark.createDataFrame(table, "iteration int, train_rows long, train_r2 double, test_r2 double")


def svr_learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test R-squared of the kernel SVR as training grows."""
    return svr_learning_curve(spark, data_dir)


def learning_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test R-squared of the linear model and the tree as training grows."""
    return learning_curves(spark, data_dir)


def summarise_curves(curves: DataFrame) -> DataFrame:
    """Mean, population standard deviation and mean -/+ sd bands per model and size."""
    aggs = []
    for score in ("train_r2", "test_r2"):
        aggs += [F.avg(score).alias(f"{score}_mean"), F.stddev_pop(score).alias(f"{score}_sd")]
    summary = curves.groupBy("model", "train_rows").agg(*aggs)
    out = ["model", "train_rows"]
    for score in ("train_r2", "test_r2"):
        mean, sd = F.col(f"{score}_mean"), F.col(f"{score}_sd")
        out += [mean.alias(f"{score}_mean"), sd.alias(f"{score}_sd"), (mean - sd).alias(f"{score}_lower"), (mean + sd).alias(f"{score}_upper")]
    return summary.select(*out)


def learning_curve_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learning curves summarised per model and training size."""
    return summarise_curves(learning_curves(spark, data_dir))
