"""Chronological splits, folds and paged reads over a numbered panel.

Splits are by row count over ids, never random: the first
``floor(fraction * size)`` rows train and the rest test, so a split may fall
inside an hour. The cut is computed in double arithmetic, as
``floor(0.7 * 90) = 62``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.ids import dense_row_ids

TRAIN_FRACTION = 0.7
HOLDOUT_SEED = 2013


def train_cut(n_rows: int, fraction: float = TRAIN_FRACTION) -> int:
    """Number of training rows: floor(fraction * n) in double arithmetic."""
    return int(math.floor(float(fraction) * float(n_rows)))


def dataset_size(panel: DataFrame, size: int | None = None) -> int:
    """Rows an experiment uses: ``size`` capped at the panel's row count."""
    n = panel.count()
    return n if size is None else min(int(size), n)


def split_roles(panel: DataFrame, fraction: float = TRAIN_FRACTION, size: int | None = None) -> DataFrame:
    """(id, role, last_train_id) for the first ``size`` rows of a dense-id panel."""
    n = dataset_size(panel, size)
    cut = train_cut(n, fraction)
    return panel.where(F.col("id") <= n).select(
        "id",
        F.when(F.col("id") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("role"),
        F.lit(cut).cast("long").alias("last_train_id"),
    )


def capped_split_roles(
    panel: DataFrame, max_train: int, fraction: float = TRAIN_FRACTION, size: int | None = None
) -> DataFrame:
    """(id, role): only the earliest ``max_train`` rows train; the test rows stay
    where the uncapped split puts them and the rows between are 'unused'."""
    n = dataset_size(panel, size)
    cut = train_cut(n, fraction)
    last_train = min(cut, int(max_train))
    return panel.where(F.col("id") <= n).select(
        "id",
        F.when(F.col("id") <= last_train, F.lit("train"))
        .when(F.col("id") > cut, F.lit("test"))
        .otherwise(F.lit("unused"))
        .alias("role"),
    )


def train_test(panel: DataFrame, fraction: float = TRAIN_FRACTION, size: int | None = None):
    """(train, test, cut): the two sides of the chronological split."""
    n = dataset_size(panel, size)
    cut = train_cut(n, fraction)
    train = panel.where(F.col("id") <= cut)
    test = panel.where((F.col("id") > cut) & (F.col("id") <= n))
    return train, test, cut


def holdout_folds(
    panel: DataFrame,
    iterations: int = 5,
    fraction: float = TRAIN_FRACTION,
    seed: int = HOLDOUT_SEED,
    size: int | None = None,
) -> DataFrame:
    """Repeated holdout: (iteration, id, role, position) for every panel row.

    Every iteration has the same train prefix and test suffix. Training rows
    get a seeded random permutation of 0..cut-1 (ordered by a hash of seed,
    iteration and id); test rows keep their time order, position = id - 1.
    Positions are assigned by a distributed sort, not by a window per
    iteration.
    """
    n = dataset_size(panel, size)
    cut = train_cut(n, fraction)
    rows = panel.where(F.col("id") <= n).select(
        "id", F.explode(F.array(*[F.lit(i) for i in range(iterations)])).alias("iteration")
    )
    train = rows.where(F.col("id") <= cut).withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("iteration"), F.col("id"))
    )
    ranked = dense_row_ids(train, ["iteration", "_key", "id"], id_col="_rank")
    train_pos = ranked.select(
        F.col("iteration").cast("int"),
        "id",
        F.lit("train").alias("role"),
        (F.col("_rank") - 1 - F.col("iteration") * F.lit(cut)).cast("long").alias("position"),
    )
    test_pos = rows.where(F.col("id") > cut).select(
        F.col("iteration").cast("int"), "id", F.lit("test").alias("role"), (F.col("id") - 1).alias("position")
    )
    return train_pos.unionByName(test_pos)


def page_after_id(panel: DataFrame, after_id: int, page_size: int) -> DataFrame:
    """The ``page_size`` rows with the smallest ids above ``after_id``."""
    return panel.where(F.col("id") > after_id).orderBy("id").limit(page_size)


def row_by_id(panel: DataFrame, row_id: int) -> DataFrame:
    """The panel row with id ``row_id`` (at most one)."""
    return panel.where(F.col("id") == row_id)
