"""Regression trees over categorical templates, grown from sums by category.

Rows with the same template values are one *point* with a row count and a sum
of labels, so a tree costs as much as the grid and the calendar have cells, not
as the panel has rows. A split sends some values of one template left and all
others right. Sorted by their mean label, the best such set is a prefix or a
suffix, so prefix sums over the categories present in a node find it.

All trees of a search grow together, one level in a pass, while a node holds
more than ``GROUP`` points; smaller nodes are finished within a task. Which
templates a node may use follows from a hash of its path. So a tree with a
depth limit is the top of the same tree without one, and one growth serves all
limits. Points without training rows may come along, to be scored where they end.

A value that a node has not seen goes right, to the side with more rows.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.operators.ids import dense_row_ids
from demandgrid.operators.metrics import r2_from_sums
from demandgrid.session import run_folder, ship_package

MAX_DEPTH, MIN_LEAF, FEATURE_SHARE = 100, 2, "0.9"
#: Points of a node that one task finishes.
GROUP = 32_768
#: A split must lower the squared error by more than rounding does.
GAIN = 1 + 1e-12

TREE_TEMPLATES = FT.CALENDAR_TEMPLATES

#: Training rows, their labels' sum and sum of squares, and the same of the rows to score.
_STATS = ("n", "total", "squares", "m", "scored_total", "scored_squares")


def share_of(feature_share: str, templates) -> float:
    """The share of templates that a split may try; 'sqrt' stands for the square root of their number."""
    return len(templates) ** -0.5 if feature_share == "sqrt" else float(feature_share)


def row_stats(label: str = "num_pickups", scored: bool = False) -> list[Column]:
    """Aggregates that make a group of rows a point, trained on or only scored."""
    y = F.col(label).cast("double")
    sums = [F.count(F.lit(1)), F.sum(y), F.sum(y * y)]
    none = [F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0)]
    return [c.alias(name) for name, c in zip(_STATS, none + sums if scored else sums + none)]


def _tried(path: str, share: float, templates: int) -> list[int]:
    """Templates that a node may split on: those with a low hash, or that with the lowest."""
    marks = [zlib.crc32(f"{path}:{t}".encode()) for t in range(templates)]
    return [t for t, mark in enumerate(marks) if mark < share * 2**32 or mark == min(marks)]


def best_cut(codes: np.ndarray, n: np.ndarray, total: np.ndarray, min_leaf: int, tried) -> tuple[int, np.ndarray] | None:
    """(template, which points go left) of the best split, or None if none lowers the squared error."""
    rows, labels, best, gain = n.sum(), total.sum(), None, -np.inf
    if rows < 2 * min_leaf or len(n) < 2:
        return None
    for t in tried:
        own = np.unique(codes[t], return_inverse=True)[1]
        count, label = np.bincount(own, n), np.bincount(own, total)
        seen = np.flatnonzero(count)
        order = seen[np.argsort(label[seen] / count[seen], kind="stable")]
        low_n, low = np.cumsum(count[order])[:-1], np.cumsum(label[order])[:-1]
        fits = np.flatnonzero((low_n >= min_leaf) & (rows - low_n >= min_leaf))
        if len(fits):
            gains = low[fits] ** 2 / low_n[fits] + (labels - low[fits]) ** 2 / (rows - low_n[fits])
            if gains.max() > gain:
                gain, at = gains.max(), fits[gains.argmax()]
                left = order[: at + 1] if 2 * low_n[at] <= rows else order[at + 1 :]
                best = t, np.isin(own, left)
    return best if gain > labels**2 / rows * GAIN else None


def _finish(max_depth: int):
    """applyInArrow function: the points of a node to their leaves below it."""

    def run(table: pa.Table) -> pa.Table:
        values = table["values"].combine_chunks()
        codes = np.unique(values.flatten().to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1].reshape(len(values), -1).T
        n, total = table["n"].to_numpy().astype(float), table["total"].to_numpy()
        share, min_leaf = table["share"][0].as_py(), table["min_leaf"][0].as_py()
        paths, splits = np.empty(len(n), object), np.empty(len(n), object)
        waiting = [(np.arange(len(n)), table["path"][0].as_py(), table["splits"][0].as_py())]
        while waiting:
            points, path, used = waiting.pop()
            cut = None
            if len(path) < max_depth:
                cut = best_cut(codes[:, points], n[points], total[points], min_leaf, _tried(path, share, len(codes)))
            if cut is None:
                paths[points] = path
                for p in points:
                    splits[p] = used
            else:
                waiting += [(points[cut[1]], path + "0", used + [cut[0]]), (points[~cut[1]], path + "1", used + [cut[0]])]
        table = table.set_column(table.column_names.index("path"), "path", pa.array(paths, pa.string()))
        return table.set_column(table.column_names.index("splits"), "splits", pa.array(splits, pa.list_(pa.int32())))

    return run


def _next_level(points: DataFrame, templates: int) -> DataFrame:
    """The points one level down; those of a node without a split are ``done``."""
    node = ["tree", "path"]
    marks = F.array(*[F.crc32(F.concat("path", F.lit(f":{t}")).cast("binary")) for t in range(templates)])
    tried = F.filter(F.sequence(F.lit(0), F.lit(templates - 1)), lambda t: (F.get("marks", t) < F.col("share") * 2**32) | (F.get("marks", t) == F.array_min("marks")))
    nodes = points.groupBy(*node, "share", F.col("min_leaf").alias("least")).agg(F.sum("n").alias("rows"), F.sum("total").alias("labels"))
    nodes = nodes.withColumn("marks", marks).withColumn("split", F.explode(tried)).drop("marks", "share")
    # There are fewer such nodes than points / GROUP.
    sums = points.where("n > 0").join(F.broadcast(nodes), node).groupBy(*node, "split", F.get("values", F.col("split")).alias("value")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), *[F.first(c).alias(c) for c in ("rows", "labels", "least")]
    )
    low = Window.partitionBy(*node, "split").orderBy(F.col("total") / F.col("n"), "value").rowsBetween(Window.unboundedPreceding, 0)
    cuts = sums.withColumn("place", F.count("*").over(low)).withColumn("low_n", F.sum("n").over(low)).withColumn("low", F.sum("total").over(low))
    square = lambda total, n: F.try_divide(total * total, n)
    gain = square(F.col("low"), F.col("low_n")) + square(F.col("labels") - F.col("low"), F.col("rows") - F.col("low_n"))
    fits = (F.col("low_n") >= F.col("least")) & (F.col("rows") - F.col("low_n") >= F.col("least"))
    found = cuts.where(fits & (gain > square(F.col("labels"), F.col("rows")) * GAIN))
    chosen = F.struct(F.col("split"), F.col("place"), (2 * F.col("low_n") <= F.col("rows")).alias("low_side"))
    best = found.groupBy(*node).agg(F.max_by(chosen, F.struct(gain, -F.col("split"), -F.col("place"))).alias("best"))
    left = cuts.join(F.broadcast(best), node).where("split = best.split and (place <= best.place) = best.low_side").select(*node, "value", F.lit("0").alias("side"))
    moved = points.join(F.broadcast(best), node, "left").withColumn("value", F.get("values", F.col("best.split"))).join(left, [*node, "value"], "left")
    split = F.col("best").isNotNull()
    return moved.select(
        *[c for c in points.columns if c not in ("path", "splits", "done")],
        F.when(split, F.concat("path", F.coalesce("side", F.lit("1")))).otherwise(F.col("path")).alias("path"),
        F.when(split, F.concat("splits", F.array("best.split"))).otherwise(F.col("splits")).alias("splits"),
        (~split).alias("done"),
    )


def grow(points: DataFrame, templates, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Points with the path to their leaf (0 left, 1 right) and the templates split on, for many trees at once.

    ``points`` has ``tree``, its ``share`` of templates and ``min_leaf``, the
    template columns and the sums of :func:`row_stats`. Points of a tree with
    equal values are added up. The result holds the values as one array.
    """
    spark = points.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "trees")

    def stored(rows: DataFrame, name) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    one = points.groupBy("tree", "share", "min_leaf", F.array(*templates).alias("values")).agg(*[F.sum(c).alias(c) for c in _STATS])
    state = one.select("*", F.lit("").alias("path"), F.expr("cast(array() as array<int>)").alias("splits"), F.lit(False).alias("done"))
    state = stored(state, "points")
    for depth in range(max_depth):
        large = state.where("not done").groupBy("tree", "path").count().where(F.col("count") > GROUP).drop("count")
        if large.isEmpty():
            break
        moving = _next_level(state.join(F.broadcast(large), ["tree", "path"]).select(*state.columns), len(templates))
        state = stored(state.join(F.broadcast(large), ["tree", "path"], "left_anti").select(*moving.columns).unionByName(moving), depth)
    small = state.where("not done")
    finished = small.groupBy("tree", "path").applyInArrow(_finish(max_depth), small.schema)
    return stored(finished.unionByName(state.where("done")).drop("done"), "leaves")


def tree_r2(grown: DataFrame, depth: int = MAX_DEPTH) -> DataFrame:
    """(tree, train_r2, scored_r2, leaves): R-squared of each tree cut off at a depth, on the rows trained on and those scored."""
    points = grown.withColumn("path", F.substring("path", 1, depth))
    means = points.groupBy("tree", "path").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("p"))
    p, rows = F.coalesce("p", F.lit(0.0)), points.join(means, ["tree", "path"])

    def r2(n: str, total: str, squares: str) -> Column:
        sse = F.sum(F.col(squares) - 2 * p * F.col(total) + p * p * F.col(n))
        sst = F.sum(squares) - F.coalesce(F.try_divide(F.sum(total) * F.sum(total), F.sum(n)), F.lit(0.0))
        return r2_from_sums(sse, sst)

    return rows.groupBy("tree").agg(r2(*_STATS[:3]).alias("train_r2"), r2(*_STATS[3:]).alias("scored_r2"), F.count_distinct("path").alias("leaves"))


@dataclass
class TreeFit:
    """One fitted tree: the training points with their paths."""

    grown: DataFrame
    templates: tuple
    _nodes: tuple | None = field(default=None, repr=False)

    def nodes(self) -> DataFrame:
        """(path, n, total, squares, split, listed): every node; inner ones list the values that go left."""
        ends = self.grown.where("n > 0").select("*", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("depth"))
        split = F.get("splits", F.col("depth"))
        goes_left = F.substring("path", F.col("depth") + 1, F.lit(1)) == "0"
        return ends.select(
            F.expr("substring(path, 1, depth)").alias("path"), "n", "total", "squares", split.alias("split"), F.when(goes_left, F.get("values", split)).alias("value")
        ).groupBy("path").agg(*[F.sum(c).alias(c) for c in _STATS[:3]], F.first("split").alias("split"), F.sort_array(F.collect_set("value")).alias("listed"))

    def predict(self, features: DataFrame, out: str = "raw_prediction") -> DataFrame:
        """Add the mean label of each row's leaf.

        A tree lists a value at most once a level, on the side with fewer rows, so
        its size follows from the grid and the calendar; all tasks get a copy.
        """
        if self._nodes is None:
            rows = self.nodes().toPandas()
            inner = {r.path: (int(r.split), frozenset(r.listed)) for r in rows.itertuples() if len(r.listed)}
            self._nodes = inner, dict(zip(rows.path, rows.total / rows.n))
        shared = features.sparkSession.sparkContext.broadcast(self._nodes)

        def walk(values: pd.Series) -> pd.Series:
            inner, means = shared.value
            found = {}
            for row in set(map(tuple, values)):
                path = ""
                while path in inner:
                    split, listed = inner[path]
                    path += "0" if row[split] in listed else "1"
                found[row] = means.get(path, 0.0)
            return pd.Series([found[tuple(row)] for row in values], dtype="float64")

        return features.withColumn(out, F.pandas_udf(walk, "double")(F.array(*self.templates)))


def fit_tree(
    train: DataFrame,
    templates=TREE_TEMPLATES,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = MIN_LEAF,
    feature_share: str = FEATURE_SHARE,
    label: str = "num_pickups",
) -> TreeFit:
    """Fit one tree on the template columns of ``train``; without rows it predicts 0."""
    templates = tuple(templates)
    points = train.groupBy(*templates).agg(*row_stats(label))
    one = points.select("*", F.lit(0).alias("tree"), F.lit(share_of(feature_share, templates)).alias("share"), F.lit(min_leaf).alias("min_leaf"))
    return TreeFit(grow(one, templates, max_depth), templates)


def leaf_count(fit: TreeFit) -> int:
    return fit.grown.select("path").distinct().count()


def tree_nodes(fit: TreeFit) -> DataFrame:
    """The fitted tree as a node table, numbered level by level from the root.

    Columns: node_id, parent_id (null at the root), is_leaf, split_feature,
    split_rule (null on leaves), row_count, impurity (label variance) and
    prediction (label mean). Rules list the values that go to the left child.
    """
    nodes = dense_row_ids(fit.nodes().withColumn("depth", F.length("path")), ["depth", "path"], "node_id")
    parents = nodes.select(F.col("path").alias("parent"), F.col("node_id").cast("int").alias("parent_id"))
    is_leaf, mean = F.size("listed") == 0, F.col("total") / F.col("n")
    names = F.array(*[F.lit(t) for t in fit.templates])
    parent = F.when(F.col("depth") > 0, F.expr("substring(path, 1, depth - 1)"))
    return nodes.withColumn("parent", parent).join(parents, "parent", "left").select(
        F.col("node_id").cast("int").alias("node_id"),
        "parent_id",
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.get(names, F.col("split"))).alias("split_feature"),
        F.when(~is_leaf, F.concat(F.lit("in {"), F.array_join("listed", ", "), F.lit("}"))).alias("split_rule"),
        F.col("n").alias("row_count"),
        F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0)).alias("impurity"),
        mean.alias("prediction"),
    )
