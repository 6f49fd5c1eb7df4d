"""Groups of near-duplicate embeddings by cross-polytope hashing.

A fast Hadamard rotation spreads a vector over all axes; the axis that it then
lies closest to, with its sign, is a hash that vectors at a small angle often
share. ``FUNCTIONS`` such hashes make a bucket, in each of ``TABLES`` tables.
A vector also enters the buckets that it misses by least (``PROBES`` a table in
all), so two vectors at a cosine of 0.9 miss each other in all tables in about
one case in five thousand, and closer ones more rarely.

1. Equal vectors are one vector from the start.
2. Within a bucket exact cosines decide. They give a forest of links, not all
   pairs, and the links' components are the groups.
3. Within a group every vector is compared with all others, so each vector's
   links are counted in full, also those that no bucket showed.

Buckets and groups of more than ``BLOCK`` vectors are split into blocks, and
every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.batches import lists
from demandgrid.llm.components import components
from demandgrid.llm.hot_keys import join_by_size
from demandgrid.session import run_folder, ship_package

SIMILARITY = 0.9
TABLES, FUNCTIONS, PROBES = 6, 2, 4
#: Vectors in a block, and rows of a block that are compared at once.
BLOCK, STEP = 4096, 512

#: Which of a vector's closest axes a bucket uses, one for each function.
_CHOICES = np.array([c for c in product(range(3), repeat=FUNCTIONS) if sum(c) <= 3])
_NODE = "struct<id: long, mark: long>"


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, filled up with zeros and scaled by powers of two to a largest component below 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    exponent = np.frexp(np.abs(out).max(axis=1, initial=0))[1]
    # In two steps, since the power itself may be out of range.
    return np.ldexp(np.ldexp(out, -(exponent // 2)[:, None]), -(exponent - exponent // 2)[:, None])


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of two."""
    count, width = vectors.shape
    for row in signs:
        vectors, half = vectors * row, 1
        while half < width:
            pairs = vectors.reshape(count, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """``PROBES`` bucket numbers in each table for every vector."""
    width = max(4, 1 << (vectors.shape[1] - 1).bit_length())
    rng = np.random.default_rng(width)
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    keys = []
    for table in range(TABLES):
        missed, bucket = np.zeros((len(vectors), len(_CHOICES))), np.full((len(vectors), len(_CHOICES)), table, np.int64)
        for choice in _CHOICES.T:
            turned = rotate(padded, rng.choice([-1.0, 1.0], (3, width)))
            axis = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            near = np.take_along_axis(turned, axis, axis=1)
            missed += ((np.abs(near[:, :1]) - np.abs(near)) ** 2)[:, choice]
            bucket = bucket * 2 * width + (2 * axis + (near < 0))[:, choice]
        closest = np.argsort(missed, axis=1, kind="stable")[:, :PROBES]
        keys.append(np.take_along_axis(bucket, closest, axis=1))
    return np.concatenate(keys, axis=1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = bucket_keys(_matrix(batch["v"]))
            column = lists(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
            yield pa.RecordBatch.from_arrays([batch["node"], column], ["node", "keys"])


def _alike(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have at least that cosine."""
    return a @ b.T >= similarity * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _forest(similarity: float):
    """applyInArrow function: the vectors of a task to links that connect the similar ones."""

    def run(table: pa.Table) -> pa.Table:
        v, nodes = _matrix(table["v"]), table["node"].combine_chunks()
        linked = np.concatenate([_alike(v[a : a + STEP], v, similarity).sum(axis=1) > 1 for a in range(0, len(v), STEP)])
        waiting, links = np.flatnonzero(linked), [np.zeros((2, 0), np.int64)]
        while len(waiting):
            reached, waiting = waiting[:1], waiting[1:]
            while len(reached) and len(waiting):
                now, reached = reached[:STEP], reached[STEP:]
                alike = _alike(v[now], v[waiting], similarity)
                found = alike.any(axis=0)
                links.append(np.stack([now[alike.argmax(axis=0)[found]], waiting[found]]))
                reached, waiting = np.concatenate([reached, waiting[found]]), waiting[~found]
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": nodes.take(pa.array(a)), "b": nodes.take(pa.array(b))})

    return run


def _count_links(similarity: float):
    """applyInArrow function: how many vectors of the other block, or of its own, each vector is similar to."""

    def run(table: pa.Table) -> pa.Table:
        v, copies = _matrix(table["v"]), table["copies"].to_numpy()
        first = table["block"].to_numpy() == table["task"][0].as_py()["x"]
        total = np.zeros(len(v), np.int64)
        sides = [first, ~first] if not first.all() else [first]
        for side, other in zip(sides, sides[::-1]):
            rows, others = np.flatnonzero(side), np.flatnonzero(other)
            for a in range(0, len(rows), STEP):
                part = rows[a : a + STEP]
                alike = _alike(v[part], v[others], similarity)
                if len(sides) == 1:
                    alike[np.arange(len(part)), a + np.arange(len(part))] = False
                total[part] = alike @ copies[others]
        return pa.table({"node": table["node"], "n": total})

    return run


def _tasks(size: Column, node: Column, group: str) -> list[Column]:
    """A member's block, and the pairs of blocks of its group that it takes part in."""
    blocks = F.ceil(size / BLOCK).cast("int")
    block = F.pmod(F.xxhash64(node), blocks).cast("int")
    pair = lambda other: F.struct(F.col(group), F.least(block, other).alias("x"), F.greatest(block, other).alias("y"))
    return [block.alias("block"), F.transform(F.sequence(F.lit(0), blocks - 1), pair).alias("tasks")]


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates that each vector belongs to.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The
    result has one row per input row: ``vec_id``, ``n_links``, the number of
    other rows at a cosine of at least ``similarity``, ``component_id``, the
    smallest id that a chain of such links reaches, its own included, and
    ``kept``, true where that is its own id. Rows with a null id, and vectors
    that are null, zero, or hold a null or non-finite component, link with
    nothing. A shorter vector counts as filled up with zeros. Equal rows link
    with each other. An empty table gives none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "similar-vectors")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    x = F.col("embedding")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.forall(x, finite) & F.exists(x, lambda c: c != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, x.cast("array<double>")).alias("v"))
    node = F.struct(F.min("vec_id").alias("id"), F.xxhash64("v").alias("mark"))
    one = stored(rows.where("v is not null").groupBy("v").agg(node.alias("node"), F.count("*").alias("copies")), "distinct")
    count, total = one.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()

    keys = stored(one.mapInArrow(_keys, f"node {_NODE}, keys array<long>"), "keys").select("node", F.explode("keys").alias("key"))
    full = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = join_by_size(keys, full, "key", "size", count * TABLES * PROBES)
    members = members.select("node", *_tasks(F.col("size"), F.col("node"), "key")).groupBy("node").agg(F.flatten(F.collect_list("tasks")).alias("tasks"))
    meeting = one.join(members, "node").select("node", "v", F.explode("tasks").alias("task"))
    links = meeting.groupBy("task").applyInArrow(_forest(similarity), f"a {_NODE}, b {_NODE}")

    hung = components(stored(links, "links"))
    groups = stored(hung.unionByName(hung.select(F.col("root").alias("node"), "root").distinct()), "groups")
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    placed = join_by_size(groups, sizes, "root", "size", groups.count())
    placed = placed.select("node", "root", *_tasks(F.col("size"), F.col("node"), "root"))
    compared = one.join(placed, "node").select("node", "v", "copies", "block", F.explode("tasks").alias("task"))
    counts = compared.groupBy("task").applyInArrow(_count_links(similarity), f"node {_NODE}, n long").groupBy("node").agg(F.sum("n").alias("n"))

    found = one.join(groups, "node", "left").join(counts, "node", "left").select(
        "v", "copies", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root.id", "node.id").alias("component_id")
    )
    alone = rows.where("v is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = join_by_size(rows.where("v is not null"), stored(found, "found"), "v", "copies", total)
    return joined.select(*alone.columns).unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates and its group."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
