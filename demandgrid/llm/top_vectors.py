"""Exact top-k search by inner product.

Vectors are turned by the singular vectors of the whole set, which move most
of their length into the first components, and handled from the longest to the
shortest. For a query the product over the first components is a partial sum,
and by Cauchy-Schwarz the rest adds at most the product of the remaining
lengths; vectors that cannot reach the query's k-th best score so far are
passed over. What is left is scored in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.llm.batches import lists
from demandgrid.session import run_folder, ship_package

#: Vectors and queries in a block, vectors scored at once, and components in a partial sum.
BLOCK, QUERIES, STEP, HEAD = 8192, 512, 512, 16
#: Components are whole multiples of one in so many.
SCALE = 256
#: Every row whose id is divisible by this is a query in the registered search.
EVERY = 50


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v, length): components as whole numbers; vectors that are null or hold null, NaN or infinity are left out."""
    x = F.col("embedding")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(x, finite))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")).withColumn("length", length)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, strongest first, from sums of products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch["v"], width).astype(np.float64)
            total += m.T @ m
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "x": total.ravel()})

    cells = vectors.select("v").mapInArrow(products, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).collect()
    gram = np.zeros(width * width)
    for cell, x in cells:
        gram[cell] = x
    gram = np.nan_to_num(gram.reshape(width, width), posinf=0.0)
    return np.linalg.eigh(gram + gram.T)[1][:, ::-1]


def best_in_block(vectors, ids, queries, floor, turn, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, score) of each query's k best in a block sorted by length, downwards.

    ``floor`` holds scores that a query's k best are known to reach.
    """
    v, q = vectors.astype(np.float64), queries.astype(np.float64)
    long_v, long_q = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
    exact = long_v.max(initial=0) * long_q.max(initial=0) < 2.0**52
    v_turned, q_turned = v @ turn, q @ turn
    v_rest, q_rest = np.linalg.norm(v_turned[:, HEAD:], axis=1), np.linalg.norm(q_turned[:, HEAD:], axis=1)
    floor = floor.astype(np.float64)
    best = np.full((len(q), k), -np.inf)
    found = [(np.zeros(0, np.int64),) * 3]
    for a in range(0, len(v), STEP):
        part = slice(a, a + STEP)
        slack = 1e-9 * (1 + long_q * long_v[a])
        open_q = np.flatnonzero(long_q * long_v[a] + slack >= floor)
        if not len(open_q):
            break  # all further vectors are shorter
        bound = q_turned[open_q, :HEAD] @ v_turned[part, :HEAD].T + np.outer(q_rest[open_q], v_rest[part]) + slack[open_q, None]
        may = bound >= floor[open_q, None]
        rows, columns = np.flatnonzero(may.any(axis=1)), np.flatnonzero(may.any(axis=0))
        if not len(rows):
            continue
        at = open_q[rows]
        score = (q[at] @ v[part][columns].T).astype(np.int64) if exact else queries[at] @ vectors[part][columns].T
        top = np.concatenate([best[at], score], axis=1)
        best[at] = -np.sort(-top, axis=1)[:, :k] if top.shape[1] <= 2 * k else np.partition(top, -k, axis=1)[:, -k:]
        floor[at] = np.maximum(floor[at], best[at].min(axis=1))
        i, j = np.nonzero(score >= floor[at, None])
        found.append((at[i], ids[part][columns[j]], score[i, j]))
    query, vec_id, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], vec_id[keep], score[keep]


def _blocks(size: int, width: int):
    """mapInArrow function: rows in order to blocks, with ids and vectors as lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                one = lambda x: lists(x, np.array([0, len(x)]))
                columns = {"ids": one(part["vec_id"].to_numpy()), "v": one(_matrix(part["v"], width).ravel())}
                yield pa.RecordBatch.from_pydict({"part": part["part"].slice(0, 1)} | columns)

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Ties go to the smaller id. ``queries`` holds rows of ``vectors``, and a
    query's own row is no candidate; a repeated row is another one. Rows with a
    null id, a null vector, or a null or non-finite component take no part; a
    shorter vector counts as filled up with zeros. With fewer than k
    candidates all are returned; an empty table gives none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "top-vectors")
    whole_vectors(vectors).write.parquet(f"{folder}/vectors")
    all_rows = spark.read.parquet(f"{folder}/vectors")
    count, width = all_rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    turn = rotation(all_rows, width) if count and width else np.zeros((width, width))
    n = -(-count // BLOCK) or 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    asked = whole_vectors(queries).withColumn("v", filled).groupBy("vec_id", "v").agg(F.count("*").alias("copies"))
    block = "part int, ids array<long>, v array<long>"
    by_length = (
        all_rows.repartitionByRange(n, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
        .withColumn("part", F.spark_partition_id()).mapInArrow(_blocks(BLOCK, width), block)
    )
    # Only lengths are sorted, so that each task sends the driver a few numbers instead of vectors.
    least = min((r["length"] for r in all_rows.select("length").orderBy(F.desc("length")).limit(STEP).collect()), default=0.0)
    longest = all_rows.where(F.col("length") >= least).select("vec_id", "v").limit(STEP).toPandas()
    first = np.zeros((len(longest), width), np.int64)
    for i, v in enumerate(longest["v"]):
        first[i, : len(v)] = v
    shared = spark.sparkContext.broadcast((turn, first, longest["vec_id"].to_numpy(np.int64)))
    parts = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    query_blocks = asked.withColumn("part", F.lit(0)).mapInArrow(_blocks(QUERIES, width), block)
    # The queries are repeated for every part: together they are too large to pass through the driver as a broadcast.
    pairs = query_blocks.select(parts.alias("part"), F.col("ids").alias("query_ids"), F.col("v").alias("q")).join(by_length.hint("merge"), "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, first, first_ids = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, q, ids, v = (batch[c].slice(row, 1).flatten().to_numpy() for c in ("query_ids", "q", "ids", "v"))
                q, v = q.reshape(len(query_ids), width), v.reshape(len(ids), width)
                # One more than k, since the query's own row is among them. The longest vectors set the first floor.
                known = best_in_block(first, first_ids, q, np.full(len(q), -np.inf), turn, k + 1)
                floor = np.full(len(q), -np.inf)
                full = np.bincount(known[0], minlength=len(q)) == k + 1
                floor[full] = np.minimum.reduceat(known[2], np.flatnonzero(np.append(True, np.diff(known[0]) > 0)))[full] if full.any() else 0
                i, vec_id, score = best_in_block(v, ids, q, floor, turn, k + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[i]), lists(q[i].ravel(), np.arange(len(i) + 1) * width), pa.array(vec_id), pa.array(score)],
                    ["query_id", "q", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, q array<long>, vec_id long, score long")
    best = Window.partitionBy("query_id", "q").orderBy(F.desc("score"), "vec_id")
    square = F.aggregate("q", F.lit(0).cast("long"), lambda s, c: s + c * c)
    own = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == square)
    ranked = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
    # The first entry that equals the query itself is its own row.
    before = Window.partitionBy("query_id", "q").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("own", F.sum(own.cast("int")).over(before)).where(~own | (F.col("own") > 1))
    ranked = ranked.withColumn("rank", F.col("at") - F.when(F.col("own") > 0, 1).otherwise(0)).where(F.col("rank") <= k)
    copies = asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), "copies")
    repeated = ranked.join(copies, ["query_id", "q"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all the others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
