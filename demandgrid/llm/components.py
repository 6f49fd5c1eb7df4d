"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b) that is not its component's smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones,
    under the smallest node it knows (large-star and small-star), until only
    stars are left. A round's links are written to the shared work folder.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    state = None
    for n in range(100):
        edges.write.parquet(f"{folder}/{n}")
        edges = spark.read.parquet(f"{folder}/{n}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == state:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.unionByName(least.withColumnRenamed("least", "root")).distinct()
    raise RuntimeError("components did not settle in 100 rounds")
