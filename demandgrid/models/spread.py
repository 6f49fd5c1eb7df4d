"""Least squares on feature patterns that stay on the executors.

The solver needs the normal equations only as products with a vector. Each
step sends the current vector to the tasks, every task adds up its patterns'
share by token, and Spark sums the shares, so only vectors with one entry for
each token meet on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.models.linear import solve_normal_equations
from demandgrid.session import cut_lineage, ship_package


def fit_spread_least_squares(rows: DataFrame, size: int, indices: str = "indices", label: str = "num_pickups") -> np.ndarray:
    """The weights that ``fit_least_squares`` finds (tokens, intercept, padding), for any number of patterns.

    ``rows`` hold the vocabulary indices of their tokens; ``size`` is the vocabulary's.
    """
    spark = rows.sparkSession
    ship_package(spark)
    slots = F.concat(indices, F.array(F.lit(size))).alias("slots")  # the intercept is a token of every row
    grouped = rows.groupBy(slots).agg(F.count("*").alias("n"), F.sum(F.col(label).cast("double")).alias("total"))
    patterns = cut_lineage(grouped)

    def vector(sums: DataFrame, column: str) -> np.ndarray:
        found, out = sums.select("slot", column).toPandas(), np.zeros(size + 2)
        out[found["slot"]] = found[column]
        return out

    by_slot = patterns.select(F.explode("slots").alias("slot"), "n", "total").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def product(weights: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(weights)

        def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(shared.value))
            for batch in batches:
                if batch.num_rows:
                    flat, sizes = batch["slots"].flatten().to_numpy(), np.diff(batch["slots"].offsets.to_numpy())
                    # No pattern is empty, since each has the intercept.
                    fitted = np.add.reduceat(shared.value[flat], np.cumsum(sizes) - sizes)
                    sums += np.bincount(flat, np.repeat(fitted * batch["n"].to_numpy(), sizes), len(sums))
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["slot", "part"])

        shares = patterns.select("slots", "n").mapInArrow(share, "slot long, part double")
        try:
            return vector(shares.groupBy("slot").agg(F.sum("part").alias("part")), "part")
        finally:
            shared.unpersist()

    return solve_normal_equations(vector(by_slot, "total"), vector(by_slot, "n"), product)
