"""Dense, ordered row ids without a window over all rows in one partition.

:func:`ids_by_hour` suits tables with a time and a number to sort by, and keeps
no copy of the rows; :func:`dense_row_ids` takes any sort key.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key, sorted inside each
partition and materialised in the shared checkpoint folder, which fixes each
row's partition and position. A table with one count per partition (as many
rows as partitions, not data) then gives each partition its starting offset.
A tie-breaker taken from the input position joins the range key, so a single
key value holding a large share of rows still spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.session import cut_lineage

#: Neighbouring zone ids that are numbered together within an hour.
ZONES_PER_BLOCK = 1024


def dense_row_ids(
    df: DataFrame,
    order_cols: list[str],
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in the order of ``order_cols``.

    Rows equal in all of ``order_cols`` get distinct ids in an unspecified
    order. The result is materialised, so later actions see the same ids.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order_cols) + ["_tie"]
    staged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
    )
    staged = cut_lineage(staged)
    located = staged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition, so it is broadcast safely.
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_offset", "_tie")
    )


def ids_by_hour(df: DataFrame, hour: str, zone: str, order_cols: list[str] | None = None, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N by ``hour``, ``zone`` and ``order_cols``, nulls first.

    Rows are numbered within blocks of an hour and ``ZONES_PER_BLOCK``
    neighbouring zone ids, which start where the rows of all earlier blocks end.
    Only the counts of blocks are summed in order, so the rows are shuffled once
    and no copy of them is kept. ``order_cols`` must tell apart all rows that
    differ, or their ids may change when the result is computed again.
    """
    block = F.floor(F.col(zone) / ZONES_PER_BLOCK)
    sizes = df.groupBy(F.col(hour).alias("_hour"), block.alias("_zones")).agg(F.count("*").alias("_n"))
    hours = sizes.groupBy("_hour").agg(F.sum("_n").alias("_all"))
    # One row for each hour of the calendar, however many rows the table has.
    hours = hours.select(F.col("_hour").alias("_of"), (F.sum("_all").over(Window.orderBy("_hour")) - F.col("_all")).alias("_earlier"))
    within = F.sum("_n").over(Window.partitionBy("_hour").orderBy("_zones")) - F.col("_n")
    starts = sizes.withColumn("_within", within).join(hours, F.col("_hour").eqNullSafe(F.col("_of")))
    starts = starts.select("_hour", "_zones", (F.col("_earlier") + F.col("_within")).alias("_start"))
    place = F.row_number().over(Window.partitionBy(hour, "_block").orderBy(zone, *(order_cols or [])))
    rows = df.withColumn("_block", block).withColumn("_place", place)
    found = rows.join(starts, F.col(hour).eqNullSafe(F.col("_hour")) & F.col("_block").eqNullSafe(F.col("_zones")))
    return found.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_place")).alias(id_col))
