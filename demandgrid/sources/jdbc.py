"""Reading and writing panel tables in a relational database over JDBC.

Reads are split into parallel id ranges: Spark issues one query per
partition (``WHERE id >= lo AND id < hi``), so a large table streams into
many tasks instead of one connection. The id range comes from one small
``min``/``max`` query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str = "id", properties: dict | None = None):
    """(min, max) of ``id_column`` in ``table``."""
    query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str = "id",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel id ranges."""
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, id_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, int(num_partitions)),
        properties=props,
    )


def write_table_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write ``df`` to ``table`` (``mode`` as in DataFrameWriter.jdbc)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
