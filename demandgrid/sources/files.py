"""Reading a table in Parquet or CSV with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Text layout of timestamps in CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_typed(
    spark: SparkSession,
    paths,
    schema: StructType,
    fmt: str = "parquet",
    header: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read ``paths`` (a path, a glob or a list) with a declared schema.

    Parquet columns bind by name. CSV columns bind by position; unparsable
    fields become null (``mode='PERMISSIVE'``) or fail the read
    (``mode='FAILFAST'``). CRLF line ends and numbers such as ``.70`` are read
    as expected.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(*paths)
    if fmt == "csv":
        return (
            reader.option("header", header)
            .option("mode", mode)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .csv(list(paths))
        )
    raise ValueError(f"unsupported format {fmt!r}")
