"""Headerless CSV export of the panel, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.sources.files import CSV_TIMESTAMP_FORMAT, read_typed
from demandgrid.sources.schemas import PANEL_COLUMNS, PANEL_SCHEMA


def write_panel_csv(panel: DataFrame, path: str, header: bool = False) -> None:
    """Write the panel as comma-separated text: LF line ends, times as
    yyyy-MM-dd HH:mm:ss, integers in plain decimal, one file per partition.

    ``path`` must not exist yet.
    """
    (
        panel.select(*PANEL_COLUMNS)
        .write.mode("errorifexists")
        .option("header", header)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_panel_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a panel CSV folder written by :func:`write_panel_csv`."""
    return read_typed(spark, path, PANEL_SCHEMA, fmt="csv", header=header)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line of the files under ``path`` as ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))
