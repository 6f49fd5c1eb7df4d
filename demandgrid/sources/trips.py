"""The raw trip log: typed reading and ingestion with a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandgrid.sources.files import read_typed
from demandgrid.sources.schemas import TRIP_SCHEMA
from demandgrid.sources.tables import read_table, replace_table


def read_trips(spark: SparkSession, paths, fmt: str = "parquet", mode: str = "PERMISSIVE") -> DataFrame:
    """Read trip files with the 14 declared columns and types."""
    return read_typed(spark, paths, TRIP_SCHEMA, fmt=fmt, mode=mode)


def countable(df: DataFrame) -> Column:
    """Rows usable for demand counting: pickup time and position are present."""
    return (
        F.col("pickup_datetime").isNotNull()
        & F.col("pickup_latitude").isNotNull()
        & F.col("pickup_longitude").isNotNull()
    )


@dataclass
class IngestResult:
    """Where an ingestion wrote its tables, and how many rows went where."""

    trips_path: str
    quarantine_path: str
    rows_read: int
    rows_kept: int
    rows_quarantined: int


def ingest_trips(trips: DataFrame, out_path: str) -> IngestResult:
    """Write the typed trip table and a quarantine of rows lacking pickup fields.

    Values pass through unchanged: no trimming, case folding, range check or
    de-duplication. Kept plus quarantined rows equal the input as a multiset.
    """
    ok = countable(trips)
    seen = Observation("trips read")
    replace_table(trips.observe(seen, F.count(F.lit(1)).alias("rows")).where(ok), f"{out_path}/trips")
    replace_table(trips.where(~ok), f"{out_path}/quarantine")
    spark = trips.sparkSession
    kept = read_table(spark, f"{out_path}/trips").count()
    quarantined = read_table(spark, f"{out_path}/quarantine").count()
    return IngestResult(f"{out_path}/trips", f"{out_path}/quarantine", seen.get["rows"], kept, quarantined)
