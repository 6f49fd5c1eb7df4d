"""Zone-hour count exports from an upstream system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.calendar import month_label
from demandgrid.sources.files import read_typed
from demandgrid.sources.schemas import COUNTS_SCHEMA


def read_export(spark: SparkSession, paths, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Read (start_datetime, zone_id, num_pickups) rows with the declared schema."""
    return read_typed(spark, paths, COUNTS_SCHEMA, fmt=fmt, header=header)


def usable_counts(export: DataFrame) -> DataFrame:
    """Rows with a count; rows with a null count belong in a quarantine."""
    return export.where(F.col("num_pickups").isNotNull())


def null_counts(export: DataFrame) -> DataFrame:
    """The quarantined rows: those with a null count."""
    return export.where(F.col("num_pickups").isNull())


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month`` as 'yyyy-MM' of start_datetime."""
    return df.withColumn("month", month_label(F.col("start_datetime")))


def export_conflicts(export: DataFrame) -> DataFrame:
    """Every (start_datetime, zone_id) cell reported more than once.

    Counts reports, null reports and distinct non-null counts per cell in one
    aggregation; ``conflicting`` marks cells whose reports disagree.
    """
    n = F.col("num_pickups")
    return (
        export.groupBy("start_datetime", "zone_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(n.isNull()).alias("null_reports"),
            F.count_distinct(n).alias("distinct_counts"),
            F.min(n).alias("min_count"),
            F.max(n).alias("max_count"),
        )
        .where(F.col("reports") > 1)
        .withColumn("conflicting", F.col("distinct_counts") > 1)
    )


def zone_pickup_quantiles(export: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly pickups per zone.

    Uses Spark's mergeable quantile sketch, so each zone's values are
    summarised map-side and only sketches are shuffled; a zone holding a large
    share of rows costs no more than its sketch. With the default accuracy the
    rank error is at most n / 10,000, inside the 1% rank tolerance.
    """
    n = F.col("num_pickups")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (
        usable_counts(export)
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "zone_id",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
