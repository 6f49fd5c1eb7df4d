"""Merging batches of trips into stored per-cell counts, exactly once.

The stored state is the table of pickups per (start_datetime, zone_id): one
row per cell, never per trip. Each batch is counted on its own (a partial
aggregate before the shuffle), merged into the stored counts by summing per
cell, and committed as a new table version tagged with the last batch of every
stream merged so far. A batch is skipped only if the same stream has brought
it before, so replaying it after a failure (as Structured Streaming does on
restart) never counts it twice, and a new stream, whose ids begin at 0 again,
loses nothing. Late trips simply add to their hour's cell.

Optionally the panel is rebuilt from the stored counts after each batch:
pruning, kept hours, zero-fill and ids all depend on totals over everything
so far, and they read only the cell-sized counts, not the trips. A panel whose
tag differs from that of the counts is behind, and a replay rebuilds it.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.panel import (
    SPARSE_ZONE_THRESHOLD,
    hourly_zone_counts,
    kept_zone_ids,
    trip_zone_hours,
    zero_filled_panel,
)
from demandgrid.session import cut_lineage
from demandgrid.sources.tables import latest_commit, read_table, replace_table

KEYS = ("start_datetime", "zone_id")
PICKUP_COLUMNS = ("pickup_datetime", "pickup_latitude", "pickup_longitude")
#: Batches that a run divides the trip files into at most. Each one rewrites the stored tables.
BATCHES = 4


def merged_batches(spark: SparkSession, counts_path: str) -> dict[str, int]:
    """The newest batch merged into the counts table, by stream."""
    commit = latest_commit(spark, counts_path)
    return json.loads(commit["tag"]) if commit and commit["tag"] else {}


def merge_batch(
    trips: DataFrame,
    batch_id: int,
    counts_path: str,
    panel_path: str | None = None,
    threshold: int = SPARSE_ZONE_THRESHOLD,
    stream: str = "",
) -> bool:
    """Merge one batch of a stream's trips into the stored counts; False if already merged."""
    spark = trips.sparkSession
    merged = merged_batches(spark, counts_path)
    new = batch_id > merged.get(stream, -1)
    if new:
        fresh = hourly_zone_counts(trips)
        if latest_commit(spark, counts_path) is not None:
            fresh = read_table(spark, counts_path).unionByName(fresh)
        counts = fresh.groupBy(*KEYS).agg(F.sum("num_pickups").cast("long").alias("num_pickups"))
        replace_table(counts, counts_path, tag=json.dumps(merged | {stream: int(batch_id)}, sort_keys=True))
    if panel_path is not None:
        panel = latest_commit(spark, panel_path)
        if panel is None or panel["tag"] != latest_commit(spark, counts_path)["tag"]:
            rebuild_panel(spark, counts_path, panel_path, threshold)
    return new


def rebuild_panel(spark: SparkSession, counts_path: str, panel_path: str, threshold: int = SPARSE_ZONE_THRESHOLD) -> None:
    """Replace the panel table with the panel of the stored counts."""
    counts = cut_lineage(read_table(spark, counts_path))
    panel = zero_filled_panel(counts, kept_zone_ids(counts, threshold))
    replace_table(panel, panel_path, tag=latest_commit(spark, counts_path)["tag"])


def stream_counts(
    spark: SparkSession,
    source: str,
    schema,
    counts_path: str,
    checkpoint_path: str,
    panel_path: str | None = None,
    files_per_batch: int | None = None,
):
    """Run a stream over the trip files at ``source`` until no file is left.

    Unless ``files_per_batch`` is given, a batch takes so many files that there
    are at most ``BATCHES`` of them: the stored tables are then rewritten a few
    times, however many files have arrived.

    Each micro-batch is merged with :func:`merge_batch`; the stream's own
    checkpoint at ``checkpoint_path`` records which files each batch read, so
    a restart resumes after the last completed batch. The id that Spark keeps
    in the checkpoint names the stream, so another checkpoint is another one.

    A batch arrives with every column that the stream has read, so the stream
    itself selects the countable trips and their pickup columns.
    """

    def merge(df: DataFrame, batch_id: int) -> None:
        stream = json.loads(spark.read.text(f"{checkpoint_path}/metadata").first()["value"])["id"]
        merge_batch(df, batch_id, counts_path, panel_path, stream=stream)

    if files_per_batch is None:
        files_per_batch = max(1, math.ceil(len(spark.read.schema(schema).parquet(source).inputFiles()) / BATCHES))
    trips = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        trip_zone_hours(trips).select(*PICKUP_COLUMNS).writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
