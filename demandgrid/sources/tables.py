"""Stored tables with atomic replacement and per-partition replacement.

A table is a folder of immutable Parquet versions plus an append-only commit
log (``_commits``, JSON). A write lands in a new version folder first; only
after Spark has committed the data does a one-row record naming that version
get appended to the log. Readers take the newest committed version, so they
never see a half-written table, a failed write never becomes visible, and a
rerun of the same write simply commits an identical newer version. Nothing is
deleted: earlier versions stay readable until the owner removes them.

Two layouts are supported:

* snapshot tables, replaced as a whole (:func:`replace_table`), optionally
  partitioned inside each version;
* partitioned tables whose partitions are replaced one at a time
  (:func:`replace_partition`), e.g. one month of an export. Re-appending a
  partition that is already stored replaces it instead of adding it again.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WHOLE_TABLE = "*"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("partition_by", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)


def _new_version() -> str:
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _append_commit(spark: SparkSession, path: str, record: dict) -> None:
    row = tuple(record.get(f.name) for f in _COMMIT_SCHEMA.fields)
    spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/_commits")


def commits(spark: SparkSession, path: str) -> list[dict]:
    """All commit records of the table at ``path``, oldest first (empty if none)."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(f"{path}/_commits").collect()
    except Exception as exc:  # the log does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return sorted((r.asDict() for r in rows), key=lambda r: r["version"])


def replace_table(df: DataFrame, path: str, partition_by: str | None = None, tag: str | None = None) -> str:
    """Atomically replace the table at ``path`` with ``df``; return the version.

    ``tag`` is stored with the commit, e.g. to record which input batch the
    version includes (see :func:`latest_commit`).
    """
    version = _new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/{version}")
    rows = df.sparkSession.read.parquet(f"{path}/{version}").count()
    _append_commit(
        df.sparkSession,
        path,
        {"version": version, "scope": WHOLE_TABLE, "schema": df.schema.json(), "partition_by": partition_by, "rows": rows, "tag": tag},
    )
    return version


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """The newest whole-table commit record at ``path``, or None."""
    log = [c for c in commits(spark, path) if c["scope"] == WHOLE_TABLE]
    return log[-1] if log else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed snapshot of the table at ``path``."""
    log = [c for c in commits(spark, path) if c["scope"] == WHOLE_TABLE]
    if not log:
        raise FileNotFoundError(f"no committed table at {path}")
    last = log[-1]
    schema = T.StructType.fromJson(json.loads(last["schema"]))
    return spark.read.schema(schema).parquet(f"{path}/{last['version']}")


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> str:
    """Replace one partition (``column = value``) of the table at ``path``.

    ``df`` must hold only rows of that partition, with ``column`` among its
    columns. Other partitions are left untouched, and writing a partition
    again replaces it, so a rerun after a stop cannot duplicate it.
    """
    version = _new_version()
    target = f"{path}/{column}={value}/{version}"
    df.write.mode("errorifexists").parquet(target)
    rows = df.sparkSession.read.parquet(target).count()
    _append_commit(
        df.sparkSession,
        path,
        {"version": version, "scope": f"{column}={value}", "schema": df.schema.json(), "partition_by": column, "rows": rows},
    )
    return version


def stored_partitions(spark: SparkSession, path: str) -> dict[str, dict]:
    """Newest commit record of every stored partition, keyed by ``column=value``."""
    latest: dict[str, dict] = {}
    for c in commits(spark, path):
        if c["scope"] != WHOLE_TABLE:
            latest[c["scope"]] = c
    return latest


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Union of the newest committed version of every partition at ``path``."""
    latest = stored_partitions(spark, path)
    if not latest:
        raise FileNotFoundError(f"no committed partition at {path}")
    records = [latest[k] for k in sorted(latest)]
    schema = T.StructType.fromJson(json.loads(records[-1]["schema"]))
    paths = [f"{path}/{r['scope']}/{r['version']}" for r in records]
    return spark.read.schema(schema).parquet(*paths)
