"""Session helpers: the shared work folder, lineage cuts and size-checked joins."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest row count a side may have to be broadcast by :func:`join_small`.
BROADCAST_ROW_LIMIT = 2_000_000

_SHIPPED: set = set()
#: Jobs may start from several threads, and the archive may be added once only.
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Jobs that run Python inside tasks (``mapInPandas``) call this once per
    SparkContext; the package is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        key = sc.applicationId
        if key in _SHIPPED:
            return
        # Launched with --py-files (or spark.submit.pyFiles) naming the package: nothing to add.
        shipped = [f for f in spark.conf.get("spark.submit.pyFiles", "").split(",") if "demandgrid" in f]
        if shipped:
            _SHIPPED.add(key)
            return
        # The archive is built on the driver and served to executors by Spark,
        # as spark-submit does with --py-files; executors never read that folder.
        package_dir = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="demandgrid-pyfiles-")
        archive = shutil.make_archive(
            os.path.join(folder, "demandgrid"), "zip", root_dir=os.path.dirname(package_dir), base_dir="demandgrid"
        )
        sc.addPyFile(archive)
        _SHIPPED.add(key)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path (HDFS, S3, ...), set by
    whoever runs the cluster. In local mode, when nothing is configured, a fresh
    temporary folder is used, since local mode runs on a single machine anyway.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write their tables "
            "and checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="demandgrid-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root, unique to this run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/demandgrid-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    The result survives executor loss (it is read back from the shared folder)
    and keeps its partitioning and in-partition order, which
    :func:`demandgrid.operators.ids.dense_row_ids` relies on.
    """
    work_root(df.sparkSession)
    # Writing a checkpoint recomputes its input unless it is cached first.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join with ``small`` broadcast only if its row count is within ``limit``.

    Beyond the limit the join falls back to a shuffle join chosen by Spark.
    The count runs on the small side only.
    """
    if small.count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
