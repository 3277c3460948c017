"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark conf key naming the warehouse root; falls back to spark.checkpoint.dir.
WAREHOUSE_CONF = "citypulse.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """All hour buckets, dates and weekdays in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Inside the block, scans give every file a task of its own, however small
    it is: opening a file is counted as a full partition. For files such as
    archives, whose work is not told by their size. The scan must run inside."""
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set by the deployment (``spark.checkpoint.dir``).
    Only a local session without one gets a private folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object store path) before running citypulse jobs"
        )
    local = tempfile.mkdtemp(prefix="citypulse-ckpt-")
    sc.setCheckpointDir(local)
    return local


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables: the configured one, else a folder
    under the session's checkpoint directory."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/citypulse-warehouse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh warehouse folder for one job run that owns its own tables."""
    return f"{warehouse_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
