"""Session helpers: shared working folders and reading named tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Jobs that cut lineage or write intermediate tables put them here, so they survive the
    loss of an executor. The folder comes from ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, never a machine-local path.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is reachable by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def disk_released(spark: SparkSession, every: float = 3.0) -> Iterator[None]:
    """While a long job runs, and once at its end, free the disk of steps that are no longer needed.

    Spark deletes their shuffle files only after the driver's JVM has collected its garbage. With
    memory to spare that is rare, so an iterative job fills the disks. Here it happens every
    ``every`` seconds.
    """
    over = threading.Event()

    def collect() -> None:
        while not over.wait(every):
            spark.sparkContext._jvm.System.gc()

    collector = threading.Thread(target=collect, daemon=True)
    collector.start()
    try:
        yield
    finally:
        over.set()
        collector.join()
        spark.sparkContext._jvm.System.gc()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
