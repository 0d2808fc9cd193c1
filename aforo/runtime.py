"""Session helpers for jobs: size limits, shared scratch space and concurrency."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_BYTES = "spark.aforo.broadcastBytes"
ROWS_PER_TASK = "spark.aforo.rowsPerTask"
STATE_PARTITIONS = "spark.aforo.statePartitions"
RETAINED_RELEASES = "spark.aforo.keptReleases"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a large shuffle."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream's running totals."""
    return int(spark.conf.get(STATE_PARTITIONS, "4"))


def get_retained_releases(spark: SparkSession) -> int:
    """Return how many releases a running stream retains in addition to the latest."""
    return int(spark.conf.get(RETAINED_RELEASES, "100"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which all executors must share.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aforo-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/aforo-{uuid.uuid4().hex}"


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with an independent copy of the configuration of ``spark``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before returning or raising, so no write is left running after a failure.
    """
    # Initialize up front so that concurrent actions cannot create separate temporary directories.
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
