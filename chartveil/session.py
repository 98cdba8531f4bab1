"""Spark session configuration, shared storage and concurrent job execution."""

from __future__ import annotations

import math
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, RLock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from chartveil.errors import ConfigurationError

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These only affect skewed joins. Spark detects skew by compressed partition size. Rows of IDs and
# codes compress to a few dozen bytes, so the default thresholds allow millions of rows per task.
SKEW_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}

# The advisory partition size affects every query, so only set it in sessions built for these jobs.
JOB_DEFAULTS = {
    **SKEW_DEFAULTS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Every batch runs the same plans, whose generated code overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task can sort or group this many rows in memory. Smaller inputs are still split over a few tasks.
ROWS_PER_PARTITION = 250_000
FEWEST_ROWS_PER_PARTITION = 2000
SMALL_PARTITION_COUNT = 8

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("chartveil")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    apply_defaults(spark, JOB_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` without overriding values already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def restoring_settings(spark: SparkSession, names: Iterable[str]) -> Iterator[None]:
    """Restore the named settings on exit. Holds a lock, so only one thread enters at a time."""
    with _SETTINGS_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in names}
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartveil-"))
    return sc.getCheckpointDir()


def compute_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count for rows that are more expensive to process than their size suggests."""
    max_tasks = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return min(math.ceil(n_rows / rows_per_task), max_tasks)


def compute_partition_count(n_rows: int) -> int:
    """Return a partition count that bounds the number of rows per task."""
    min_partitions = min(
        math.ceil(n_rows / FEWEST_ROWS_PER_PARTITION), SMALL_PARTITION_COUNT
    )
    return max(math.ceil(n_rows / ROWS_PER_PARTITION), min_partitions, 1)


def send_with_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run ``job`` for each item on ``at_once`` threads, so stragglers don't leave executors idle.

    If a job fails, pending jobs are skipped and the exception is raised once running jobs finish.
    """
    failed = Event()

    def run_job(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return job(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        # Wrap once per item so that each job gets its own copy of the caller's job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
    return [future.result() for future in futures]
