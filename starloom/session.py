"""Spark session configuration, checkpointing and concurrent execution of independent jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
V = TypeVar("V")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_JOBS = 8
# A task can join and sort this many fact rows in a few hundred MB of memory.
ROWS_PER_TASK = 600_000

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Let AQE choose join strategies from runtime statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Fact tables have few partitions, so a task can write to all of them without sorting first.
    MAX_FILE_WRITERS_SETTING: "8",
    "spark.sql.parquet.compression.codec": "zstd",
    # Jobs share most of their stages, so reuse the generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Settings for unattended batch runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Avoid unnecessary shuffles, sorts and spills when writing large tables.
BULK_SETTINGS = {
    FORCE_SKEW_JOIN_SETTING: "true",
    MAX_FILE_WRITERS_SETTING: RECOMMENDED_SETTINGS[MAX_FILE_WRITERS_SETTING],
    # During a sort, a fact row takes about ten times its shuffle size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` may supply the master."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder shared by all executors"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique working path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so the result is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def bulk_step(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily apply any ``BULK_SETTINGS`` not already set, then clean up shuffle files.

    Spark deletes shuffle files only when the driver garbage-collects the finished plan. A driver
    with spare memory rarely runs GC, so shuffle files would otherwise accumulate across steps.

    ``rows`` is the row count of the largest table. If the session has too few shuffle partitions
    to sort it in memory, the initial partition count is raised: AQE coalesces small partitions
    but does not split uniformly large ones.
    """
    settings = dict(BULK_SETTINGS)
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings[INITIAL_PARTITIONS_SETTING] = str(num_partitions)
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently and return their results keyed by job name.

    The first failure in submission order is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
