"""Spark session helpers and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.storage.locations import Location

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load writes one file per day, so it should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Jobs run many small queries with the same expressions, so avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MAX_TASKS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("marketlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        f"{Location(spark, configured_dir)}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def workspace(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager for a temporary subdirectory of the shared directory."""
    return Location(spark, get_shared_dir(spark)).workspace()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def observe_row_count(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation of its `rows` count and `metrics`, set by the next action."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows"), *metrics), observation


class BoundedDataFrame(NamedTuple):
    """A DataFrame (`rows`) with a known upper bound on its row count (`count`)."""

    rows: DataFrame
    count: int


def checkpoint_and_count(df: DataFrame) -> BoundedDataFrame:
    """Checkpoint `df` and count its rows in the same pass."""
    observed_df, observation = observe_row_count(df)
    return BoundedDataFrame(checkpoint(observed_df), observation.get["rows"])


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results once all have finished.

    A small write, such as to a log table, would otherwise leave the cluster idle.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from the data size.

    Uses the shuffle partition count, clamped to between one and `_MAX_TASKS_PER_CORE` tasks per
    core. With dynamic allocation there is no upper limit, since pending tasks trigger scale-up.
    """
    cores = spark.sparkContext.defaultParallelism
    target_tasks = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        target_tasks
        if dynamic_allocation
        else min(target_tasks, _MAX_TASKS_PER_CORE * cores)
    )
