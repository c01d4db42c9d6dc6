"""Helpers for Spark sessions, intermediate results and concurrent actions.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scratch_dirs: dict[str, str] = {}


class JobError(RuntimeError):
    """Raised when a job is rejected for a reason the user can fix. No data was modified."""


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("tillbook")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    If none is configured, local sessions use a temporary directory and others raise ``JobError``.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise JobError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for persistent output under this application's shared directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate results that is deleted when the application exits."""
    application_dir = _get_application_dir(spark)
    if application_dir not in _scratch_dirs:
        scratch_dir = Folder(spark, application_dir).new_scratch_folder("scratch")
        _scratch_dirs.setdefault(application_dir, scratch_dir)
    return f"{_scratch_dirs[application_dir]}/{prefix}-{uuid.uuid4().hex}"


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/tillbook/{spark.sparkContext.applicationId}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This is more expensive than a checkpoint, but it enables column and partition pruning and gives
    the optimizer accurate size statistics. A small result can then be broadcast in a join without
    first shuffling the other side.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spool")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table to the default parallelism if it has fewer partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so executors are not idle between jobs."""
    inherit_job_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_settings(action), item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
