"""Spark session configuration, shared scratch storage and job execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load reuses the same few hundred codegen cache entries for every date.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which defaults to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_dir(rows.sparkSession)
    # toDF assigns new expression IDs, so joining the result to its input is unambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet: more setup than ``checkpoint``, but much faster to reread.

    Use this for iterative self-joins. A checkpoint retains Spark's size estimate, which each
    self-join squares until computing it takes minutes. Parquet scans use the actual file size.
    """
    path = scratch_dir(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark jobs to a thread pool, and wait for all jobs on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )


def wait_for(futures: Iterable[Future]) -> None:
    """Wait for each future in order, raising the first exception encountered."""
    for future in futures:
        future.result()


def map_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item concurrently so small Spark jobs don't leave executors idle.

    All jobs run to completion before the first exception is raised.
    """
    with job_pool(spark) as submit:
        futures = {item: submit(func, item) for item in items}
    return {item: future.result() for item, future in futures.items()}


def run_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run ``steps`` concurrently with ``map_parallel`` and return their results in order."""
    return list(map_parallel(spark, lambda step: step(), steps).values())


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize large column expressions. Unlike ``cache``, block other threads during a build."""
    cached_build, lock = cache(build), Lock()

    @wraps(build)
    def wrapper(*args) -> Result:
        with lock:
            return cached_build(*args)

    return wrapper


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, such as job metrics."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)
