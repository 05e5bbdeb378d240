"""Shared scratch space for intermediate tables, and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import atexit
import operator
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_temp_tables: ContextVar[list[str] | None] = ContextVar(
    "short_lived_tables", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under a per-application directory, which can be cleaned up as a whole."""
    return f"{shared_root(spark)}/tallyhouse-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and read it back.

    The result survives executor loss, has a truncated lineage, and provides accurate size
    statistics for Spark's broadcast join decisions.
    """
    spark = frame.sparkSession
    path = make_temp_path(spark, purpose)
    frame.write.parquet(path)
    if (temp_paths := _temp_tables.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_measure(
    frame: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        purpose,
    )
    return materialized_df, observation.get


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized inside the block. Their DataFrames must not be used afterwards."""
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order once all have finished."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, operator.call, jobs)
