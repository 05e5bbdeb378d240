"""SparkSession creation and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Stages share most of their generated code, but it does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression requires JVM calls, which add up on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A payment row is about 20x larger in memory than in Parquet. Splits of this size can be sorted without spilling.
SPLIT_BYTES = 16 * 1024**2
_SPARK_DEFAULT_SPLIT_BYTES = 128 * 1024**2


def use_small_splits(spark: SparkSession) -> None:
    """Set the input split size to ``SPLIT_BYTES`` unless the session already has a non-default value."""
    if spark._jconf.filesMaxPartitionBytes() == _SPARK_DEFAULT_SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str | int | bool] | None = None
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
