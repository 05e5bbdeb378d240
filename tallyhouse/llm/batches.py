"""Helpers for running vectorized code in Spark tasks on Arrow chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.shipping import ship_library

# Intermediate arrays use tens of bytes per byte of text, so a task processes about this much at a time.
CHUNK_BYTES = 2**20

# Spark's default 64 MB batch is held in memory several times, in the JVM and in each of a task's Python workers.
_BATCH_BYTES = 7 * CHUNK_BYTES
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task aggregates and flushes its buffered counts when they reach this size.
_PENDING_COUNT_BYTES = 16 * CHUNK_BYTES


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns."""
    temp_col = temp_column_name()
    # A generator ensures the struct is evaluated once; Spark would inline a projection into each filter on it.
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct_expr)))
    return struct_df.withColumns(
        {
            name: struct_df[temp_col][name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def chunked_udf(
    spark: SparkSession,
    func: Callable[..., Any],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of at most ``chunk_bytes``, or on a single oversized row.

    ``func`` returns one value per row or, if ``return_type`` is a struct, one such sequence per field.
    """
    _configure_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(result: Any) -> pa.Array:
        if pa.types.is_struct(arrow_type):
            return _to_record_batch(result, pa.schema(arrow_type)).to_struct_array()
        return _to_arrow_array(result, arrow_type)

    def apply_in_chunks(*columns):
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [
                cast_result(func(*chunk.columns))
                for chunk in split_batch(batch, chunk_bytes)
            ]
        )

    return F.arrow_udf(apply_in_chunks, spark_type)


def aggregate_counts(
    df: DataFrame,
    count_func: Callable[..., Sequence],
    key_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the columns in ``key_schema`` and the total ``count`` for each key.

    ``count_func`` takes a chunk's columns and returns the key columns and a count column. Counts are
    pre-aggregated across chunks in Python before being sent to the JVM.
    """
    _configure_session(df.sparkSession)
    spark_schema = DataType.fromDDL(f"{key_schema}, count long")
    schema = to_arrow_schema(spark_schema)
    key_cols = spark_schema.names[:-1]

    def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(partial_counts, schema)
            .group_by(key_cols, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select([*key_cols, "count_sum"])
            .rename_columns(schema.names)
            .to_batches()
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, chunk_bytes)
        ):
            pending.append(_to_record_batch(count_func(*chunk.columns), schema))
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= _PENDING_COUNT_BYTES:
                yield from sum_counts(pending)
                pending, pending_bytes = [], 0
        yield from sum_counts(pending)

    return (
        df.mapInArrow(count_batches, spark_schema)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"))
    )


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits in ``chunk_bytes`` or is a single row, preserving order."""
    if len(batch) <= 1 or batch.nbytes <= chunk_bytes:
        yield batch
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2), chunk_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), chunk_bytes)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and reduce the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(values, data_type)
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
