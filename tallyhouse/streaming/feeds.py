"""Stream new files and bronze rows to a micro-batch handler, with exactly-once processing across restarts.

Spark's checkpoint records which input belongs to each batch. After a restart, the unfinished batch
is replayed under the same name, so a handler only needs to recognise names it has already processed.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.plans.bronze import load_marker_dir, run_of_notice
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.folders import FileFolder
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import short_lived_scratch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one, it
    processes all available input, and the call that starts it blocks until the query terminates.
    """

    interval: str | None = None
    max_files_per_batch: int = 10_000


def start_folder_stream(
    spark: SparkSession,
    path: str,
    checkpoint_path: str,
    handler: Callable[[FileFolder, str], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call ``handler`` with each batch of new files and the batch name. Files must appear atomically."""

    def handle_listing(listing_df: DataFrame, batch_name: str) -> None:
        sizes = {
            posixpath.basename(file.path): file.length for file in listing_df.collect()
        }
        handler(FileFolder(spark, path, sizes), batch_name)

    stream_df = _read_file_stream(
        spark, "binaryFile", _BINARY_FILE_SCHEMA, path, trigger
    ).select("path", "length")
    return _start_query(stream_df, checkpoint_path, handle_listing, trigger)


def start_bronze_stream(
    spark: SparkSession,
    path: str,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call ``handler`` with each batch of new bronze rows and the batch name.

    Tables loaded by this library are tracked by ingest run, so neither a repeated load nor a compaction
    redelivers rows. Any other path is streamed as plain Parquet files.
    """
    table = Table(spark, path)

    def handle_load_markers(markers: FileFolder, batch_name: str) -> None:
        handler(
            table.read().where(
                F.col("_ingest_run_id").isin(*map(run_of_notice, markers.sizes))
            ),
            batch_name,
        )

    if load_marker_dir(table).exists():
        return start_folder_stream(
            spark,
            load_marker_dir(table).path,
            checkpoint_path,
            handle_load_markers,
            trigger,
        )

    # A streaming file source only accepts a single file when it is given as a glob pattern.
    parent_dir, name = posixpath.split(table.path)
    pattern = (
        posixpath.join(parent_dir, f"{{{name}}}")
        if Location(spark, path).is_file()
        else path
    )
    return _start_query(
        _read_file_stream(spark, "parquet", table.read().schema, pattern, trigger),
        checkpoint_path,
        handler,
        trigger,
    )


def _read_file_stream(
    spark: SparkSession,
    file_format: str,
    schema: StructType | str,
    path: str,
    trigger: TriggerConfig,
) -> DataFrame:
    options = {
        "maxFilesPerTrigger": trigger.max_files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.load(path, file_format, schema, **options)


def _start_query(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    metadata_file = Location(stream_df.sparkSession, f"{checkpoint_path}/metadata")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(metadata_file.read_text())["id"]
        with short_lived_scratch(batch_df.sparkSession):
            handler(batch_df, f"{query_id[:8]}-{batch_id}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .trigger(**trigger_options)
        .start(checkpointLocation=checkpoint_path)
    )
    if not trigger.interval:
        query.awaitTermination()
    return query
