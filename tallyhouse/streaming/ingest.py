"""Ingest extracts into bronze as they arrive in the landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.datasets import GENERAL, RESEARCH, Dataset
from tallyhouse.plans.bronze import PARTITION_BY, load_bronze
from tallyhouse.plans.landing import LandingScope
from tallyhouse.sources.folders import FileFolder
from tallyhouse.streaming.feeds import TriggerConfig, start_folder_stream
from tallyhouse.workspace import map_concurrently


def stream_into_bronze(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: TriggerConfig = TriggerConfig(),
    datasets: Sequence[Dataset] = (GENERAL, RESEARCH),
    partition_by: Sequence[str] = PARTITION_BY,
) -> StreamingQuery:
    """Append each conforming file to its bronze table exactly once, and ignore all other files.

    Each micro-batch runs as a regular load with the batch name as its run id. Replays are therefore
    idempotent: a replayed batch overwrites its own quarantine output and appends no duplicates.
    """

    def load_batch(new_files: FileFolder, batch_name: str) -> None:
        def load_dataset(dataset: Dataset) -> None:
            files = new_files.where(LandingScope([dataset.code]).covers())
            table_path = f"{bronze_path}/{dataset.table}"
            if files.sizes:
                load_bronze(
                    files,
                    dataset,
                    table_path,
                    quarantine_path,
                    batch_name,
                    append=True,
                    partition_by=partition_by,
                )

        map_concurrently(spark, load_dataset, datasets)

    return start_folder_stream(
        spark, landing_path, checkpoint_path, load_batch, trigger
    )
