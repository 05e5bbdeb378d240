"""Rebuild a previous run's payments from its original landed files, so that its reported figures can be audited."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tallyhouse.datasets import PAYMENT_DATASETS, Dataset
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans.bronze import load_bronze, utc_now
from tallyhouse.plans.landing import resolve_manifest_files, find_manifest_path
from tallyhouse.plans.silver import (
    SILVER_SOURCES,
    SilverBuildResult,
    bronze_sources,
    build_silver,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import map_concurrently


def replay(
    spark: SparkSession,
    lakehouse: Lakehouse,
    run_id: str,
    target: Lakehouse,
    datasets: Sequence[Dataset] = tuple(PAYMENT_DATASETS.values()),
    silver_sources: Mapping[str, str] = SILVER_SOURCES,
) -> SilverBuildResult:
    """Load the files in the run's manifest into the bronze tables of ``target`` and build its silver payments.

    Does not read the source directory, apply quality gates or modify ``lakehouse``. Raises an error
    if a file is missing or its size or fingerprint no longer matches the manifest.
    """
    for layer in ("bronze", "silver", "quarantine"):
        if (
            len(
                {
                    Location(spark, getattr(layout, layer)).qualified()
                    for layout in (lakehouse, target)
                }
            )
            == 1
        ):
            raise ValueError(
                f"A replay must be written apart from the current tables, but would share {layer}"
            )
    manifest_path = find_manifest_path(spark, lakehouse.landing, run_id)
    if manifest_path is None:
        raise FileNotFoundError(f"Run {run_id} has no manifest in {lakehouse.landing}")
    selected = [dataset for dataset in datasets if dataset.code in silver_sources]
    loaded_at = utc_now()
    files = {
        dataset.code: resolve_manifest_files(
            spark, manifest_path, dataset.code, verify=True
        )
        for dataset in selected
    }

    def load_dataset(dataset: Dataset) -> None:
        load_bronze(
            files[dataset.code],
            dataset,
            target.bronze_table(dataset),
            target.quarantine,
            run_id,
            loaded_at,
        )

    map_concurrently(spark, load_dataset, selected)
    return build_silver(
        spark,
        bronze_sources(target.bronze, selected, silver_sources),
        target.silver_payments,
        run_id,
    )
