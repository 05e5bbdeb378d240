"""Deployment settings, loaded from a TOML file.

Local and cluster deployments run the same jobs and differ only in that file. See ``examples/`` for one of each.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans.landing import LandingScope
from tallyhouse.plans.refresh import PartitionConfig, RefreshOptions
from tallyhouse.plans.silver import SILVER_SOURCES
from tallyhouse.quality.checks import Expectation
from tallyhouse.quality.expectations import GATES
from tallyhouse.sources.compaction import TARGET_FILE_BYTES
from tallyhouse.sources.reports import create_report_df


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. Each field corresponds to a key in the settings file.

    ``layers`` overrides the paths of individual layers, which default to ``root``. ``extracts`` maps dataset codes
    to overrides of the published file format, passed to ``Dataset.as_sent``. ``silver_sources`` maps dataset codes
    to payment categories. ``partition_by`` sets the partition columns for ``bronze``, ``silver`` and ``gold``.
    ``gates`` overrides or adds quality gates, and ``risk`` sets ``RiskPolicy`` fields.
    """

    source: str
    root: str
    layers: Mapping[str, str] = field(default_factory=dict)
    datasets: Sequence[str] = tuple(DATASETS)
    program_years: Sequence[int] = ()
    land_in_place: bool = False
    head_records: int | None = None
    extracts: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    keep_undeclared_columns: bool = True
    peers: Sequence[str] = ()
    restrict_to_peers: bool = True
    silver_sources: Mapping[str, str] = field(default_factory=lambda: SILVER_SOURCES)
    partition_by: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cluster_silver: bool = False
    enforce: bool = True
    gates: Mapping[str, Sequence[Expectation]] = field(default_factory=dict)
    compact_tables: bool = True
    gold_file_bytes: int = TARGET_FILE_BYTES
    replace_full_star: bool = False
    risk: Mapping[str, str | float] = field(default_factory=dict)
    spark: Mapping[str, str | int | bool] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file."""
        return cls.of(tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a mapping. Raise on unknown keys or datasets so typos cannot silently alter a run."""
        dataset_codes = {
            code
            for key in ("datasets", "extracts", "silver_sources")
            for code in config.get(key, ())
        }
        unknown_keys = (config.keys() - {setting.name for setting in fields(cls)}) | (
            dataset_codes - DATASETS.keys()
        )
        if unknown_keys:
            raise ValueError(
                f"There are unknown settings or datasets: {sorted(unknown_keys)}"
            )
        return cls(**config)

    def dataset(self, code: str) -> Dataset:
        """Return the dataset definition with this deployment's ``extracts`` overrides applied."""
        return DATASETS[code].as_sent(**self.extracts.get(code, {}))

    @property
    def lakehouse(self) -> Lakehouse:
        return Lakehouse.under(self.root, **self.layers)

    @property
    def scope(self) -> LandingScope:
        return LandingScope(self.datasets, self.program_years)

    @property
    def all_gates(self) -> dict[str, Sequence[Expectation]]:
        return {**GATES, **self.gates}

    def peer_group(self, spark: SparkSession) -> DataFrame | None:
        """Return the peer manufacturers used to filter loads, or None if no filter applies."""
        if not (self.peers and self.restrict_to_peers):
            return None
        return create_report_df(
            spark, [(name,) for name in self.peers], "manufacturer_name string"
        )

    def refresh_options(self, spark: SparkSession) -> RefreshOptions:
        return RefreshOptions(
            enforce=self.enforce,
            gates=self.all_gates,
            scope=self.scope,
            land_in_place=self.land_in_place,
            head_records=self.head_records,
            datasets=[
                self.dataset(code)
                for code in DATASETS
                if code in (*self.datasets, *self.silver_sources)
            ],
            keep_undeclared_columns=self.keep_undeclared_columns,
            peers=self.peer_group(spark),
            silver_sources=self.silver_sources,
            partition_by=PartitionConfig(**self.partition_by),
            cluster_silver=self.cluster_silver,
            compact_tables=self.compact_tables,
            gold_file_bytes=self.gold_file_bytes,
            replace_full_star=self.replace_full_star,
        )
