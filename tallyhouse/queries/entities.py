"""Queries for corporate hierarchies and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import entities
from tallyhouse.queries import inputs


def parent_crosswalk_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual spend to parent companies using the manually maintained crosswalk."""
    return entities.aggregate_spend_by_parent(
        inputs.payments(spark, data_dir), _read_crosswalk(spark, data_dir)
    )


def corporate_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manufacturer's ultimate parent at any depth, and report its corporate family's spend."""
    return entities.resolve_corporate_families(
        inputs.payments(spark, data_dir), _read_crosswalk(spark, data_dir)
    )


def crosswalk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest crosswalk entries by fuzzy matching manufacturer names that differ only by a typo."""
    return entities.find_similar_names(inputs.payments(spark, data_dir))


def manufacturer_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster manufacturer names into entities by shared ids, linking name changes and typos."""
    return entities.resolve_manufacturer_entities(inputs.payments(spark, data_dir))


def recipient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipient keys by shared provider identifiers to consolidate spend split across keys."""
    return entities.resolve_recipient_identities(inputs.payments(spark, data_dir))


def _read_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "manufacturer_crosswalk")
