"""Entity resolution for name variants, corporate hierarchies and identities split across multiple keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import PERSON_PREFIX, PROVIDER_PREFIX, recipient_key
from tallyhouse.functions.money import total
from tallyhouse.functions.text import blank_to_null, normalize_company
from tallyhouse.operators.graphs import find_hierarchy_roots, find_linked_groups
from tallyhouse.operators.joins import (
    semi_join,
    lookup,
    materialize_with_join_hint,
    with_group_aggregates,
)
from tallyhouse.operators.similarity import find_fuzzy_matches
from tallyhouse.plans.star import manufacturer_key
from tallyhouse.workspace import materialize


def count_recipient_id_combinations(versions: DataFrame) -> DataFrame:
    """Count cleansed rows per combination of recipient ids, and add the derived recipient key."""
    id_columns = ["recipient_profile_id", "teaching_hospital_id", "recipient_npi"]
    return versions.groupBy(id_columns).agg(
        recipient_key(*id_columns).alias("recipient_key"),
        F.count("*").alias("versions"),
    )


def get_name_variants(versions: DataFrame) -> DataFrame:
    """Return each reported manufacturer name, its normalized form and the number of variants sharing that form."""
    names = versions.groupBy("manufacturer_name").agg(
        normalize_company("manufacturer_name").alias("manufacturer_name_norm"),
        F.count("*").alias("versions"),
    )
    return with_group_aggregates(
        names, ["manufacturer_name_norm"], F.count("*").alias("spellings")
    )


def get_parent_links(crosswalk: DataFrame) -> DataFrame:
    """Return one ``node`` to ``parent`` edge per normalized name, using the latest complete crosswalk entry."""
    entries = crosswalk.select(
        normalize_company("manufacturer_name").alias("node"),
        normalize_company("parent_name").alias("parent"),
        "entry_id",
    )
    return (
        entries.dropna()
        .groupBy("node")
        .agg(F.max_by("parent", "entry_id").alias("parent"))
    )


def aggregate_spend_by_parent(payments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Roll up yearly spend to each manufacturer's direct parent, or to the manufacturer itself if it has none."""
    manufacturer_spend = payments.groupBy(
        F.col("manufacturer_name_norm").alias("node"), "program_year"
    ).agg(F.count("*").alias("own_payments"), total().alias("own_usd"))
    with_parent = lookup(manufacturer_spend, get_parent_links(crosswalk), ["node"])
    return with_parent.groupBy(
        F.coalesce("parent", "node").alias("parent_key"), "program_year"
    ).agg(
        F.count("node").alias("entities"),
        F.sum("own_payments").alias("payments"),
        F.sum(F.nvl2("parent", "own_payments", F.lit(0))).alias("mapped_payments"),
        total("own_usd").alias("total_usd"),
    )


def resolve_corporate_families(payments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each manufacturer's ultimate parent, its own spend and its corporate family's total spend."""
    manufacturer_spend = (
        payments.groupBy(manufacturer_key()).agg(total().alias("total_usd")).dropna()
    )
    roots = find_hierarchy_roots(get_parent_links(crosswalk)).withColumnRenamed(
        "node", "manufacturer_key"
    )
    members = lookup(manufacturer_spend, roots, ["manufacturer_key"]).select(
        "manufacturer_key",
        F.coalesce("root", "manufacturer_key").alias("root_key"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("reaches_cycle", F.lit(False)).alias("reaches_cycle"),
        "total_usd",
    )
    return with_group_aggregates(
        members, ["root_key"], total("total_usd").alias("family_usd")
    )


def find_similar_names(payments: DataFrame) -> DataFrame:
    """Return manufacturer name pairs within edit distance 2, with payment counts and whether they share an id."""
    name_usage = materialize(_count_name_usage(payments), "name-uses")
    names = name_usage.groupBy("manufacturer_key").agg(
        F.sum("payments").alias("payments")
    )
    fuzzy_matches = find_fuzzy_matches(
        names.select("manufacturer_key").toDF("text")
    ).toDF("name_a", "name_b", "distance")
    pairs = materialize(fuzzy_matches, "near-names")

    ids = name_usage.select("manufacturer_key", "manufacturer_id").dropna()
    name_a_ids = pairs.join(ids.toDF("name_a", "id"), "name_a")
    shared_id_pairs = (
        semi_join(name_a_ids, ids.toDF("name_b", "id"), ["name_b", "id"])
        .select("name_a", "name_b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, names.toDF(f"name_{side}", f"payments_{side}"), [f"name_{side}"]
        )
    flagged = lookup(
        pairs,
        shared_id_pairs.withColumn("shares_id", F.lit(True)),
        ["name_a", "name_b"],
    )
    return flagged.fillna({"shares_id": False})


def resolve_manufacturer_entities(payments: DataFrame) -> DataFrame:
    """Cluster manufacturer names by shared ids, using the most frequent name as the entity key."""
    trimmed = payments.withColumn("manufacturer_id", blank_to_null("manufacturer_id"))
    name_usage = materialize(_count_name_usage(trimmed), "name-uses")
    grouped = _with_groups(name_usage, "manufacturer_key", "manufacturer_id")
    names = grouped.groupBy("group", "manufacturer_key").agg(
        F.sum("payments").alias("payments")
    )
    canonical_name = F.min_by(
        "manufacturer_key", F.struct(-F.col("payments"), "manufacturer_key")
    )
    entities = with_group_aggregates(
        names,
        ["group"],
        canonical_name.alias("entity_key"),
        F.count("*").alias("entity_names"),
    )
    id_counts = grouped.groupBy("group").agg(
        F.count_distinct("manufacturer_id").alias("entity_ids")
    )
    return lookup(entities, id_counts, ["group"]).drop("group")


def resolve_recipient_identities(payments: DataFrame) -> DataFrame:
    """Cluster individuals' recipient keys by shared NPIs, and return the spend per key and per cluster."""
    is_person = F.col("recipient_key").startswith(PERSON_PREFIX) | F.col(
        "recipient_key"
    ).startswith(PROVIDER_PREFIX)
    npi_spend = (
        payments.where(is_person)
        .groupBy("recipient_key", "recipient_npi")
        .agg(total().alias("usd"))
    )
    grouped = _with_groups(
        materialize(npi_spend, "number-uses"), "recipient_key", "recipient_npi"
    )
    recipient_spend = grouped.groupBy("group", "recipient_key").agg(
        total("usd").alias("total_usd")
    )
    clusters = with_group_aggregates(
        recipient_spend,
        ["group"],
        F.min("recipient_key").alias("cluster_key"),
        F.count("*").alias("cluster_size"),
        total("total_usd").alias("cluster_usd"),
    )
    return clusters.select(
        "recipient_key", "cluster_key", "cluster_size", "total_usd", "cluster_usd"
    )


def _count_name_usage(payments: DataFrame) -> DataFrame:
    name_usage = payments.groupBy(manufacturer_key(), "manufacturer_id").agg(
        F.count("*").alias("payments")
    )
    return name_usage.dropna(subset=["manufacturer_key"])


def _with_groups(df: DataFrame, member_column: str, link_column: str) -> DataFrame:
    """Add each member's connected component as ``group``; unlinked members form singleton groups."""
    groups = materialize_with_join_hint(
        find_linked_groups(
            df.select(member_column, link_column), member_column, link_column
        ),
        "groups",
    )
    return lookup(df, groups, [member_column]).withColumn(
        "group", F.coalesce("group", member_column)
    )
