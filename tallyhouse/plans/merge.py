"""Incrementally merge new, late-arriving or duplicate bronze rows into the silver table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import is_deletion
from tallyhouse.operators.changes import ChangeSet, StagedRevision, upsert_latest
from tallyhouse.plans.silver import (
    PAYMENT_KEY,
    VERSION_ORDER,
    cleanse,
    tombstone_section,
    write_silver,
    with_keys,
)
from tallyhouse.sources.tables import Table


def prepare_merge(conformed: DataFrame, silver_path: str) -> StagedRevision:
    """Stage an upsert of conformed bronze rows into an existing silver table without publishing it.

    A row is applied only if it ranks higher in ``VERSION_ORDER`` than the stored version, which may be a
    tombstone. Merges are therefore order-independent and idempotent: replaying the same rows writes nothing.
    """
    table = Table(conformed.sparkSession, silver_path)
    return upsert_latest(
        table,
        with_keys(cleanse(conformed)),
        PAYMENT_KEY,
        VERSION_ORDER,
        tombstone_section(),
    )


def merge_into_silver(conformed: DataFrame, silver_path: str) -> ChangeSet:
    """Merge conformed bronze rows into an existing silver table and return the change set."""
    return prepare_merge(conformed, silver_path).publish()


def merge_or_create(conformed: DataFrame, silver_path: str) -> ChangeSet | None:
    """Like ``merge_into_silver``, but create the table and return None if it does not exist yet."""
    if Table(conformed.sparkSession, silver_path).exists():
        return merge_into_silver(conformed, silver_path)
    write_silver(conformed, silver_path, cluster=True)
    return None


def build_change_log(changes: ChangeSet) -> DataFrame:
    """Classify each payment change by its effect on silver's readers: inserted, updated, deleted or ignored."""

    def is_active(side: str) -> Column:
        return F.col(side).isNotNull() & ~is_deletion(f"{side}.change_type")

    in_old = is_active("old")
    in_new = is_active("new")
    action = (
        F.when(in_old & in_new, "updated")
        .when(in_old, "deleted")
        .when(in_new, "inserted")
        .otherwise("ignored")
    )
    value_cols = [
        F.when(is_active(side), F.col(f"{side}.{name}")).alias(f"{side}_{name}")
        for name in ("program_year", "amount_usd")
        for side in ("old", "new")
    ]
    return changes.pairs.select(*PAYMENT_KEY, action.alias("action"), *value_cols)
