"""Compute row-level changes between two table snapshots and apply them to a stored table.

Apart from one scan of the key columns, the cost scales with the changes and the files they touch
rather than with table size. For unaffected rows, only the keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    can_broadcast,
    estimate_size_bytes,
    semi_join,
    anti_join,
    with_join_hint,
    union_by_name,
)
from tallyhouse.operators.latest import build_ranking_packing
from tallyhouse.operators.marks import RowBitmap
from tallyhouse.operators.packing import ColumnPacking
from tallyhouse.operators.sieve import sieved
from tallyhouse.sources.tables import FILE, ROW_INDEX, StagedWrite, Table
from tallyhouse.workspace import materialize_and_measure


@dataclass(frozen=True)
class ChangeSet:
    """Materialized ``pairs`` of ``old`` and ``new`` rows, either of which may be null, with change metrics."""

    keys: Sequence[str]
    pairs: DataFrame
    inserted: int
    updated: int
    deleted: int
    key_bytes: int
    old_files: list[str]

    @property
    def total(self) -> int:
        return self.inserted + self.updated + self.deleted

    def rows(self, side: str) -> DataFrame:
        """Return the ``old`` or ``new`` rows, depending on ``side``."""
        return self.pairs.where(F.col(side).isNotNull()).select(*self.keys, f"{side}.*")

    def changed_keys(self) -> DataFrame:
        """Return the changed keys with a join hint based on their size."""
        return with_join_hint(self.pairs.select(*self.keys), self.key_bytes)


@dataclass(frozen=True)
class StagedRevision:
    """Changes written to staged files, so the result can be validated before it is committed."""

    table: Table
    changes: ChangeSet
    draft: StagedWrite | None = None
    outdated_files: Sequence[str] = ()

    def preview(self) -> DataFrame:
        """Return the table with the changes applied. The DataFrame is valid until the revision is published."""
        if self.draft is None:
            return self.table.read()
        return self.table.read(
            sorted(self.table.files().keys() - self.outdated_files)
        ).unionByName(self.draft.read())

    def publish(self) -> ChangeSet:
        if self.draft is not None:
            self.table.append(self.draft, instead_of=self.outdated_files)
        return self.changes


def cluster_by_keys(
    df: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition rows so that each file in a table partition holds one contiguous key range."""
    range_cols = [*(name for name in partition_by if name in df.columns), *keys]
    return df.repartitionByRange(*[num_partitions] * bool(num_partitions), *range_cols)


def read_rows_by_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the rows matching the keys, with ``FILE`` and ``ROW_INDEX``. Only matching files are read in full."""
    return RowBitmap.at(
        table, semi_join(table.read_files(numbered=True), keys_df, keys_df.columns)
    ).marked()


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key whose top-ranked rows differ, with the ``old`` and ``new`` rows and the old row's position.

    With ``order_by``, return only new keys and keys whose new row outranks the old one.
    """
    packing = build_ranking_packing(new_df, keys, order_by or ())
    old = F.col("old")
    new = F.col("new")
    packed_row = packing.packed()
    position = F.struct(FILE, ROW_INDEX).alias("place")
    combined_df = union_by_name(
        [
            old_df.select(*keys, packed_row.alias("old"), position),
            new_df.select(*keys, packed_row.alias("new")),
        ]
    )
    pairs_df = combined_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in ("old", "new", "place")]
    )
    changed_df = pairs_df.where(
        ~old.eqNullSafe(new) if order_by is None else old.isNull() | (new > old)
    )
    return packing.unpack(packing.unpack(changed_df, "old"), "new").select(
        *keys, "old", "new", "place.*"
    )


def materialize_changes(pairs_df: DataFrame, keys: Sequence[str]) -> ChangeSet:
    """Materialize the row pairs, collecting change metrics and the files that contain the old rows."""
    has_old = F.col("old").isNotNull()
    has_new = F.col("new").isNotNull()
    materialized_df, metrics = materialize_and_measure(
        pairs_df,
        "changes",
        inserted=F.count_if(~has_old),
        updated=F.count_if(has_old & has_new),
        deleted=F.count_if(~has_new),
        key_bytes=estimate_size_bytes(pairs_df.select(*keys)),
        old_files=F.collect_set(FILE),
    )
    return ChangeSet(keys, materialized_df, **metrics)


def stage_revision(
    table: Table, changes: ChangeSet, section: Column | None = None
) -> StagedRevision:
    """Stage the new rows and the unchanged rows of affected files. Write nothing if there are no changes.

    If the changed keys are too large to broadcast, exclude the old rows by position instead.
    """
    if not changes.total:
        return StagedRevision(table, changes)
    partition_by = table.layout().partition_by
    outdated_files = table.files_at(changes.old_files)
    if can_broadcast(table.spark, changes.key_bytes):
        unchanged_df = anti_join(
            table.read_files(outdated_files), changes.changed_keys(), changes.keys
        )
    else:
        unchanged_df = RowBitmap.at(
            table, changes.pairs.where(F.col(FILE).isNotNull())
        ).others()
    output_df = unchanged_df.drop(FILE, ROW_INDEX).unionByName(
        _cluster_by_keys_packed(changes.rows("new"), partition_by, changes.keys)
    )
    return StagedRevision(
        table,
        changes,
        table.draft(output_df, partition_by, section, sort_by=changes.keys),
        outdated_files,
    )


def upsert_latest(
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    section: Column | None = None,
) -> StagedRevision:
    """Stage an upsert that keeps the latest row per key according to ``order_by``."""
    existing_df = _read_upsert_candidates(table, incoming_df.select(*keys).distinct())
    return stage_revision(
        table,
        materialize_changes(
            diff_by_key(existing_df, incoming_df, keys, order_by), keys
        ),
        section,
    )


def _read_upsert_candidates(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read existing rows for the incoming keys. If the join needs a shuffle, filter out most other keys first."""
    materialized_df, metrics = materialize_and_measure(
        keys_df, "arriving-keys", size=estimate_size_bytes(keys_df), count=F.count("*")
    )
    hinted_keys_df = with_join_hint(materialized_df, metrics["size"])
    if can_broadcast(table.spark, metrics["size"]):
        return read_rows_by_keys(table, hinted_keys_df)
    candidates_df = table.read_files(numbered=True)
    # Equal values only hash the same when their data types match.
    if candidates_df.select(keys_df.columns).dtypes == keys_df.dtypes:
        candidates_df = sieved(candidates_df, materialized_df, metrics["count"])
    return RowBitmap.at(
        table, semi_join(candidates_df, hinted_keys_df, keys_df.columns)
    ).marked()


def _cluster_by_keys_packed(
    df: DataFrame, partition_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Like ``cluster_by_keys``, but pack the non-clustering columns for the shuffle."""
    cluster_cols = [name for name in df.columns if name in (*partition_by, *keys)]
    packing = ColumnPacking.of(
        df, [name for name in df.columns if name not in cluster_cols]
    )
    clustered_df = cluster_by_keys(
        df.select(*cluster_cols, packing.packed().alias("_row")), partition_by, keys
    )
    return packing.unpack(clustered_df, "_row", nullable=False).select(
        *cluster_cols, "_row.*"
    )
