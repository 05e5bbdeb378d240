"""Gold layer: build, incrementally update and publish the star schema.

Each star schema table is a plain Parquet directory. The highest-numbered JSON file in ``_served``
points to the published star schema, so readers switch to all five tables atomically.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key, unknown_member_key
from tallyhouse.functions.money import total
from tallyhouse.functions.payments import is_deletion
from tallyhouse.operators.changes import (
    ChangeSet,
    StagedRevision,
    cluster_by_keys,
    diff_by_key,
    materialize_changes,
    stage_revision,
    read_rows_by_keys,
)
from tallyhouse.operators.joins import (
    semi_join,
    union_by_name,
    materialize_with_join_hint,
)
from tallyhouse.plans.star import ENTITIES, FACT, Entity
from tallyhouse.sources.compaction import TARGET_FILE_BYTES, compact
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import StagedWrite, MissingTableError, Table
from tallyhouse.workspace import map_concurrently

log = logging.getLogger(__name__)

PARTITION_BY = ("program_year",)

# Approximate Parquet size of a row in a large star schema table. Most of it is one incompressible 32-byte key.
ESTIMATED_ROW_BYTES = 50

# Maximum number of rows to sort per task (about 500 MB in memory).
TASK_ROWS = 2**20

_PUBLISHED_MARKER = "_has_been_served"


@dataclass(frozen=True)
class EntityBuildResult:
    """Write metrics for one table. ``total_usd`` is set only for the fact table."""

    entity: str
    rows_written: int
    unknown_member_added: bool
    total_usd: Decimal | None


@dataclass(frozen=True)
class EntityUpdateResult:
    """Row counts from an incremental update of one table."""

    entity: str
    rows_before: int
    inserted: int
    updated: int
    deleted: int

    @property
    def unchanged(self) -> int:
        return self.rows_before - self.updated - self.deleted

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.inserted - self.deleted


@dataclass(frozen=True)
class PublishedStar:
    """A run's published star schema and the silver table it was built from.

    ``subset`` lists the reasons the run covers only part of the data; it is empty for a full run.
    """

    spark: SparkSession
    run_id: str
    path: str
    silver_path: str
    subset: Sequence[str]

    @cached_property
    def tables(self) -> Mapping[str, DataFrame]:
        return read_star(self.spark, self.path)

    @cached_property
    def payments(self) -> DataFrame:
        return Table(self.spark, self.silver_path).read()


def build_star(
    spark: SparkSession,
    silver_path: str,
    star_path: str,
    run_id: str,
    entities: Sequence[str] = tuple(ENTITIES),
    compact_tables: bool = True,
    unknown_members: bool = False,
    on_stored: Callable[[str], None] = lambda entity: None,
    partition_by: Sequence[str] = PARTITION_BY,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[EntityBuildResult]:
    """Rebuild the given tables of a never-published star schema from the silver table.

    Tables are staged concurrently, then committed in the given order, with the fact table last to preserve
    referential integrity. With ``compact_tables``, each table is written in key ranges sized to fit both task
    memory and ``file_bytes``, and small files are compacted with adjacent ones. With ``unknown_members``, each
    dimension gets an unknown member row for facts with a missing value. ``partition_by`` applies only to the
    fact table. ``on_stored`` is called with each table's name after it is committed.
    """
    invalid_entities = set(entities) - ENTITIES.keys()
    if invalid_entities:
        raise ValueError(
            f"The star has no table called {sorted(invalid_entities)}; it has {list(ENTITIES)}"
        )
    ensure_not_published(spark, star_path)
    payments = Table(spark, silver_path).read()
    payment_count = payments.count() if compact_tables else None
    tables = {
        name: Table(spark, f"{star_path}/{name}")
        for name in sorted(entities, key=lambda name: name == FACT)
    }

    def stage_table(name: str) -> tuple[list[StagedWrite], EntityBuildResult]:
        entity = ENTITIES[name]
        partition_cols = partition_by if name == FACT else ()
        df = entity.build(payments)
        if compact_tables:
            num_files = _target_file_count(
                entity,
                payments,
                payment_count,
                min(file_bytes, TASK_ROWS * ESTIMATED_ROW_BYTES),
            )
            present_partition_cols = [
                column for column in partition_cols if column in df.columns
            ]
            # Compute hash keys after the shuffle, since they are several times larger than their source values.
            if entity.surrogate_key:
                dimension_df = cluster_by_keys(
                    df.drop(entity.surrogate_key),
                    present_partition_cols,
                    [entity.key],
                    num_files,
                )
                df = dimension_df.select(
                    surrogate_key(entity.key).alias(entity.surrogate_key), "*"
                )
            elif set(present_partition_cols) <= set(payments.columns):
                df = entity.build(
                    cluster_by_keys(
                        payments, present_partition_cols, [entity.key], num_files
                    )
                )
            else:
                df = cluster_by_keys(
                    df, present_partition_cols, [entity.key], num_files
                )
        sort_by = [entity.key] if compact_tables else []
        return _stage_entity(
            name, df, tables[name], partition_cols, sort_by, unknown_members
        )

    staged_tables = map_concurrently(spark, stage_table, tables)
    for staged_writes, result in staged_tables:
        tables[result.entity].replace(*staged_writes)
        log.info("Run %s replaced %s", run_id, result)
        on_stored(result.entity)
    if compact_tables:
        map_concurrently(
            spark, lambda table: compact(table, file_bytes), tables.values()
        )
    return [result for _, result in staged_tables]


def update_star(
    payments: DataFrame, silver_changes: ChangeSet, star_path: str
) -> list[EntityUpdateResult]:
    """Apply a silver merge's changes to the star schema, dimensions first. ``payments`` must include them.

    Only rows matching a changed payment's old or new keys are diffed, and only files containing changed
    rows are rewritten. Dimension rows that no payment references are deleted, so the result matches a
    full rebuild without unknown members.
    """
    spark = payments.sparkSession
    changed_payments = union_by_name(
        silver_changes.rows(side) for side in ("old", "new")
    )

    def get_affected_rows(name: str, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows that may be stale and the recomputed rows for the affected keys."""
        entity = ENTITIES[name]
        if name == FACT:
            upserts_df = silver_changes.rows("new").where(~is_deletion())
            return read_rows_by_keys(
                table, silver_changes.changed_keys()
            ), entity.build(upserts_df)
        if not entity.rows_are_independent:
            return table.read_files(numbered=True), entity.build(payments)
        keys_df = materialize_with_join_hint(
            changed_payments.select(entity.silver_key).distinct(), "changed-keys"
        ).toDF(entity.key)
        # If the keys are broadcast, Spark pushes the semi join down to the payments. Otherwise it joins them
        # to the dimension, which has fewer rows to shuffle.
        return read_rows_by_keys(table, keys_df), semi_join(
            entity.build(payments), keys_df, keys_df.columns
        )

    def stage_update(name: str) -> tuple[int, StagedRevision]:
        entity = ENTITIES[name]
        table = Table(spark, f"{star_path}/{name}")
        before_df, after_df = get_affected_rows(name, table)
        changes = materialize_changes(
            diff_by_key(before_df, after_df, [entity.key]), [entity.key]
        )
        return table.read().count(), stage_revision(table, changes)

    updates = []
    for name, (rows_before, revision) in zip(
        ENTITIES, map_concurrently(spark, stage_update, ENTITIES), strict=True
    ):
        changes = revision.publish()
        updates.append(
            EntityUpdateResult(
                name, rows_before, changes.inserted, changes.updated, changes.deleted
            )
        )
    return updates


def read_star(
    spark: SparkSession, star_path: str, entities: Sequence[str] = tuple(ENTITIES)
) -> dict[str, DataFrame]:
    """Read a star schema's tables, keyed by name, whether or not it is published."""
    return {name: Table(spark, f"{star_path}/{name}").read() for name in entities}


def publish_star(
    spark: SparkSession,
    gold_path: str,
    star_path: str,
    run_id: str,
    silver_path: str,
    subset: Sequence[str] = (),
) -> None:
    """Atomically switch readers of ``gold_path`` to a star schema and its silver table."""
    if not all(Table(spark, f"{star_path}/{name}").exists() for name in ENTITIES):
        raise MissingTableError(
            f"The star at {star_path} is incomplete and can't be served"
        )
    marker = Location(spark, star_path) / _PUBLISHED_MARKER
    if not marker.exists():
        marker.write_text(run_id)
    star_path, silver_path = (
        Location(spark, path).qualified() for path in (star_path, silver_path)
    )
    pointer = {
        "run_id": run_id,
        "path": star_path,
        "silver_path": silver_path,
        "subset": list(subset),
    }
    Journal(spark, f"{gold_path}/_served").write(pointer)


def ensure_not_published(spark: SparkSession, star_path: str) -> None:
    """Raise if the star schema was ever published, to avoid rebuilding validated tables that may be in use."""
    if (Location(spark, star_path) / _PUBLISHED_MARKER).exists():
        raise FileExistsError(
            f"The star at {star_path} has been served; build another under a new run id"
        )


def find_published_star(spark: SparkSession, gold_path: str) -> PublishedStar | None:
    pointer = Journal(spark, f"{gold_path}/_served").read()
    return pointer and PublishedStar(spark, **pointer)


def get_published_star(spark: SparkSession, gold_path: str) -> PublishedStar:
    """Return the currently published star schema, or raise if there is none."""
    published = find_published_star(spark, gold_path)
    if published is None:
        raise MissingTableError(f"No star is served at {gold_path} yet")
    return published


def _target_file_count(
    entity: Entity, payments: DataFrame, payment_count: int, file_bytes: int
) -> int:
    estimated_rows = payment_count
    if entity.surrogate_key and estimated_rows * ESTIMATED_ROW_BYTES > file_bytes:
        estimated_rows = payments.agg(
            F.approx_count_distinct(entity.silver_key)
        ).first()[0]
    return max(1, math.ceil(estimated_rows * ESTIMATED_ROW_BYTES / file_bytes))


def _stage_entity(
    name: str,
    rows: DataFrame,
    table: Table,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    add_unknown_member: bool,
) -> tuple[list[StagedWrite], EntityBuildResult]:
    if name == FACT:
        staged = table.draft(
            rows,
            partition_by,
            metrics=[total().alias("total_usd")],
            unserved=True,
            sort_by=sort_by,
        )
        return [staged], EntityBuildResult(
            name, staged.rows, False, staged.metrics["total_usd"]
        )

    key_column = ENTITIES[name].surrogate_key
    unknown_count = F.count_if(F.col(key_column) == unknown_member_key()).alias(
        "unknown_rows"
    )
    staged = table.draft(rows, metrics=[unknown_count], unserved=True, sort_by=sort_by)
    if not add_unknown_member or staged.metrics["unknown_rows"]:
        return [staged], EntityBuildResult(name, staged.rows, False, None)
    unknown_df = table.spark.range(0, 1, numPartitions=1).select(
        unknown_member_key().alias(key_column)
    )
    return [
        staged,
        table.draft(union_by_name([rows.limit(0), unknown_df])),
    ], EntityBuildResult(name, staged.rows + 1, True, None)
