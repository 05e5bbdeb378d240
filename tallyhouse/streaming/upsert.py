"""Upsert bronze streams into silver and incrementally maintain the derived high-scrutiny totals.

Corrections can arrive years late, so state can never expire. State is therefore kept in the silver
table itself, including its tombstones, rather than in a state store on the executors.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import total
from tallyhouse.functions.payments import is_deletion, is_high_scrutiny
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.merge import merge_or_create
from tallyhouse.plans.silver import BronzeSource, conform
from tallyhouse.plans.star import manufacturer_key
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.feeds import TriggerConfig, start_bronze_stream


def stream_into_silver(
    spark: SparkSession,
    sources: Sequence[BronzeSource],
    silver_path: str,
    checkpoint_path: str,
    trigger: TriggerConfig = TriggerConfig(),
    merge_fn: Callable[[DataFrame, str], object] = merge_or_create,
) -> list[StreamingQuery]:
    """Upsert each source's new rows into silver, with one stream per source and one merge at a time.

    Record versions are ordered by their own columns, so arrival order and batch replays don't affect the result.
    """
    merge_lock = threading.Lock()

    def merge_batch(
        source: BronzeSource, batch_df: DataFrame, _batch_name: str
    ) -> None:
        with merge_lock:
            merge_fn(conform(batch_df, source.category), silver_path)

    def start_stream(source: BronzeSource) -> StreamingQuery:
        source_checkpoint_path = f"{checkpoint_path}/{_build_stream_name(source)}"
        return start_bronze_stream(
            spark,
            source.path,
            source_checkpoint_path,
            partial(merge_batch, source),
            trigger,
        )

    return [start_stream(source) for source in sources]


def stream_high_scrutiny_totals(
    spark: SparkSession,
    sources: Sequence[BronzeSource],
    silver_path: str,
    totals_path: str,
    checkpoint_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Upsert into silver and maintain high-scrutiny spend totals per manufacturer and program year."""
    merge_fn = partial(_merge_and_update_totals, Table(spark, totals_path))
    return stream_into_silver(
        spark, sources, silver_path, checkpoint_path, trigger, merge_fn
    )


def _merge_and_update_totals(
    totals: Table, conformed: DataFrame, silver_path: str
) -> None:
    """Merge a batch, then subtract the changed payments' old values from the totals and add their new values.

    The totals are labelled with the id of the last silver write they reflect. If an interruption has left
    them stale, this batch's changes are not enough to catch up, so they are fully recomputed from silver.
    """
    silver = Table(totals.spark, silver_path)
    totals_in_sync = silver.exists() and totals.has_label(silver.layout().write_id)
    changes = merge_or_create(conformed, silver_path)
    if not totals_in_sync:
        dfs = [_compute_signed_deltas(silver.read(), 1)]
    elif changes.total:
        dfs = [
            totals.read(),
            _compute_signed_deltas(changes.rows("old"), -1),
            _compute_signed_deltas(changes.rows("new"), 1),
        ]
    else:
        return
    grouped = union_by_name(dfs).groupBy("manufacturer_key", "program_year")
    totals_df = grouped.agg(
        F.sum("payments").alias("payments"), total("total_usd").alias("total_usd")
    )
    totals.replace(
        totals.draft(totals_df.where(F.col("payments") > 0)),
        label=silver.layout().write_id,
    )


def _compute_signed_deltas(payments_df: DataFrame, sign: int) -> DataFrame:
    return payments_df.where(is_high_scrutiny() & ~is_deletion()).select(
        manufacturer_key(),
        "program_year",
        F.lit(sign).alias("payments"),
        (F.col("amount_usd") * sign).alias("total_usd"),
    )


def _build_stream_name(source: BronzeSource) -> str:
    return f"{source.category.lower()}-{hashlib.sha256(source.path.encode()).hexdigest()[:12]}"
