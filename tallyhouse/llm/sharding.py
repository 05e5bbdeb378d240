"""Dealing records out to weighted shards by rendezvous hashing, in built-in functions only.

For each record every shard draws a waiting time, exponentially distributed at the rate of its weight,
from a hash of the record's key and its own number. The shortest wins. A shard therefore gets its weight's
share of the keys; a new one takes records only into itself, and a removed one gives up only its own.

Repeated rows each get a slot, an empty table gives an empty one, and input columns named ``shard`` or
``slot`` are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import temp_column_name
from tallyhouse.operators.joins import estimate_size_bytes, with_join_hint
from tallyhouse.operators.ordered import SLICE_ROWS, with_running_sums
from tallyhouse.workspace import materialize_and_measure

# A shard's rows are numbered in 2**_CELL_BITS cells, so that no task sorts a whole shard.
_CELL_BITS = 10


def equal_weights(shard_count: int) -> dict[int, float]:
    """Shards 0 to ``shard_count - 1``, all alike."""
    return dict.fromkeys(range(shard_count), 1.0)


def assign_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard for a key, given each shard's number and weight.

    Only the key's text and the weights decide, so 7 and ``"7"`` go together, and so do all null keys.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite."
        )

    def draw(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    return F.array_min(
        F.zip_with(
            F.lit(list(weights)), F.lit(list(map(float, weights.values()))), draw
        )
    )["shard"]


def with_shards(
    records: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard``, and ``slot``, which numbers each shard's rows from 0 without gaps.

    Slots follow a hash of the key, so a shard is shuffled in a repeatable way. Rows with the same key,
    null included, share a shard and get successive slots, in the order of ``tie_breakers``.
    """
    row = temp_column_name()
    rank = F.xxhash64(F.col(key).cast("string"))
    order = ["rank", *(F.col(row)[name] for name in (key, *tie_breakers))]
    placed = records.select(
        F.struct("*").alias(row),
        assign_shard(F.col(key), weights).alias("shard"),
        rank.alias("rank"),
        F.shiftright(rank, 64 - _CELL_BITS).alias("cell"),
    )
    others = [
        F.col(row)[name].alias(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    ]
    return _with_slots(placed, order).select(*others, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a Parquet folder for each shard, whose files by name hold its rows by slot. ``path`` must be new."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


def _with_slots(placed: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Number the rows within each cell, and add the number of rows in the shard's earlier cells."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    counted = (
        placed.groupBy("shard", "cell")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    cells, measured = materialize_and_measure(
        counted,
        "shard-cells",
        size=estimate_size_bytes(counted),
        crowded=F.max("count") > SLICE_ROWS + 2 * F.avg("count"),
    )
    if measured["crowded"]:
        # Only a much repeated key crowds a cell. Sorting by range splits it, and gives the same slots.
        told_apart = placed.withColumn("copy", F.monotonically_increasing_id())
        numbered = with_running_sums(
            told_apart, ["shard"], [*order, "copy"], {"rows": F.lit(1)}
        )
        return numbered.withColumn("slot", F.col("rows_so_far") - 1)

    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(*order))
    joined = placed.join(with_join_hint(cells, measured["size"]), ["shard", "cell"])
    return joined.withColumn("slot", F.col("earlier") + in_cell - 1)
