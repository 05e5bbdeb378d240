"""Tests for rendezvous sharding: weighted distribution, rebalancing and slot assignment."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import sharding
from tallyhouse.llm.sharding import (
    equal_weights,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.support import collect_multiset, get_executed_plan, make_df

NUM_KEYS = 40_000


def count_shard_transitions(spark, old_weights, new_weights):
    return collect_multiset(
        spark.range(NUM_KEYS).select(
            assign_shard(F.col("id"), old_weights),
            assign_shard(F.col("id"), new_weights),
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 5: 2.0, 9: 5}
    for (shard, _), count in count_shard_transitions(spark, weights, weights).items():
        assert count / NUM_KEYS == pytest.approx(weights[shard] / 8, abs=0.01)


@pytest.mark.parametrize(
    ("change", "share"),
    [({24: 1}, 1 / 25), ({3: 2}, 2 / 25 - 1 / 24)],
    ids=["new", "heavier"],
)
def test_rebalancing_moves_rows_only_to_new_or_upweighted_shard(spark, change, share):
    transitions = count_shard_transitions(
        spark, equal_weights(24), equal_weights(24) | change
    )
    moved_counts = Counter(
        {pair: count for pair, count in transitions.items() if pair[0] != pair[1]}
    )
    assert {new_shard for _, new_shard in moved_counts} == set(change)
    assert moved_counts.total() / NUM_KEYS == pytest.approx(share, abs=0.005)


def test_slots_are_contiguous_and_independent_of_partitioning_and_plan(
    spark, monkeypatch
):
    rows = (
        [(key, 0) for key in range(3000)]
        + [(None, i % 7) for i in range(1500)]
        + [(5, 1), (5, None)]
    )
    input_df = make_df(spark, rows, "key long, `odd.name` int").withColumn(
        "rank", F.col("`odd.name`")
    )
    sharded_df = with_shards(input_df, "key", equal_weights(3), ["rank"])
    assert "Python" not in get_executed_plan(sharded_df)
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_key[row.key].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        input_df
    )

    monkeypatch.setattr(sharding, "SLICE_ROWS", 100)
    assert collect_multiset(
        with_shards(input_df.repartition(5), "key", equal_weights(3), ["rank"])
    ) == collect_multiset(sharded_df)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        with_shards(spark.range(500), "id", equal_weights(2)), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) != []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        assign_shard(F.lit(1), weights)
