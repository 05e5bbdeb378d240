"""Scalability tests covering shuffle counts, data skew and broadcast size limits."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse import workspace
from tallyhouse.operators.joins import (
    lookup,
    materialize_with_join_hint,
    with_group_aggregates,
)
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.salting import SaltingPlan, skew_aware_join
from tallyhouse.plans import star
from tallyhouse.quality.checks import evaluate_expectations
from tallyhouse.quality.expectations import SILVER_PAYMENTS
from tallyhouse.queries import inputs
from tests.support import collect_multiset, get_executed_plan


def test_fact_payment_uses_single_shuffle_with_partial_aggregation(spark, folders):
    plan = get_executed_plan(
        star.fact_payment(inputs.payments(spark, folders["awkward"]))
    )
    _, map_side_plan = plan.split("Exchange")
    assert "partial_max" in map_side_plan
    assert not re.search("Join|Window|Python", plan)


def test_silver_gate_reuses_payment_id_shuffle(spark, folders):
    plan = get_executed_plan(
        evaluate_expectations(
            inputs.payments(spark, folders["awkward"]), SILVER_PAYMENTS
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_group_aggregates_spread_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, null, id) as key", "xxhash64(id) as value"
    )
    result_df = with_group_aggregates(df, ["key"], F.max("value").alias("greatest"))
    partition_sizes = collect_multiset(
        result_df.where("value <= greatest").select(F.spark_partition_id())
    )
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 9000


@pytest.mark.parametrize("hot_key", ["null", "7"])
def test_salting_splits_hot_key_without_adaptive_execution(spark, configure, hot_key):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as key", "id", "map(1, id) as `odd.column`"
    )
    lookup_df = spark.range(60_000).selectExpr("nullif(id, 0) as key", "-id as value")
    joined_df = skew_aware_join(df, lookup_df, ["key"])
    assert joined_df.columns == [*df.columns, "value"]
    assert collect_multiset(joined_df, "id", "value") == collect_multiset(
        lookup(df, lookup_df, ["key"]), "id", "value"
    )
    assert (
        max(collect_multiset(joined_df.select(F.spark_partition_id())).values()) < 9000
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not SaltingPlan.measure(spark.range(100_000), ["id"]).slices
    assert not SaltingPlan.measure(spark.range(0), ["id"]).slices


def test_running_sums_reuse_subtotal_join_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = get_executed_plan(with_running_sums(df, ["key"], ["id"], {"rows": F.lit(1)}))
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


@pytest.mark.parametrize(
    ("length", "join"), [(1, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_broadcast_decision_uses_in_memory_size_not_disk_size(
    spark, configure, length, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    compressible_df = spark.range(1000).withColumn("text", F.lit("x" * length))
    assert join in get_executed_plan(
        lookup(
            spark.range(10), materialize_with_join_hint(compressible_df, "side"), ["id"]
        )
    )


def test_temp_paths_use_configured_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_fake_session({workspace.CHECKPOINT_DIR_KEY: "/shared/"})
    assert workspace.make_temp_path(configured_session, "edges").startswith(
        "/shared/tallyhouse-app-1/edges-"
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.make_temp_path(make_fake_session({}), "edges")
