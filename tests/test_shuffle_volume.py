"""Tests that wide synthetic rows are processed correctly with few shuffles and low shuffle volume."""

import itertools

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import audit, risk
from tallyhouse.datasets import INVESTIGATOR_COLUMNS, RESEARCH
from tallyhouse.functions.keys import compact_key
from tallyhouse.operators import latest
from tallyhouse.operators.changes import read_rows_by_keys, upsert_latest
from tallyhouse.operators.marks import RowBitmap
from tallyhouse.operators.packing import ColumnPacking
from tallyhouse.plans import silver, star
from tallyhouse.quality import diagnostics
from tallyhouse.session import SPLIT_BYTES
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import materialize
from tests.made_up import (
    make_dirty_rows,
    make_bronze_df,
    make_conformed_df,
    record,
    make_silver_df,
)
from tests.support import collect_multiset, get_executed_plan


def make_notes_df(spark, id_limit, version, step=1):
    return spark.range(0, id_limit, step, 4).selectExpr(
        "id", f"{version} as version", "md5(string(id)) as note"
    )


def sum_shuffle_metric(df, metric="shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric across the shuffle exchanges in its plan."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_column_packing_preserves_sort_order_and_bytes(spark):
    # Synthetic edge cases, including control characters and invalid UTF-8.
    byte_strings = [
        None,
        b"",
        b"\0",
        b"\1",
        b"\2",
        b"\2a",
        b"\3",
        b"a",
        b"a\0",
        "é".encode(),
        b"a\xf0",
        b"\xe0\1",
    ]
    binary_df = spark.createDataFrame(
        list(itertools.product(byte_strings, byte_strings, [None, 1])),
        "a binary, b binary, n int",
    )
    df = binary_df.selectExpr("string(a) as a", "string(b) as b", "n")
    packing = ColumnPacking.of(df, df.columns)
    projection = ["hex(a)", "hex(b)", "n"]
    expected_df = df.orderBy(*df.columns).selectExpr(*projection)
    assert (
        df.orderBy(packing.packed()).selectExpr(*projection).collect()
        == expected_df.collect()
    )
    unpacked_df = packing.unpack(
        df.select(packing.packed().alias("row")), "row"
    ).select("row.*")
    assert collect_multiset(unpacked_df.selectExpr(*projection)) == collect_multiset(
        expected_df
    )


@pytest.mark.parametrize(
    "threshold", ["64k", "6k"], ids=["one broadcast", "several broadcasts"]
)
def test_large_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, configure, monkeypatch, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    table = Table(spark, str(tmp_path / "notes"))
    updates_df = make_notes_df(spark, 80_000, version=2, step=10)
    table.write(make_notes_df(spark, 80_000, version=1))
    matched_df = read_rows_by_keys(table, updates_df.select("id").hint("merge"))
    assert sum_shuffle_metric(matched_df) == 0
    assert collect_multiset(matched_df, "id") == collect_multiset(updates_df, "id")

    written_dfs, original_draft = [], table.draft
    monkeypatch.setattr(
        table,
        "draft",
        lambda *args, **kwargs: written_dfs.append(args[0])
        or original_draft(*args, **kwargs),
    )
    revision = upsert_latest(table, updates_df, ["id"], ["version"])
    assert sum_shuffle_metric(written_dfs[0]) == 8000
    revision.publish()
    assert collect_multiset(table.read().selectExpr("id % 10 = 0", "version")) == {
        (True, 2): 8000,
        (False, 1): 72_000,
    }


def test_range_partitioned_deduplication_uses_one_shuffle(spark):
    df = make_notes_df(spark, 100, version=1).union(
        make_notes_df(spark, 100, version=2)
    )
    latest_df = latest.get_latest_rows(df, ["id"], ["version"], in_ranges=True)
    assert get_executed_plan(latest_df).count("Exchange") == 1
    assert collect_multiset(latest_df) == collect_multiset(
        make_notes_df(spark, 100, version=2)
    )


def test_skewed_key_is_reduced_before_range_shuffle(spark):
    df = spark.range(500_000, numPartitions=4).selectExpr(
        "if(id < 100, id, null) as key", "id"
    )
    latest_df = latest.get_latest_rows(df, ["key"], ["id"], in_ranges=True)
    assert sum_shuffle_metric(latest_df) < 200
    assert collect_multiset(latest_df) == collect_multiset(df.groupBy("key").max("id"))


@pytest.mark.parametrize(
    ("setting", "split_bytes"), [("128m", SPLIT_BYTES), ("64m", 64 * 1024**2)]
)
def test_table_reads_use_small_splits_unless_overridden(
    spark, tmp_path, configure, setting, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": setting,
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    spark.range(16, numPartitions=16).write.parquet(path := str(tmp_path / "numbers"))
    files_per_split = split_bytes // spark._jconf.filesOpenCostInBytes()
    assert Table(spark, path).read().rdd.getNumPartitions() == 16 // files_per_split


def test_scoring_shuffles_few_payments_when_duplicates_exceed_broadcast_threshold(
    spark, configure
):
    rows = [record(id=str(i), person=str(i % 2800)) for i in range(3000)]
    payments_df = risk.materialize_scoring_inputs(make_silver_df(spark, rows))
    expected = collect_multiset(risk.score_payments(payments_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    scores_df = risk.score_payments(payments_df)
    assert 400 <= sum_shuffle_metric(scores_df) < 1000
    assert collect_multiset(scores_df) == expected


def test_upsert_packs_incoming_rows_before_shuffle(spark, tmp_path, monkeypatch):
    flags = {f"flag_{i}": F.when(F.col("id") % i > 0, "Yes") for i in range(1, 21)}
    table = Table(spark, str(tmp_path / "notes"))
    updates_df = make_notes_df(spark, 1000, version=2).withColumns(flags)
    table.write(make_notes_df(spark, 10, version=1).withColumns(flags))
    written_dfs, original_draft = [], table.draft
    monkeypatch.setattr(
        table,
        "draft",
        lambda *args, **kwargs: written_dfs.append(args[0])
        or original_draft(*args, **kwargs),
    )
    revision = upsert_latest(table, updates_df, ["id"], ["version"])
    assert sum_shuffle_metric(written_dfs[0], "dataSize") < 0.6 * sum_shuffle_metric(
        updates_df.repartition("id"), "dataSize"
    )
    revision.publish()
    assert collect_multiset(table.read()) == collect_multiset(updates_df)


def test_range_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(latest, "RANKED_ROWS", 20_000)
    latest_df = latest.get_latest_rows(
        make_notes_df(spark, 600_000, version=1), ["id"], ["version"], in_ranges=True
    )
    partition_sizes = [
        row["count"]
        for row in latest_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 40_000


def test_large_upsert_shuffles_few_existing_keys(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    table = Table(spark, str(tmp_path / "notes"))
    table.write(make_notes_df(spark, 80_000, version=1))
    position_dfs, original_at = [], RowBitmap.at
    monkeypatch.setattr(
        RowBitmap,
        "at",
        lambda table, df: position_dfs.append(df) or original_at(table, df),
    )
    revision = upsert_latest(
        table, make_notes_df(spark, 80_000, version=2, step=10), ["id"], ["version"]
    )
    assert sum_shuffle_metric(position_dfs[0]) < 30_000
    assert (revision.changes.updated, revision.changes.inserted) == (8000, 0)


def test_duplicate_payment_check_sorts_only_candidate_duplicates(spark):
    rows = [record(id=f"{i:04}", person=str(i % 2900)) for i in range(3000)]
    duplicates_df = audit.find_duplicate_payments(make_silver_df(spark, rows))
    assert sum_shuffle_metric(duplicates_df) < 600
    expected_pairs = {(f"{2900 + i}", f"{i:04}"): 1 for i in range(100)}
    assert (
        collect_multiset(duplicates_df, "payment_id", "previous_payment_id")
        == expected_pairs
    )


def test_tiebreaker_columns_are_shuffled_only_for_potential_ties(spark):
    tied_rows = [
        record(id="tie", form="Cash", disputed="Yes"),
        record(id="tie", form="Stock", disputed="No"),
    ]
    unique_rows = [
        record(id=f"lone-{i}", specialty="Surgery " * 40) for i in range(1000)
    ]
    versions_df = silver.cleanse(
        make_conformed_df(
            spark, [*tied_rows, *unique_rows, *make_dirty_rows(300, seed=5, ids=100)]
        )
    )
    narrow_df = silver.get_current_payment_columns(versions_df, risk.RISK_INPUTS)
    wide_df = silver.get_current_payments(versions_df).select(*risk.RISK_INPUTS)
    assert sum_shuffle_metric(narrow_df, "dataSize") < 0.7 * sum_shuffle_metric(
        wide_df, "dataSize"
    )
    assert collect_multiset(narrow_df) == collect_multiset(wide_df)


def test_duplicate_id_check_compares_only_candidate_duplicates(spark):
    rows = [record(id=str(i % 2900), amount=str(i // 2950)) for i in range(3000)]
    duplicates_df = diagnostics.find_duplicate_ids(make_conformed_df(spark, rows))
    assert sum_shuffle_metric(duplicates_df) < 1500
    assert collect_multiset(duplicates_df, "row_count", "cause") == {
        (2, "double_load"): 50,
        (2, "conflict"): 50,
    }


def test_scoring_counts_same_day_copies_only_for_candidate_duplicates(
    spark, monkeypatch
):
    captured_dfs = []
    original_materialize = risk.materialize_and_measure

    def capture_and_materialize(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(risk, "materialize_and_measure", capture_and_materialize)
    rows = [record(id=str(i), person=str(i % 2900)) for i in range(3000)]
    risk.score_payments(risk.materialize_scoring_inputs(make_silver_df(spark, rows)))
    duplicate_counts_df = next(
        df for df in captured_dfs if "same_day_copies" in df.columns
    )
    assert sum_shuffle_metric(duplicate_counts_df) < 500
    assert collect_multiset(duplicate_counts_df, "same_day_copies") == {(2,): 100}


def test_write_silver_does_not_sort_before_shuffle(spark, lakehouse, last_write_plan):
    conformed_df = make_conformed_df(spark, make_dirty_rows(200, seed=6, ids=100))
    silver.write_silver(conformed_df, lakehouse.silver_payments)
    assert "Sort" not in last_write_plan().split("Exchange")[1]
    stored_df = Table(spark, lakehouse.silver_payments).read()
    assert collect_multiset(stored_df) == collect_multiset(
        silver.get_current_payments(silver.cleanse(conformed_df))
    )


def test_bounded_ranking_balances_partitions_despite_key_skew(spark, monkeypatch):
    monkeypatch.setattr(latest, "RANKED_ROWS", 20_000)
    df = spark.range(900_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, null, id) as key", "id"
    )
    latest_df = latest.get_latest_rows(df, ["key"], ["id"], bounded=True)
    partition_stats_df = latest_df.groupBy(F.spark_partition_id()).agg(
        F.count("id").alias("share"), F.max("id")
    )
    assert sum_shuffle_metric(partition_stats_df) < 601_000
    partition_sizes = [row.share for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == 600_001
    assert max(partition_sizes) < 40_000


@pytest.fixture(scope="module")
def stored_star(spark):
    """Materialize a star schema of 2000 payments to 500 recipients."""
    payments_df = make_silver_df(
        spark, [record(id=str(i), person=str(i % 500)) for i in range(2000)]
    )
    return {
        name: materialize(entity.build(payments_df).coalesce(1), name)
        for name, entity in star.ENTITIES.items()
    }


def test_compact_key_keeps_distinct_keys_distinct(spark):
    keys = ["ab" * 32, "AB" * 32, "61" * 32, "a" * 32, "#" + "a" * 32, "ab", "", None]
    compact_keys_df = spark.createDataFrame(
        [(key,) for key in keys], "key string"
    ).select(compact_key("key"))
    assert compact_keys_df.distinct().count() == len(keys)


def test_study_names_break_ties_without_inflating_investigator_shuffle(spark):
    investigator_column = INVESTIGATOR_COLUMNS[0]
    grants = [
        record(id=str(i), name_of_study="Dose " * 200, **{investigator_column: "7"})
        for i in range(500)
    ]
    tied_grant = record(id="0", name_of_study="Relapse", **{investigator_column: "1"})
    bronze_dfs = {
        silver.BronzeSource("", "RESEARCH"): make_bronze_df(
            spark, [*grants, tied_grant], RESEARCH
        )
    }
    investigators_df = silver.payments_with_study(bronze_dfs, [investigator_column])
    assert sum_shuffle_metric(investigators_df, "dataSize") < 500 * 400
    assert collect_multiset(investigators_df) == {("7",): 499, ("1",): 1}


def test_key_coverage_shuffles_compact_keys(stored_star):
    dimensions = {"dim_recipient": stored_star["dim_recipient"].select("recipient_sk")}
    coverage_df = diagnostics.measure_key_coverage(stored_star[star.FACT], dimensions)
    assert sum_shuffle_metric(coverage_df, "shuffleBytesWritten") < 2 * 500 * 64
    assert collect_multiset(coverage_df, "members", "matched_facts") == {(500, 2000): 1}
