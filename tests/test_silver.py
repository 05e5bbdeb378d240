"""Tests for selecting current payments from synthetic versions in full builds and incremental merges."""

import random
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.datasets import GENERAL
from tallyhouse.plans import silver
from tallyhouse.plans.merge import build_change_log, merge_into_silver, merge_or_create
from tallyhouse.sources.tables import MissingTableError, Table
from tests.made_up import (
    make_dirty_rows,
    make_bronze_df,
    make_conformed_df,
    record,
    make_silver_df,
)
from tests.support import collect_multiset


@pytest.fixture
def table(spark, lakehouse):
    return Table(spark, lakehouse.silver_payments)


def test_keeps_latest_version_unless_deleted(spark):
    rows = [
        *(record(1, id="corrected", amount="9"), record(2, id="corrected", amount="1")),
        *(record(1, id="deleted"), record(2, id="deleted", change="Delete")),
        *(
            record(1, id="back", change="DELETE"),
            record(2, id="back", amount="2", change=None),
        ),
        *(
            record(1, id="later year", year="999", amount="9"),
            record(1, id="later year", year="2025", amount="3"),
        ),
        *(
            record(1, id="tied", amount="9"),
            record(1, id="tied", amount="10"),
            record(1, id="tied", amount="N/A"),
        ),
        *(
            record(1, id=None, amount="9"),
            record(2, id=None, amount="5"),
            record(2, id=None, amount="5"),
        ),
    ]
    amounts = dict(
        make_silver_df(spark, rows).select("payment_id", "amount_usd").collect()
    )
    assert amounts == {"corrected": 1, "back": 2, "later year": 3, "tied": 10, None: 5}


def test_result_is_independent_of_row_order_and_duplicates(spark):
    rows = make_dirty_rows(400, seed=7, ids=60)
    assert collect_multiset(make_silver_df(spark, rows)) == collect_multiset(
        make_silver_df(spark, random.Random(1).sample(rows * 2, 800))
    )


def test_build_skips_missing_source_but_fails_if_all_are_missing(
    spark, lakehouse, table, caplog
):
    sources = silver.bronze_sources(lakehouse.bronze)
    with pytest.raises(MissingTableError):
        silver.build_silver(spark, sources, table.path, "r1")

    caplog.clear()
    rows = [record(1, id="1"), record(2, id="1"), record(id="2", change="DELETE")]
    Table(spark, lakehouse.bronze_table(GENERAL)).write(make_bronze_df(spark, rows))
    result = silver.build_silver(spark, sources, table.path, "r1")
    assert result == silver.SilverBuildResult(
        "r1", {sources[0].path: 3}, rows_out=1, rows_removed=2, total_usd=Decimal(10)
    )
    assert sources[1].path in caplog.text
    assert all("/program_year=2024/" in path for path in table.read().inputFiles())


def test_rejects_unknown_payment_category():
    with pytest.raises(ValueError, match="no payment category"):
        silver.BronzeSource("anywhere", "OWNERSHIP")


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["few changes", "too many to broadcast"]
)
def test_out_of_order_merges_match_full_build(spark, table, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows = make_dirty_rows(450, seed=8, ids=120)
    for batch_index in (2, 0, 1):
        merge_or_create(make_conformed_df(spark, rows[batch_index::3]), table.path)
    assert collect_multiset(table.read()) == collect_multiset(
        make_silver_df(spark, rows)
    )

    paths_before = set(Path(table.path).rglob("*"))
    assert merge_into_silver(make_conformed_df(spark, rows), table.path).total == 0
    assert set(Path(table.path).rglob("*")) == paths_before


def test_merge_rewrites_only_files_with_changed_rows(spark, table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [record(1, id=f"{i:04}") for i in range(800)]
    silver.write_silver(make_conformed_df(spark, rows), table.path, cluster=True)
    files_before = table.files()
    assert (
        merge_into_silver(
            make_conformed_df(spark, [*rows, record(2, id="0400", amount="7")]),
            table.path,
        ).total
        == 1
    )
    assert (len(files_before), len(files_before.keys() - table.files().keys())) == (
        8,
        1,
    )
    assert collect_multiset(table.read(), "amount_usd") == {(10,): 799, (7,): 1}


def test_merge_logs_changes_and_skips_unaffected_partitions(spark, table):
    existing_rows = [
        record(2, id="moved"),
        record(2, id="gone"),
        record(2, id="old", year="2020"),
    ]
    silver.write_silver(
        make_conformed_df(
            spark, [*existing_rows, record(2, id="dead", change="DELETE")]
        ),
        table.path,
    )
    [unaffected_file] = [
        file for file in table.files() if file.startswith("program_year=2020/")
    ]

    incoming_rows = [
        record(3, id="moved", year="2025"),
        record(3, id="new"),
        record(1, id="dead"),
    ]
    incoming_rows += [
        record(3, id=payment_id, change="DELETE")
        for payment_id in ("gone", "never there")
    ]
    change_log_df = build_change_log(
        merge_into_silver(make_conformed_df(spark, incoming_rows), table.path)
    )

    assert set(
        collect_multiset(
            change_log_df,
            "payment_id",
            "action",
            "old_program_year",
            "new_program_year",
        )
    ) == {
        ("moved", "updated", 2024, 2025),
        ("new", "inserted", None, 2024),
        ("gone", "deleted", 2024, None),
        ("never there", "ignored", None, None),
    }
    assert collect_multiset(table.read(), "payment_id") == {
        ("moved",): 1,
        ("new",): 1,
        ("old",): 1,
    }
    assert unaffected_file in table.files()


def test_interrupted_merge_leaves_table_readable_and_can_be_retried(
    spark, table, monkeypatch
):
    def interrupt(*_args, **_kwargs):
        raise InterruptedError

    silver.write_silver(
        make_conformed_df(spark, [record(1, id="1", amount="1")]), table.path
    )
    correction_df = make_conformed_df(spark, [record(2, id="1", amount="2")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", interrupt)
        merge_into_silver(correction_df, table.path)
    assert collect_multiset(table.read(), "amount_usd") == {(1,): 1}
    merge_into_silver(correction_df, table.path)
    assert collect_multiset(table.read(), "amount_usd") == {(2,): 1}
