"""Tests for the streaming jobs using synthetic micro-batches and failures injected at commit boundaries."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import workspace
from tallyhouse.datasets import GENERAL
from tallyhouse.plans.bronze import load_bronze, read_quarantine
from tallyhouse.plans.silver import BronzeSource
from tallyhouse.sources import tables
from tallyhouse.sources.compaction import compact
from tallyhouse.sources.folders import open_folder
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.feeds import TriggerConfig, start_bronze_stream
from tallyhouse.streaming.ingest import stream_into_bronze
from tallyhouse.streaming.monitor import monitor_bronze
from tallyhouse.streaming.upsert import stream_high_scrutiny_totals
from tests import made_up
from tests.made_up import make_dirty_rows, extract_name, record
from tests.support import assert_matches_sql, collect_multiset

ONE_FILE_PER_BATCH = TriggerConfig(max_files_per_batch=1)


@contextmanager
def stopped_after_a_change_of(table_path):
    """Inject and expect a stream failure after the table commit, before Spark checkpoints the batch as complete."""
    original_switch = tables.switch

    def switch_and_fail(folder, *args):
        original_switch(folder, *args)
        if folder.path.startswith(table_path):
            raise InterruptedError("planned stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned stop"
    ):
        patch.setattr(tables, "switch", switch_and_fail)
        yield


@pytest.fixture
def arrive(tmp_path):
    """Provide a function that writes rows to a plain Parquet file and returns the source directory."""

    def write_batch(name, rows):
        made_up.write_table(
            tmp_path / "arrivals" / f"{name}.parquet", GENERAL.table, rows
        )
        return str(tmp_path / "arrivals")

    return write_batch


def test_each_file_is_loaded_exactly_once(spark, lakehouse):
    def write_and_stream(*editions):
        files = {
            extract_name(
                GENERAL, edition=n
            ): f"Record_ID,Program_Year\n{n},2024\nbad {n}\n"
            for n in editions
        }
        made_up.write_files(
            Path(lakehouse.landing), {**files, "notes.txt": "Record_ID\n0\n"}
        )
        checkpoint = lakehouse.stream_checkpoint("bronze")
        stream_into_bronze(
            spark,
            lakehouse.landing,
            lakehouse.bronze,
            lakehouse.quarantine,
            checkpoint,
            ONE_FILE_PER_BATCH,
        )

    with stopped_after_a_change_of(lakehouse.bronze):
        write_and_stream(1)
    write_and_stream(2)
    write_and_stream()
    assert collect_multiset(
        Table(spark, lakehouse.bronze_table(GENERAL)).read(), "record_id"
    ) == {("1",): 1, ("2",): 1}
    assert collect_multiset(
        read_quarantine(spark, lakehouse.quarantine), "record_text"
    ) == {("bad 1",): 1, ("bad 2",): 1}


def test_streamed_silver_and_totals_match_full_build(
    spark, lakehouse, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "scratch"))
    fee = {"id": "fee", "payer": "Lone Ltd", "nature": "Honoraria"}
    rows = make_dirty_rows(450, seed=5, ids=150)
    batches = [
        [*rows[0::3], record(2, **fee)],
        [*rows[1::3], record(3, **fee, change="DELETE")],
    ]
    batches.append([*rows[2::3], record(1, **fee)])

    def write_and_stream(batch_index):
        sources = [BronzeSource(arrive(batch_index, batches[batch_index]), "GENERAL")]
        paths = (
            lakehouse.silver_payments,
            lakehouse.high_scrutiny_totals,
            lakehouse.stream_checkpoint("silver"),
        )
        stream_high_scrutiny_totals(spark, sources, *paths, ONE_FILE_PER_BATCH)

    write_and_stream(0)
    with stopped_after_a_change_of(lakehouse.silver_payments):
        write_and_stream(1)
    write_and_stream(2)

    full_data_dir = made_up.write_data_folder(
        tmp_path / "all", gnrl_payments=[row for batch in batches for row in batch]
    )
    assert_matches_sql(
        Table(spark, lakehouse.silver_payments).read(), full_data_dir, "silver_payments"
    )
    assert_matches_sql(
        Table(spark, lakehouse.high_scrutiny_totals).read(),
        full_data_dir,
        "stream_high_scrutiny_spend",
    )
    assert [path.is_dir() for path in (tmp_path / "scratch").rglob("*")] == [True]


def test_monitor_detects_duplicates_across_batches_without_double_counting(
    spark, lakehouse, arrive, tmp_path
):
    clean_rows = [
        record(day, id=str(n), year=year)
        for day, year in ((1, "2024"), (2, None))
        for n in range(1000)
    ]
    rows = make_dirty_rows(300, seed=6, ids=80) + clean_rows
    checkpoint = lakehouse.stream_checkpoint("quality")

    def write_and_stream(batch_index):
        monitor_bronze(
            spark,
            arrive(batch_index, rows[batch_index::4]),
            lakehouse.bronze_monitor,
            checkpoint,
            ONE_FILE_PER_BATCH,
        )

    write_and_stream(0)
    with stopped_after_a_change_of(checkpoint):
        write_and_stream(1)
    with stopped_after_a_change_of(lakehouse.bronze_monitor):
        write_and_stream(2)
    write_and_stream(3)

    results_df = Table(spark, lakehouse.bronze_monitor).read()
    full_data_dir = made_up.write_data_folder(tmp_path / "all", gnrl_payments=rows)
    assert_matches_sql(results_df, full_data_dir, "stream_quality_monitor")
    assert set(collect_multiset(results_df, "status")) == {
        ("ok",),
        ("warn",),
        ("error",),
    }


def test_running_stream_reads_each_load_once_and_ignores_drafts_and_compaction(
    spark, lakehouse, tmp_path
):
    table = Table(spark, lakehouse.bronze_table(GENERAL))
    seen_ids = []

    def load(run_id, append):
        source_dir = made_up.write_files(
            tmp_path / run_id, {"file": f"Record_ID\n{run_id} a\n{run_id} b\n"}
        )
        load_bronze(
            open_folder(spark, source_dir),
            GENERAL,
            table.path,
            lakehouse.quarantine,
            run_id,
            append=append,
        )

    def collect_ids(batch_df, _batch_name):
        seen_ids.extend(row.record_id for row in batch_df.collect())

    load("r1", append=False)
    query = start_bronze_stream(
        spark,
        table.path,
        str(tmp_path / "checkpoint"),
        collect_ids,
        TriggerConfig("100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        load("r1", append=False)
        table.draft(table.read())
        load("r2", append=True)
        query.processAllAvailable()
        assert compact(table) == 1
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(seen_ids) == ["r1 a", "r1 b", "r2 a", "r2 b"]
