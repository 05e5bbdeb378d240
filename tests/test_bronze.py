"""Tests for bronze ingestion, using synthetic extracts with some intentionally malformed records."""

import csv
import io
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse import workspace
from tallyhouse.datasets import (
    GENERAL,
    COLUMN_ALIASES,
    PAYER_NAME,
    PAYER_STATE,
    RESEARCH,
)
from tallyhouse.plans import bronze
from tallyhouse.plans.silver import conform
from tallyhouse.sources.folders import FileFolder
from tallyhouse.sources.tables import Table
from tests import made_up
from tests.made_up import extract_name
from tests.support import collect_multiset, make_df

HEADER = f"Record_ID,Program_Year,{PAYER_NAME}\n"


@pytest.fixture
def table(spark, lakehouse):
    return Table(spark, lakehouse.bronze_table(GENERAL))


@pytest.fixture
def load(spark, lakehouse, table, tmp_path_factory):
    def run_load(run_id, *csv_texts, **options):
        files = {
            extract_name(GENERAL, edition=i): text for i, text in enumerate(csv_texts)
        }
        files[extract_name(RESEARCH)] = "Record_ID\n9\n"
        landing_dir = made_up.write_files(tmp_path_factory.mktemp("landed"), files)
        landed_files = bronze.get_landed_files(spark, GENERAL, landing_dir)
        return bronze.load_bronze(
            landed_files, GENERAL, table.path, lakehouse.quarantine, run_id, **options
        )

    return run_load


def test_records_are_loaded_with_lineage_or_quarantined(spark, lakehouse, table, load):
    loaded_at = datetime(2026, 1, 2, 12)
    result = load(
        "r1",
        HEADER + '1,2024,A\n2,"too\nfew"\n',
        "program_year,record_id\n 2025,3\n",
        loaded_at=loaded_at,
    )

    assert (result.rows_written, result.rows_quarantined) == (2, 1)
    bronze_df = table.read()
    assert bronze_df.columns == [
        *GENERAL.columns,
        "_ingest_timestamp",
        "_ingest_source_file",
        "_ingest_run_id",
    ]
    assert collect_multiset(
        bronze_df,
        "record_id",
        "program_year",
        PAYER_NAME,
        "_ingest_timestamp",
        "_ingest_run_id",
    ) == {
        ("1", "2024", "A", loaded_at, "r1"): 1,
        ("3", " 2025", None, loaded_at, "r1"): 1,
    }
    assert all(
        Path(path).is_file()
        for (path,) in collect_multiset(bronze_df, "_ingest_source_file")
    )
    assert collect_multiset(bronze.read_quarantine(spark, lakehouse.quarantine)) == {
        ("GNRL", extract_name(GENERAL, edition=0), '2,"too\nfew"', "r1"): 1
    }


def test_load_matches_python_csv_on_unescaped_quotes_and_multiline_fields(
    table, load, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    fields = [
        '5" disk',
        'ends"',
        "",
        "plain",
        '",x"',
        '"two\nlines, more, words"',
        '"\n\n1,2,3\nshort\n"',
    ]
    rng = random.Random(1)
    text = "a,b,c\n" + "".join(
        ",".join(rng.choices(fields, k=3)) + "\n" * rng.randint(1, 2)
        for _ in range(500)
    )
    _, *expected = filter(None, csv.reader(io.StringIO(text)))
    assert load("r1", text).rows_quarantined == 0
    assert collect_multiset(table.read(), "a", "b", "c") == Counter(
        tuple(value or None for value in row) for row in expected
    )


def test_rerun_replaces_only_its_own_quarantined_records(spark, lakehouse, load):
    load("r0", HEADER + "1,2024,A\n")
    assert not Path(lakehouse.quarantine).exists()
    load("r1", HEADER + "first\n")
    load("r2", HEADER + "second\n")
    load("r2", HEADER)
    assert collect_multiset(
        bronze.read_quarantine(spark, lakehouse.quarantine), "run_id", "record_text"
    ) == {("r1", "first"): 1}


def test_append_is_idempotent_per_run_id(table, load):
    for run_id in ("r1", "r2", "r1"):
        load(run_id, HEADER + "1,2024,A\n", append=True)
    assert collect_multiset(table.read(), "_ingest_run_id") == {("r1",): 1, ("r2",): 1}


def test_peer_filter_applies_to_table_but_not_quarantine(spark, table, load):
    peers_df = make_df(spark, [(" zorvex inc.",)], "manufacturer_name string")
    result = load(
        "r1",
        HEADER + "1,2024,ZORVEX INC. \n2,2024,Zorvex\n3,2024,\n4,2024,Quill,extra\n",
        peers=peers_df,
    )
    assert (result.peers_only, result.rows_quarantined) == (True, 1)
    assert collect_multiset(table.read(), "record_id") == {("1",): 1}


def test_undeclared_columns_are_kept_unless_disabled(table, load):
    csv_texts = [
        'Record_ID,"Drug no. 1",,_ingest_run_id\n1,Zorvexol,x,y\n',
        "Record_ID,Venue\n2,Hall\n",
    ]
    load("r1", *csv_texts)
    assert collect_multiset(
        table.read(),
        "record_id",
        "`drug no. 1`",
        "venue",
        "_ingest_run_id",
        "_source_ingest_run_id",
    ) == {
        ("1", "Zorvexol", None, "r1", "y"): 1,
        ("2", None, "Hall", "r1", None): 1,
    }
    load("r2", *csv_texts, keep_undeclared=False)
    assert "venue" not in table.read().columns
    load("r3", *csv_texts, append=True)
    assert collect_multiset(table.read(), "venue") == {("Hall",): 1, (None,): 3}


def test_accepts_payer_state_alias_and_reports_missing_columns(table, load, caplog):
    other_columns = [
        name for name in GENERAL.columns if name not in (PAYER_STATE, "recipient_city")
    ]
    state_columns = (PAYER_STATE, COLUMN_ALIASES[PAYER_STATE])
    result = load(
        "r1",
        *(
            made_up.make_csv_text([*other_columns, name], [{name: "PA"}])
            for name in state_columns
        ),
    )
    assert collect_multiset(conform(table.read(), "GENERAL"), "manufacturer_state") == {
        ("PA",): 2
    }
    assert result.missing_columns == ["recipient_city"]
    assert "recipient_city" in caplog.text


def test_records_merged_by_unclosed_quote_are_loaded_with_warning(load, caplog):
    result = load("r1", HEADER + '1,2024,"cut\n' + "2,2024,A\n" * 200 + '3,2024,5"\n')
    assert (result.rows_written, result.longest_record_lines) == (1, 202)
    assert "spans 202 lines" in caplog.text


def test_load_reads_each_line_twice_and_cleans_up_scratch_files(
    spark, load, tmp_path, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    original_lines = FileFolder.lines
    count_reads_udf = F.udf(
        lambda _: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        FileFolder,
        "lines",
        lambda folder: original_lines(folder).where(count_reads_udf("line_no")),
    )
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "scratch"))

    result = load("r1", HEADER + '1,2024,"two\nlines"\n2,2024,A\ncorrupt\n')
    assert (result.rows_written, result.rows_quarantined, read_count.value) == (
        2,
        1,
        2 * 5,
    )
    assert [path.is_dir() for path in (tmp_path / "scratch").rglob("*")] == [True]


def test_load_timestamp_increases_despite_clock_skew(spark):
    future_timestamp = datetime(2090, 1, 1)
    assert (
        bronze.next_load_timestamp(
            [
                made_up.make_bronze_df(
                    spark, [made_up.record(_ingest_timestamp=future_timestamp)]
                )
            ]
        )
        > future_timestamp
    )
