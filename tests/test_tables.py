"""Tests for table overwrites, appends, compaction and read isolation."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.compaction import compact
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FILE, WITHHELD_SECTION, MissingTableError, Table
from tests.support import collect_multiset, get_executed_plan, make_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def make_range_df(spark, start, end, files=1):
    return spark.range(start, end, numPartitions=files).selectExpr(
        "id", "nullif(cast(id % 3 as int), 2) as year"
    )


def test_missing_table_raises_but_empty_table_is_readable(spark, table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()
    assert table.write(make_range_df(spark, 0, 0), ["year"]).rows == 0
    assert table.exists()
    for df in (table.read(), spark.read.parquet(table.path)):
        assert (df.columns, df.count()) == (["id", "year"], 0)


def test_table_can_be_overwritten_from_itself(spark, table):
    table.write(make_range_df(spark, 0, 6), ["year", "absent"])
    table.write(
        table.read()
        .where("year is null")
        .select(F.col("id").cast("string").alias("text"))
    )
    assert collect_multiset(table.read()) == {("2",): 1, ("5",): 1}


def test_external_readers_see_only_published_rows(spark, table):
    table.write(make_range_df(spark, 50, 60), ["year"])
    table.replace(
        table.draft(
            make_range_df(spark, 0, 6),
            ["year"],
            F.when(F.col("id") == 0, WITHHELD_SECTION),
        ),
        label="a=b/c",
    )
    table.write(make_range_df(spark, 6, 9), ["year"], mode="append")
    table.draft(make_range_df(spark, 90, 99), ["year"])
    assert collect_multiset(spark.read.parquet(table.path)) == collect_multiset(
        make_range_df(spark, 1, 9)
    )
    assert duckdb.sql(
        f"select count(*) from '{table.path}/year=*/*.parquet'"
    ).fetchall() == [(8,)]
    assert table.labels() == ["a=b/c"]


@pytest.mark.parametrize("renames", [0, 1, 3, 6, 10])
def test_replace_is_atomic_when_interrupted(spark, table, monkeypatch, renames):
    table.write(make_range_df(spark, 0, 3), ["year"])
    draft = table.draft(make_range_df(spark, 3, 6), ["year"])
    original_move_to = Location.move_to
    allowed_moves = iter(range(renames))

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_fail)
        table.replace(draft, label="new")
    assert collect_multiset(table.read()) == collect_multiset(
        make_range_df(spark, 3, 6) if renames else make_range_df(spark, 0, 3)
    )
    assert table.has_label("new") == bool(renames)


def test_replace_moves_whole_partitions(spark, table, moved):
    table.write(make_range_df(spark, 50, 60), ["year"])
    table.replace(
        table.draft(
            make_range_df(spark, 0, 48, files=8),
            ["year"],
            F.when(F.col("id") == 0, WITHHELD_SECTION),
        )
    )
    assert [name for name in moved if name.startswith("part-")] == []
    assert collect_multiset(spark.read.parquet(table.path)) == collect_multiset(
        make_range_df(spark, 1, 48)
    )
    assert collect_multiset(table.read_files().drop(FILE)) == collect_multiset(
        make_range_df(spark, 0, 48)
    )


def test_recovery_completes_partial_directory_move(spark, table, monkeypatch):
    original_move_to = Location.move_to

    def interrupt_directory_move(source, target):
        if source.is_file():
            return original_move_to(source, target)
        first_file = min(source.data_files())
        original_move_to(source / first_file, target / first_file)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", interrupt_directory_move)
        table.write(make_range_df(spark, 0, 12, files=4), ["year"])
    assert collect_multiset(table.read()) == collect_multiset(
        make_range_df(spark, 0, 12)
    )


def test_uncommitted_in_place_write_creates_no_table_and_can_be_retried(spark, table):
    draft = table.draft(make_range_df(spark, 0, 6), ["year"], unserved=True)
    assert collect_multiset(draft.read()) == collect_multiset(
        make_range_df(spark, 0, 6)
    )
    assert not table.exists()
    table.replace(table.draft(make_range_df(spark, 6, 8), ["year"], unserved=True))
    assert collect_multiset(table.read()) == collect_multiset(
        make_range_df(spark, 6, 8)
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.write(make_range_df(spark, 0, 3))
    with pytest.raises(Exception, match="planned"):
        table.write(
            make_range_df(spark, 0, 9, files=3).withColumn(
                "id", F.expr("if(id = 8, raise_error('planned'), id)")
            )
        )
    assert collect_multiset(table.read()) == collect_multiset(
        make_range_df(spark, 0, 3)
    )


def test_append_allows_new_columns_but_rejects_type_and_partitioning_changes(
    spark, table
):
    table.write(make_df(spark, [(1, "x")], "id int, old string"), mode="append")
    table.write(make_df(spark, [("y", 2)], "new string, id int"), mode="append")
    with pytest.raises(TypeError):
        table.write(make_df(spark, [("3",)], "id string"), mode="append")
    with pytest.raises(ValueError, match="partitioned"):
        table.write(
            make_df(spark, [(4, "z")], "id int, old string"), ["id"], mode="append"
        )
    for df in (
        table.read(),
        spark.read.parquet(table.path, mergeSchema=True).select("id", "old", "new"),
    ):
        assert collect_multiset(df) == {(1, "x", None): 1, (2, None, "y"): 1}


def test_arbitrary_string_partition_values_round_trip(spark, table):
    years = [
        "2024",
        " 2024",
        "02024",
        "FY24",
        "",
        None,
        "a/b=c",
        "é" * 300,
        "_irregular",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = make_df(spark, list(enumerate(years)), "id int, year string")
    table.write(df, ["year"])
    assert collect_multiset(table.read()) == collect_multiset(df)
    assert (
        set(
            table.files_at(
                {uri for (uri,) in collect_multiset(table.read_files(), FILE)}
            )
        )
        == table.files().keys()
    )


def test_read_prunes_partitions_and_columns(spark, table):
    table.write(make_range_df(spark, 0, 9).withColumn("wide", F.lit("x")), ["year"])
    plan = get_executed_plan(table.read().where("year = 1").select("id"))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_compaction_merges_files_and_keeps_all_rows(spark, table):
    section = F.when(F.col("id") == 0, WITHHELD_SECTION).when(F.col("id") > 50, "apart")
    for start in (0, 30):
        table.append(
            table.draft(
                make_range_df(spark, start, start + 30, files=3), ["year"], section
            )
        )
    rows_before = collect_multiset(table.read())

    assert compact(table) == 3
    assert len(table.read().inputFiles()) == 3
    assert (
        collect_multiset(table.read())
        == rows_before
        == collect_multiset(make_range_df(spark, 1, 60))
    )
    assert collect_multiset(table.read_files().drop(FILE)) == collect_multiset(
        make_range_df(spark, 0, 60)
    )
    assert compact(table) == 0


def test_compaction_respects_target_file_size(spark, table):
    table.write(make_range_df(spark, 0, 8000, files=8))
    assert len(table.files()) == 8
    compact(table, target_bytes=sum(table.files().values()) // 2 + 1)
    assert len(table.read().inputFiles()) == 2


def test_compaction_bounds_task_size_with_skewed_file_sizes(
    spark, table, last_write_plan
):
    for num_rows, num_files in ((30_000, 6), (30, 30)):
        hashes_df = spark.range(num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) as value", "'a/b' as kind"
        )
        table.write(hashes_df, ["kind"], "append")
    rows_before = collect_multiset(table.read())
    target_bytes = 3 * max(table.files().values())
    assert compact(table, target_bytes) == 1
    assert "Sort" not in last_write_plan()
    assert max(table.files().values()) < 1.1 * target_bytes
    assert collect_multiset(table.read()) == rows_before


def test_hex_keys_compress_to_roughly_half_their_length(spark, table):
    table.write(
        spark.range(20_000, numPartitions=1).selectExpr("sha2(string(id), 256) as key")
    )
    assert sum(table.files().values()) < 20_000 * 40


def test_replaced_files_are_listed_as_unused_but_not_deleted(spark, table):
    table.write(make_range_df(spark, 0, 1))
    [old_file] = table.files()
    table.write(make_range_df(spark, 1, 2))
    assert [
        path.name
        for folder in table.unused_folders()
        for path in Path(folder).rglob("part-*")
    ] == [old_file]


def test_externally_written_table_can_be_read_but_not_overwritten(spark, table):
    make_range_df(spark, 0, 3).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.write(make_range_df(spark, 3, 6))
    assert collect_multiset(table.read()) == collect_multiset(
        make_range_df(spark, 0, 3)
    )


def test_journal_rejects_second_write_to_same_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.read() is None
    journal.write({"by": "first"}, edition=1)
    with pytest.raises(FileExistsError):
        journal.write({"by": "second"}, edition=1)
    assert journal.read() == {"by": "first"}


def test_journal_reads_highest_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in (7, 120, 9, 30, 1):
        journal.write(f"edition {version}", version)
    assert (journal.latest(), journal.read()) == (120, "edition 120")


def test_compaction_splits_partition_evenly_across_tasks(spark, table):
    table.write(
        spark.range(10_000, numPartitions=10).selectExpr("xxhash64(id) as value")
    )
    compact(table, target_bytes=8 * max(table.files().values()))
    assert list(collect_multiset(table.read_files(), FILE).values()) == [5000, 5000]
