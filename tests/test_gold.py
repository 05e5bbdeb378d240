"""Tests for building, updating and publishing the gold star schema, using synthetic payments."""

import pytest
from tallyhouse.plans import gold, silver, star
from tallyhouse.plans.merge import merge_into_silver
from tallyhouse.quality.diagnostics import measure_key_coverage
from tallyhouse.sources.tables import FILE, MissingTableError, Table
from tests.made_up import make_dirty_rows, make_conformed_df, record
from tests.support import collect_multiset, get_executed_plan


@pytest.fixture
def build(spark, lakehouse):
    def run_build(run_id, rows=None, **options):
        if rows is not None:
            silver.write_silver(
                make_conformed_df(spark, rows), lakehouse.silver_payments
            )
        return gold.build_star(
            spark, lakehouse.silver_payments, lakehouse.star(run_id), run_id, **options
        )

    return run_build


def collect_star_tables(spark, path):
    return {
        name: collect_multiset(df) for name, df in gold.read_star(spark, path).items()
    }


def test_build_requires_silver_table_and_known_entities(build):
    with pytest.raises(MissingTableError):
        build("r1")
    with pytest.raises(ValueError, match="dim_weather"):
        build("r1", entities=["dim_weather"])


def test_fact_is_written_last_and_incomplete_star_cannot_be_published(
    spark, lakehouse, build
):
    write_order = []
    build(
        "r1",
        [record(id="1")],
        entities=["fact_payment", "dim_date"],
        on_stored=write_order.append,
    )
    assert write_order == ["dim_date", "fact_payment"]
    with pytest.raises(MissingTableError, match="incomplete"):
        gold.publish_star(
            spark, lakehouse.gold, lakehouse.star("r1"), "r1", lakehouse.silver_payments
        )


def test_published_tables_are_isolated_from_later_builds(spark, lakehouse, build):
    build("r1", [record(id="first")])
    gold.publish_star(
        spark, lakehouse.gold, lakehouse.star("r1"), "r1", lakehouse.silver_payments
    )
    build("r2", [record(id="second")], entities=["fact_payment"])
    with pytest.raises(FileExistsError, match="has been served"):
        build("r1", entities=["fact_payment"])
    assert collect_multiset(
        gold.get_published_star(spark, lakehouse.gold).tables[star.FACT], "payment_id"
    ) == {("first",): 1}


@pytest.mark.parametrize("file_bytes", [400_000, 1024**3])
def test_output_files_are_close_to_target_size(spark, lakehouse, build, file_bytes):
    rows = [record(id=f"{i:010}", person=str(i), amount=str(i)) for i in range(20_000)]
    build("r1", rows, entities=["dim_recipient", "fact_payment"], file_bytes=file_bytes)
    for name in ("dim_recipient", "fact_payment"):
        table = Table(spark, f"{lakehouse.star('r1')}/{name}")
        sizes = list(table.files().values())
        assert (
            len(sizes) == 1
            if sum(sizes) < file_bytes
            else all(0.5 < size / file_bytes < 1.5 for size in sizes)
        )
        assert not (table.folder / "_replaced").exists()


def test_incremental_update_matches_full_rebuild(spark, lakehouse, build):
    payment_to_delete = {
        "id": "lone",
        "person": "77",
        "payer": "Lone Ltd",
        "nature": "Travel",
        "date": "01/01/2010",
    }
    rows = make_dirty_rows(400, seed=4, ids=200)
    build("updated", [*rows[:300], record(1, **payment_to_delete)])
    incoming_df = make_conformed_df(
        spark, [*rows[300:], record(2, **payment_to_delete, change="DELETE")]
    )
    changes = merge_into_silver(incoming_df, lakehouse.silver_payments)
    updates = gold.update_star(
        Table(spark, lakehouse.silver_payments).read(),
        changes,
        lakehouse.star("updated"),
    )

    rebuilds = build("rebuilt")
    assert collect_star_tables(spark, lakehouse.star("updated")) == collect_star_tables(
        spark, lakehouse.star("rebuilt")
    )
    assert [update.rows_after for update in updates] == [
        rebuild.rows_written for rebuild in rebuilds
    ]
    assert all(update.deleted for update in updates)


def test_new_star_is_written_in_place_without_moving_data_files(
    spark, lakehouse, build, moved
):
    silver.write_silver(
        make_conformed_df(spark, [record(id="1")]), lakehouse.silver_payments
    )
    moved.clear()
    build("r1")
    assert all(name.endswith(".json") for name in moved)
    assert collect_multiset(
        gold.read_star(spark, lakehouse.star("r1"))[star.FACT], "payment_id"
    ) == {("1",): 1}


def test_large_file_sort_is_split_across_tasks(spark, lakehouse, build, monkeypatch):
    monkeypatch.setattr(gold, "TASK_ROWS", 500)
    fact_table = Table(spark, f"{lakehouse.star('r1')}/{star.FACT}")
    rows_per_task = []

    def capture_row_counts(_entity):
        rows_per_task.extend(collect_multiset(fact_table.read_files(), FILE).values())

    build(
        "r1",
        [record(id=f"{i:04}") for i in range(2000)],
        entities=[star.FACT],
        on_stored=capture_row_counts,
    )
    assert max(rows_per_task) < 750
    assert list(collect_multiset(fact_table.read_files(), FILE).values()) == [2000]


def test_fact_partitioned_by_string_column_is_sorted_once(
    spark, lakehouse, build, last_write_plan
):
    rows = [record(id=f"{i:03}") for i in range(200)]
    build(
        "r1",
        rows,
        entities=[star.FACT],
        partition_by=["payment_category", "program_year"],
    )
    assert last_write_plan().count("Sort ") == 1
    ids = [
        row.payment_id
        for row in gold.read_star(spark, lakehouse.star("r1"), [star.FACT])[
            star.FACT
        ].collect()
    ]
    assert ids == [f"{i:03}" for i in range(200)]


def test_fact_surrogate_keys_are_computed_after_shuffle(build, monkeypatch):
    written_dfs, original_draft = [], Table.draft
    monkeypatch.setattr(
        Table,
        "draft",
        lambda *args, **kwargs: written_dfs.append(args[1])
        or original_draft(*args, **kwargs),
    )
    build(
        "r1",
        [record(id=str(i)) for i in range(100)],
        entities=[star.FACT],
        file_bytes=2000,
    )
    post_shuffle_plan, pre_shuffle_plan = get_executed_plan(written_dfs[1]).split(
        "Exchange"
    )
    assert "sha2" in post_shuffle_plan
    assert "sha2" not in pre_shuffle_plan


def test_dimension_surrogate_keys_are_computed_after_shuffles(
    spark, lakehouse, build, monkeypatch
):
    written_dfs, original_draft = [], Table.draft
    monkeypatch.setattr(
        Table,
        "draft",
        lambda *args, **kwargs: written_dfs.append(args[1])
        or original_draft(*args, **kwargs),
    )
    rows = [record(id=str(i), person=str(i)) for i in range(100)]
    build("r1", rows, entities=["dim_recipient"], file_bytes=2000)
    assert "sha2" not in get_executed_plan(written_dfs[1]).split("Exchange", 1)[1]
    assert collect_multiset(written_dfs[1]) == collect_multiset(
        star.dim_recipient(Table(spark, lakehouse.silver_payments).read())
    )
