"""Queries that run the pipeline end to end, including restart, rejected load and rerun scenarios."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.operators.joins import lookup, measure_with_join_hint, union_by_name
from tallyhouse.plans import gold, landing
from tallyhouse.plans.bronze import read_quarantine, source_file_name
from tallyhouse.plans.refresh import RefreshOptions, refresh
from tallyhouse.plans.replay import replay
from tallyhouse.plans.runs import SKIPPED
from tallyhouse.plans.silver import bronze_sources
from tallyhouse.plans.star import FACT
from tallyhouse.quality.expectations import GATES
from tallyhouse.quality.gate import read_results
from tallyhouse.queries import inputs
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import Table


class _SimulatedInterruption(Exception):
    """Raised to abort the first attempt in the restart scenario."""


def lakehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from source files to the star schema with all gates enforced, and report every stage."""
    report = refresh(
        spark,
        inputs.source_path(spark, data_dir),
        inputs.new_lakehouse(spark),
        inputs.RUN_ID,
    )
    return report.to_frame(spark)


def peer_group_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for the peer manufacturers only, and aggregate the published fact table."""
    lakehouse = inputs.new_lakehouse(spark)
    options = RefreshOptions(
        enforce=False, peers=inputs.table(spark, data_dir, "peer_manufacturers")
    )
    refresh(
        spark, inputs.source_path(spark, data_dir), lakehouse, inputs.RUN_ID, options
    )

    star = gold.get_published_star(spark, lakehouse.gold).tables
    grouped = star[FACT].groupBy("manufacturer_sk", "program_year", "payment_category")
    totals = grouped.agg(
        F.count("*").alias("payments"),
        F.count_distinct("recipient_sk").alias("recipients"),
        total().alias("total_usd"),
    )
    return lookup(totals, star["dim_manufacturer"], ["manufacturer_sk"]).select(
        "manufacturer_key", *totals.columns[1:]
    )


def lakehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after two dimensions, restart it with the same run id, and report each table's row count."""
    lakehouse = inputs.new_lakehouse(spark)
    refresh_args = (
        spark,
        inputs.source_path(spark, data_dir),
        lakehouse,
        inputs.RUN_ID,
        RefreshOptions(enforce=False),
    )

    def interrupt_gold_build(finished_step: str) -> None:
        if finished_step == "dim_manufacturer":
            raise _SimulatedInterruption

    with suppress(_SimulatedInterruption):
        refresh(*refresh_args, on_progress=interrupt_gold_build)
    refresh(*refresh_args)

    published = gold.get_published_star(spark, lakehouse.gold)
    tables = {
        **{
            f"bronze_{src.category.lower()}": Table(spark, src.path).read()
            for src in bronze_sources(lakehouse.bronze)
        },
        "quarantine": read_quarantine(spark, lakehouse.quarantine),
        "silver_payments": published.payments,
        **published.tables,
        "dq_results": read_results(spark, lakehouse.check_results),
    }

    def summarize_table(name: str) -> DataFrame:
        amount_aggs = (
            [total().alias("total_usd")] if "amount_usd" in tables[name].columns else []
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *amount_aggs,
        )

    return union_by_name(map(summarize_table, tables))


def rejected_load_keeps_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, load the source files in a second, enforced run, and report gate statuses and published totals."""
    lakehouse = inputs.lakehouse_with_star(spark, data_dir)
    options = RefreshOptions(earlier_bronze=inputs.bronze_sources(spark, data_dir))
    stages = refresh(
        spark, inputs.source_path(spark, data_dir), lakehouse, "run-2", options
    ).stages

    published = gold.get_published_star(spark, lakehouse.gold)
    fact_rows, total_usd = published.tables[FACT].agg(F.count("*"), total()).first()

    def count_errors(gate: str) -> int | None:
        return (
            None
            if stages[gate].status == SKIPPED
            else len(stages[gate].details["failed_errors"])
        )

    return create_report_df(
        spark,
        [
            (
                gate,
                stages[gate].status,
                count_errors(gate),
                published.run_id,
                fact_rows,
                total_usd,
            )
            for gate in GATES
        ],
        """gate string, status string, failed_errors bigint,
        served_run_id string, fact_rows bigint, total_usd decimal(38,2)""",
    )


def lakehouse_republication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh before and after the source is republished, and trace the published facts to source file versions."""
    lakehouse = inputs.new_lakehouse(spark)

    def refresh_and_trace_lineage(run_id: str, source: str, enforce: bool) -> DataFrame:
        refresh(
            spark,
            inputs.table_path(spark, data_dir, source),
            lakehouse,
            run_id,
            RefreshOptions(enforce=enforce),
        )
        published = gold.get_published_star(spark, lakehouse.gold)
        lineage = published.payments.select("payment_id", source_file_name()).hint(
            "merge"
        )
        grouped = lookup(published.tables[FACT], lineage, ["payment_id"]).groupBy(
            "file_name", "program_year"
        )
        file_totals = grouped.agg(
            F.count("*").alias("fact_rows"), total().alias("total_usd")
        )
        return lookup(
            file_totals,
            _read_file_versions(spark, lakehouse, published.run_id),
            ["file_name"],
        ).select(
            F.lit(run_id).alias("after_run"),
            F.lit(published.run_id).alias("served_run_id"),
            *(
                "file_name",
                "content_fingerprint",
                "program_year",
                "fact_rows",
                "total_usd",
            ),
        )

    initial_lineage = refresh_and_trace_lineage("run-1", "landed_lines", enforce=False)
    return initial_lineage.union(
        refresh_and_trace_lineage("run-2", "source_lines", enforce=True)
    )


def manifest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land two deliveries, replay the first, and return its payments with each source file's current status."""
    lakehouse = inputs.new_lakehouse(spark)
    target = inputs.new_lakehouse(spark)
    for run_id, source in (("run-1", "landed_lines"), ("run-2", "source_lines")):
        landing.land(
            spark, inputs.table_path(spark, data_dir, source), lakehouse.landing, run_id
        )
    replay(spark, lakehouse, "run-1", target)

    version = F.struct("size_bytes", "content_fingerprint")
    current_versions = _read_file_versions(spark, lakehouse, "run-2").select(
        "file_name", version.alias("now")
    )
    status = (
        F.when(F.col("now").isNull(), "withdrawn")
        .when(F.col("now") == version, "unchanged")
        .otherwise("changed")
    )
    files = lookup(
        _read_file_versions(spark, lakehouse, "run-1"), current_versions, ["file_name"]
    )
    files = files.select("file_name", "content_fingerprint", status.alias("source_now"))
    columns = "payment_id payment_category program_year payment_date amount_usd recipient_key manufacturer_name_norm"
    payments = (
        Table(spark, target.silver_payments)
        .read()
        .select(*columns.split(), source_file_name())
    )
    return lookup(payments, measure_with_join_hint(files), ["file_name"])


def _read_file_versions(
    spark: SparkSession, lakehouse: Lakehouse, run_id: str
) -> DataFrame:
    manifest = landing.read_manifest(
        spark, landing.find_manifest_path(spark, lakehouse.landing, run_id)
    )
    return manifest.select("file_name", "size_bytes", "content_fingerprint")
