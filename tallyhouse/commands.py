"""Scheduler entry points. Jobs use the deployment's settings and share one run id across all stages.

Each job returns a short summary, which the CLI prints as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.analytics.risk import RiskPolicy, store_risk_scores
from tallyhouse.datasets import GENERAL, OWNERSHIP
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans import gold, ownership, silver, star
from tallyhouse.plans.refresh import PartitionConfig, Run, refresh
from tallyhouse.plans.replay import replay
from tallyhouse.plans.runs import RunLog, RunRejectedError
from tallyhouse.quality.gate import GateFailedError, run_gate
from tallyhouse.settings import Settings
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import ingest, monitor, upsert
from tallyhouse.streaming.feeds import TriggerConfig

STREAMS = ("bronze", "silver", "quality")

CommandSummary = dict[str, Any]


def refresh_all(spark: SparkSession, settings: Settings, run_id: str) -> CommandSummary:
    """Run every stage from source files to the published star schema, or resume an interrupted run."""
    report = refresh(
        spark,
        settings.source,
        settings.lakehouse,
        run_id,
        settings.refresh_options(spark),
    )
    if not report.accepted:
        raise RunRejectedError(
            f"Run {run_id} was rejected; see {settings.lakehouse.failure_notice(run_id)}"
        )
    return {**asdict(report), "covers_subset": report.covers_subset}


def land_files(spark: SparkSession, settings: Settings, run_id: str) -> CommandSummary:
    """Ingest valid source files into the landing zone and write the run's manifest."""
    return _create_run(spark, settings, run_id).land(settings.source).details


def load_bronze(
    spark: SparkSession,
    settings: Settings,
    run_id: str,
    dataset: str,
    append: bool = False,
) -> CommandSummary:
    """Load a dataset's files into bronze from the run's manifest, or from the landing zone if there is no manifest."""
    return (
        _create_run(spark, settings, run_id)
        .load(settings.dataset(dataset), append)
        .details
    )


def build_silver(
    spark: SparkSession, settings: Settings, run_id: str
) -> CommandSummary:
    """Build the run's silver payments table from the bronze tables without publishing it."""
    return _create_run(spark, settings, run_id).build_silver().details


def merge_load(spark: SparkSession, settings: Settings, run_id: str) -> CommandSummary:
    """Merge this run's bronze rows into the published silver payments and star schema if the quality gates pass."""
    return {"run_id": run_id, **_create_run(spark, settings, run_id).merge().details}


def build_satellites(
    spark: SparkSession, settings: Settings, run_id: str
) -> CommandSummary:
    """Rebuild the silver tables for research studies and, if they have been loaded, ownership interests."""
    lakehouse = settings.lakehouse
    if failed_gates := RunLog(spark, lakehouse, run_id).failed_gates:
        raise RunRejectedError(f"Run {run_id} was rejected by {failed_gates}")
    ownership_path = lakehouse.bronze_table(settings.dataset(OWNERSHIP.code))
    row_counts = {
        "research_studies": silver.build_study_satellite(
            spark, _get_bronze_sources(settings), lakehouse.research_studies
        )
    }
    if Table(spark, ownership_path).exists():
        row_counts["ownership_interests"] = ownership.build_interests(
            spark, ownership_path, lakehouse.ownership_interests
        )
    return {"run_id": run_id, "rows_written": row_counts}


def check_table(
    spark: SparkSession,
    settings: Settings,
    run_id: str,
    gate: str,
    table: str | None = None,
) -> CommandSummary:
    """Run a quality gate on its default table or on ``table``, store the results, and then enforce them."""
    run = _create_run(spark, settings, run_id)
    if gate not in (settings.all_gates if table else run.gates):
        raise ValueError(
            f"Name one of the gates {list(settings.all_gates)}, and a table if the gate is your own"
        )
    if table and gate in run.gates:
        # Results for another table don't apply to the run's table, so they aren't recorded as the gate's outcome.
        report = run_gate(
            spark,
            gate,
            table,
            settings.all_gates[gate],
            settings.lakehouse.check_results,
            run_id,
            False,
        )
    else:
        report = run.gate(gate, Table(spark, table).read() if table else None)
        if gate in run.log.failed_gates:
            run.give_notice()
    if settings.enforce and report.errors:
        raise GateFailedError(report)
    return {
        "run_id": run_id,
        "gate": gate,
        "summary": report.summary,
        "checks": [r.asDict() for r in report.results],
    }


def build_gold(
    spark: SparkSession,
    settings: Settings,
    run_id: str,
    entities: Sequence[str] = tuple(star.ENTITIES),
) -> CommandSummary:
    """Build the run's star schema from its silver payments without publishing it."""
    return {
        "run_id": run_id,
        "rows_written": _create_run(spark, settings, run_id)
        .build_gold(entities)
        .details,
    }


def serve_gold(spark: SparkSession, settings: Settings, run_id: str) -> CommandSummary:
    """Publish a run that has passed its quality gates. Pass an earlier run id to roll back to that run."""
    return {"run_id": run_id, **_create_run(spark, settings, run_id).serve().details}


def replay_run(
    spark: SparkSession, settings: Settings, run_id: str, target: str
) -> CommandSummary:
    """Rebuild an earlier run's bronze and silver tables under ``target`` from its landed files."""
    datasets = list(map(settings.dataset, settings.silver_sources))
    return asdict(
        replay(
            spark,
            settings.lakehouse,
            run_id,
            Lakehouse.under(target),
            datasets,
            settings.silver_sources,
        )
    )


def score_risk(spark: SparkSession, settings: Settings, run_id: str) -> CommandSummary:
    """Score the published payments against the risk rules without modifying the star schema."""
    published_star = gold.get_published_star(spark, settings.lakehouse.gold)
    policy = RiskPolicy(**settings.risk)
    rows_written = store_risk_scores(
        published_star.payments, settings.lakehouse.risk_scores, run_id, policy
    )
    return {
        "run_id": run_id,
        "star_of_run": published_star.run_id,
        "rules_version": policy.version,
        "rows_written": rows_written,
    }


def run_stream(
    spark: SparkSession, settings: Settings, stream: str, interval: str | None = None
) -> CommandSummary:
    """Run a streaming job: bronze ingestion, silver upserts with running totals, or quality monitoring."""
    lakehouse = settings.lakehouse
    trigger = TriggerConfig(interval)
    checkpoint = lakehouse.stream_checkpoint(stream)
    if stream == "bronze":
        paths = lakehouse.landing, lakehouse.bronze, lakehouse.quarantine, checkpoint
        datasets = list(map(settings.dataset, settings.silver_sources))
        ingest.stream_into_bronze(
            spark,
            *paths,
            trigger,
            datasets,
            PartitionConfig(**settings.partition_by).bronze,
        )
    elif stream == "silver":
        tables = lakehouse.silver_payments, lakehouse.high_scrutiny_totals
        upsert.stream_high_scrutiny_totals(
            spark, _get_bronze_sources(settings), *tables, checkpoint, trigger
        )
    elif stream == "quality":
        general_path = lakehouse.bronze_table(settings.dataset(GENERAL.code))
        monitor.monitor_bronze(
            spark, general_path, lakehouse.bronze_monitor, checkpoint, trigger
        )
    else:
        raise ValueError(f"No stream is called {stream!r}; there are {STREAMS}")
    if interval:
        spark.streams.awaitAnyTermination()
    return {"stream": stream, "checkpoint": checkpoint}


def _create_run(spark: SparkSession, settings: Settings, run_id: str) -> Run:
    return Run(spark, settings.lakehouse, run_id, settings.refresh_options(spark))


def _get_bronze_sources(settings: Settings) -> list[silver.BronzeSource]:
    datasets = map(settings.dataset, settings.silver_sources)
    return silver.bronze_sources(
        settings.lakehouse.bronze, datasets, settings.silver_sources
    )
