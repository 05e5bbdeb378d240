"""End-to-end pipeline from source files to the published star schema, with a quality gate after each layer::

    landing ─┬─ general load ── gate ──┬─ silver ── gate ── gold ── gate ── publish
             └─ research load ─ gate ──┘

Each completed stage is recorded in the run log, so restarting with the same run ID skips it.
A run builds its silver table and star schema separately from the published ones, and publishes
them only after the final quality gate.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import PAYMENT_DATASETS, Dataset
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import bronze, gold, landing, merge, silver, star
from tallyhouse.plans.runs import (
    FAILED,
    SKIPPED,
    SUCCEEDED,
    RunLog,
    RunRejectedError,
    StageOutcome,
)
from tallyhouse.plans.silver import SILVER_SOURCES
from tallyhouse.quality.checks import Expectation
from tallyhouse.quality.expectations import GATES
from tallyhouse.quality.gate import GateReport, run_gate
from tallyhouse.sources.compaction import TARGET_FILE_BYTES
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import map_concurrently

log = logging.getLogger(__name__)

STAGES = (
    "landing",
    "bronze_general_load",
    "bronze_research_load",
    "gate_bronze_general",
    "gate_bronze_research",
    "silver_payments",
    "gate_silver_payments",
    "gold_star_schema",
    "gate_gold_fact",
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partition columns for bronze, silver and the gold fact table. Columns missing from a table are ignored."""

    bronze: Sequence[str] = bronze.PARTITION_BY
    silver: Sequence[str] = silver.PARTITION_BY
    gold: Sequence[str] = gold.PARTITION_BY


@dataclass(frozen=True)
class GateTarget:
    """The tables a quality gate validates and the stage that writes them."""

    stage: str
    tables: Sequence[str]


@dataclass(frozen=True)
class RefreshOptions:
    """Run configuration. Defaults to a full refresh of the source extracts with quality gates enforced.

    ``datasets`` are loaded into bronze, and ``silver_sources`` maps the codes of those that feed silver to
    their payment category. ``peers`` filters the loads to the listed manufacturers, unless
    ``restrict_to_peers`` is off. ``earlier_bronze`` lists tables from previous loads, which are validated and
    transformed together with this run's files (the latest load) but not copied. A partial run replaces a
    published full run only if ``replace_full_star`` is set.
    """

    enforce: bool = True
    gates: Mapping[str, Sequence[Expectation]] = field(default_factory=lambda: GATES)
    scope: landing.LandingScope = landing.LandingScope()
    land_in_place: bool = False
    head_records: int | None = None
    datasets: Sequence[Dataset] = tuple(PAYMENT_DATASETS.values())
    keep_undeclared_columns: bool = True
    peers: DataFrame | None = None
    restrict_to_peers: bool = True
    earlier_bronze: Sequence[silver.BronzeSource] = ()
    silver_sources: Mapping[str, str] = field(default_factory=lambda: SILVER_SOURCES)
    partition_by: PartitionConfig = PartitionConfig()
    cluster_silver: bool = False
    compact_tables: bool = True
    gold_file_bytes: int = TARGET_FILE_BYTES
    replace_full_star: bool = False

    def __post_init__(self) -> None:
        if not self.silver_sources or self.silver_sources.keys() - {
            dataset.code for dataset in self.datasets
        }:
            raise ValueError(
                "Silver needs at least one source, and each must be a dataset that is loaded"
            )


@dataclass(frozen=True)
class RefreshReport:
    """A run's stage outcomes in execution order, and whether its star schema was published (``served``)."""

    run_id: str
    stages: Mapping[str, StageOutcome]
    served: bool

    @property
    def accepted(self) -> bool:
        """True if no quality gate rejected the run."""
        return all(outcome.status != FAILED for outcome in self.stages.values())

    @property
    def covers_subset(self) -> bool:
        """True if the run excluded files, records or manufacturers, so it does not represent the full population."""
        return any(outcome.subset for outcome in self.stages.values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                stage,
                outcome.status,
                outcome.row_count,
                outcome.checks_passed,
                outcome.checks_failed,
                outcome.total_usd and Decimal(outcome.total_usd),
            )
            for stage, outcome in self.stages.items()
        ]
        count_fields = "row_count bigint, checks_passed bigint, checks_failed bigint"
        return create_report_df(
            spark,
            rows,
            f"stage string, status string, {count_fields}, total_usd decimal(38,2)",
        )


def refresh(
    spark: SparkSession,
    source_path: str,
    lakehouse: Lakehouse,
    run_id: str,
    options: RefreshOptions | None = None,
    on_progress: Callable[[str], None] = lambda step: None,
) -> RefreshReport:
    """Run or resume the pipeline. A rejected run writes a failure notice and leaves published data unchanged.

    ``on_progress`` is called with the name of each stage and gold table as it completes.
    """
    run = Run(spark, lakehouse, run_id, options or RefreshOptions(), on_progress)
    completed = run.log.outcomes
    log.info(
        "Starting run %s, which has finished %s so far",
        run_id,
        sorted(completed) or "nothing",
    )

    def run_if_pending(stage: str, job: Callable[[], object]) -> None:
        if stage not in completed:
            job()

    def run_gate_if_pending(gate: str) -> None:
        if gate in run.gates:
            run_if_pending(gate, lambda: run.gate(gate, once_per_run=True))

    def load_and_validate(dataset: Dataset) -> None:
        run_if_pending(f"bronze_{dataset.name}_load", lambda: run.load(dataset))
        run_gate_if_pending(f"gate_bronze_{dataset.name}")

    run_if_pending("landing", lambda: run.land(source_path))
    map_concurrently(spark, load_and_validate, run.options.datasets)
    if not run.log.failed_gates:
        run_if_pending("silver_payments", run.build_silver)
        run_gate_if_pending("gate_silver_payments")
    if not run.log.failed_gates:
        run_if_pending("gold_star_schema", run.build_gold)
        run_gate_if_pending("gate_gold_fact")

    if run.log.failed_gates:
        run_if_pending("failure_notice", run.give_notice)
    elif blocking_reason := run.objection_to_serving():
        log.warning("%s", blocking_reason)
    else:
        run_if_pending("serving", run.serve)
    extra_bronze_stages = sorted(
        stage for stage in completed.keys() - set(STAGES) if "bronze" in stage
    )
    stages = {
        stage: completed.get(stage, StageOutcome(SKIPPED))
        for stage in (*STAGES, *extra_bronze_stages)
    }
    return RefreshReport(run_id, stages, "serving" in completed)


class Run:
    """The stages of one pipeline run, called by ``refresh`` or a scheduler. Each stage records its outcome."""

    def __init__(
        self,
        spark: SparkSession,
        lakehouse: Lakehouse,
        run_id: str,
        options: RefreshOptions,
        on_progress: Callable[[str], None] = lambda step: None,
    ):
        self.spark = spark
        self.lakehouse = lakehouse
        self.run_id = run_id
        self.options = options
        self.log = RunLog(spark, lakehouse, run_id)
        self.silver_path = lakehouse.silver_of(run_id)
        self.star_path = lakehouse.star(run_id)
        self.sources = silver.bronze_sources(
            lakehouse.bronze, options.datasets, options.silver_sources
        )
        self._on_progress = on_progress

    @property
    def gates(self) -> dict[str, GateTarget]:
        """The quality gates the run must pass, mapped to their targets."""
        options = self.options
        targets = {
            "gate_silver_payments": GateTarget("silver_payments", [self.silver_path]),
            "gate_gold_fact": GateTarget(
                "gold_star_schema", [f"{self.star_path}/{star.FACT}"]
            ),
        }
        for dataset in options.datasets:
            category, table_path = options.silver_sources.get(
                dataset.code
            ), self.lakehouse.bronze_table(dataset)
            earlier_paths = [
                source.path
                for source in options.earlier_bronze
                if source.category == category
            ]
            targets[f"gate_bronze_{dataset.name}"] = GateTarget(
                f"bronze_{dataset.name}_load", [*earlier_paths, table_path]
            )
        return {gate: targets[gate] for gate in options.gates if gate in targets}

    def land(self, source_path: str) -> StageOutcome:
        """Land the source files and set the load timestamp shared by all rows in the run."""
        options = self.options
        land_kwargs = {
            "in_place": options.land_in_place,
            "head_records": options.head_records,
            "datasets": options.datasets,
        }
        result = landing.land(
            self.spark,
            source_path,
            self.lakehouse.landing,
            self.run_id,
            options.scope,
            **land_kwargs,
        )
        earlier_dfs = (
            silver.read_sources(self.spark, options.earlier_bronze)
            if options.earlier_bronze
            else {}
        )
        loaded_at = (
            bronze.next_load_timestamp(earlier_dfs.values())
            if earlier_dfs
            else bronze.utc_now()
        )
        subset_conditions = {
            "head extracts": options.head_records,
            "files in scope": any(
                landing.parse_dataset_code(name) in SILVER_SOURCES
                for name in result.out_of_scope
            ),
        }
        details = {**asdict(result), "loaded_at": loaded_at.isoformat()}
        subset = [reason for reason, applies in subset_conditions.items() if applies]
        return self._record(
            "landing", row_count=result.files_landed, details=details, subset=subset
        )

    def load(self, dataset: Dataset, append: bool = False) -> StageOutcome:
        """Load a dataset into bronze from the run's manifest, or from the landing folder if there is no manifest."""
        options = self.options
        landing_details = self.log.outcomes.get("landing", StageOutcome()).details
        manifest_path = landing.find_manifest_path(
            self.spark, self.lakehouse.landing, self.run_id
        )
        result = bronze.load_bronze(
            bronze.get_landed_files(
                self.spark, dataset, self.lakehouse.landing, manifest_path
            ),
            dataset,
            self.lakehouse.bronze_table(dataset),
            self.lakehouse.quarantine,
            self.run_id,
            loaded_at=(
                datetime.fromisoformat(landing_details["loaded_at"])
                if landing_details
                else None
            ),
            peers=options.peers if options.restrict_to_peers else None,
            append=append,
            keep_undeclared=options.keep_undeclared_columns,
            partition_by=options.partition_by.bronze,
        )
        stage = f"bronze_{dataset.name}_load"
        subset = ["peer group"] if result.peers_only else []
        return self._record(
            stage, row_count=result.rows_written, details=asdict(result), subset=subset
        )

    def build_silver(self) -> StageOutcome:
        """Build the run's silver table from the bronze tables."""
        options = self.options
        gold.ensure_not_published(self.spark, self.star_path)
        sources = [*options.earlier_bronze, *self.sources]
        result = silver.build_silver(
            self.spark,
            sources,
            self.silver_path,
            self.run_id,
            options.partition_by.silver,
            options.cluster_silver,
        )
        return self._record(
            "silver_payments",
            row_count=result.rows_out,
            total_usd=str(result.total_usd),
            details={**asdict(result), "total_usd": str(result.total_usd)},
            subset=self._subset_in_bronze(),
        )

    def build_gold(
        self, entities: Sequence[str] = tuple(star.ENTITIES)
    ) -> StageOutcome:
        """Build the run's star schema from its silver table without publishing it."""
        results = gold.build_star(
            self.spark,
            self.silver_path,
            self.star_path,
            self.run_id,
            entities,
            self.options.compact_tables,
            on_stored=self._on_progress,
            partition_by=self.options.partition_by.gold,
            file_bytes=self.options.gold_file_bytes,
        )
        row_counts = {result.entity: result.rows_written for result in results}
        last_result = results[-1]
        total_usd = (
            None if last_result.total_usd is None else str(last_result.total_usd)
        )
        return self._record(
            "gold_star_schema",
            row_count=row_counts.get(star.FACT),
            total_usd=total_usd,
            details=row_counts,
        )

    def gate(
        self, gate: str, rows: DataFrame | None = None, once_per_run: bool = False
    ) -> GateReport:
        """Run a quality gate on its tables, or on uncommitted ``rows`` if given. Failures are recorded, not raised."""
        if rows is None:
            rows = union_by_name(
                Table(self.spark, path).read() for path in self.gates[gate].tables
            )
        checks = self.options.gates[gate]
        results_path = self.lakehouse.check_results
        report = run_gate(
            self.spark,
            gate,
            rows,
            checks,
            results_path,
            self.run_id,
            False,
            once_per_run=once_per_run,
        )
        self._record(
            gate,
            status=FAILED if report.errors and self.options.enforce else SUCCEEDED,
            row_count=report.rows_checked,
            checks_passed=report.checks_passed,
            checks_failed=report.checks_failed,
            details={
                "failed_errors": [error.asDict() for error in report.errors],
                "message": report.failure_message,
            },
        )
        return report

    def objection_to_serving(self) -> str | None:
        """Return the reason this run cannot be published, or None if it can."""
        if self.log.failed_gates:
            return f"Run {self.run_id} was rejected by {self.log.failed_gates}"
        pending_gates = [
            gate
            for gate, target in self.gates.items()
            if not self.log.has_run_since(gate, target.stage)
        ]
        if pending_gates and self.options.enforce:
            return f"Run {self.run_id} has yet to pass {pending_gates}"
        published = gold.find_published_star(self.spark, self.lakehouse.gold)
        if (
            self.log.subset
            and published
            and not published.subset
            and not self.options.replace_full_star
        ):
            return (
                f"Run {self.run_id} covers only a subset ({', '.join(self.log.subset)}), so the full star of "
                f"run {published.run_id} stays served; set replace_full_star to serve it all the same"
            )
        return None

    def serve(self) -> StageOutcome:
        """Publish the run's silver table and star schema, or raise ``RunRejectedError`` if publishing is blocked."""
        if blocking_reason := self.objection_to_serving():
            raise RunRejectedError(blocking_reason)
        gold.publish_star(
            self.spark,
            self.lakehouse.gold,
            self.star_path,
            self.run_id,
            self.silver_path,
            self.log.subset,
        )
        return self._record("serving", details={"served": self.star_path})

    def merge(self) -> StageOutcome:
        """Merge this run's bronze rows into the published silver table and star schema if the quality gates pass.

        Silver is committed last, so retrying an interrupted merge detects the same changes and finishes applying them.
        """
        published = gold.get_published_star(self.spark, self.lakehouse.gold)
        conformed = silver.conform_all(silver.read_sources(self.spark, self.sources))
        revision = merge.prepare_merge(
            conformed.where(conformed["_ingest_run_id"] == self.run_id),
            published.silver_path,
        )
        payments = revision.preview()
        self.gate("gate_silver_payments", payments)
        self.gate("gate_gold_fact", star.fact_payment(payments))
        if self.log.failed_gates:
            raise RunRejectedError(
                f"Run {self.run_id} was rejected; see {self.give_notice().details['notice_path']}"
            )
        updates = gold.update_star(payments, revision.changes, published.path)
        action_counts = (
            merge.build_change_log(revision.publish())
            .groupBy("action")
            .count()
            .collect()
        )
        return self._record(
            "merge",
            details={
                "payments": dict(action_counts),
                "star": list(map(asdict, updates)),
            },
        )

    def give_notice(self) -> StageOutcome:
        """Write a failure notice with the run ID and each failed error-level check."""
        gate_details = {
            gate: self.log.outcomes[gate].details for gate in self.log.failed_gates
        }
        journal = Journal(self.spark, self.lakehouse.failure_notice(self.run_id))
        path = journal.write({"run_id": self.run_id, "failed_gates": gate_details})
        log.error(
            "Run %s was rejected by %s; the served star is unchanged. See %s",
            self.run_id,
            list(gate_details),
            path,
        )
        return self._record("failure_notice", details={"notice_path": path})

    def _subset_in_bronze(self) -> list[str]:
        """Return the reasons bronze is incomplete: missing tables or partial loads by other runs."""
        reasons = (
            {"some datasets"}
            if SILVER_SOURCES.keys() - self.options.silver_sources.keys()
            else set()
        )
        for source in self.sources:
            table = Table(self.spark, source.path)
            run_subsets = [
                RunLog(self.spark, self.lakehouse, run_id).subset
                for run_id in table.labels()
                if run_id != self.run_id
            ]
            if not table.exists():
                reasons.add("some datasets")
            elif all(run_subsets):
                reasons.update(*run_subsets)
        return sorted(reasons)

    def _record(self, stage: str, **outcome_fields) -> StageOutcome:
        outcome = self.log.record(stage, StageOutcome(**outcome_fields))
        self._on_progress(stage)
        return outcome
