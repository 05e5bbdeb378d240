"""Persist the outcome of each pipeline stage for restarts, scheduling and auditing."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.lakehouse import Lakehouse
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.journal import Journal

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


class RunRejectedError(RuntimeError):
    """Raised when a run's data must not be published. Consumers keep reading the last successful run."""


@dataclass(frozen=True)
class StageOutcome:
    """The persisted result of a stage.

    ``total_usd`` is a string to preserve its precision in JSON. ``subset`` lists the restrictions that
    limited the stage to part of the data.
    """

    status: str = SUCCEEDED
    row_count: int | None = None
    checks_passed: int | None = None
    checks_failed: int | None = None
    total_usd: str | None = None
    details: dict[str, Any] = field(default_factory=dict)
    subset: list[str] = field(default_factory=list)
    finished_at: str = field(
        default_factory=lambda: datetime.now(UTC).isoformat(timespec="microseconds")
    )


class RunLog:
    """The stage outcomes of a single run. If a stage is rerun, its latest outcome is used."""

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse, run_id: str):
        self._folder = Location(spark, lakehouse.run_log(run_id))
        stored = {
            entry.name: self._journal(entry.name).read()
            for entry in self._folder.entries()
        }
        self.outcomes = {
            stage: StageOutcome(**outcome)
            for stage, outcome in stored.items()
            if outcome
        }

    def record(self, stage: str, outcome: StageOutcome) -> StageOutcome:
        self._journal(stage).write(asdict(outcome))
        self.outcomes[stage] = outcome
        return outcome

    def has_run_since(self, gate: str, stage: str) -> bool:
        """Return whether the quality gate has run since the stage last finished."""
        gate_run = self.outcomes.get(gate)
        stage_run = self.outcomes.get(stage)
        return gate_run is not None and (
            stage_run is None or gate_run.finished_at >= stage_run.finished_at
        )

    @property
    def failed_gates(self) -> list[str]:
        return sorted(
            stage
            for stage, outcome in self.outcomes.items()
            if outcome.status == FAILED
        )

    @property
    def subset(self) -> list[str]:
        return sorted(
            {
                restriction
                for outcome in self.outcomes.values()
                for restriction in outcome.subset
            }
        )

    def _journal(self, stage: str) -> Journal:
        return Journal(self._folder.spark, f"{self._folder.path}/{stage}")
