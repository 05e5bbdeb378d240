"""Storage paths for lakehouse tables and operational metadata."""

from __future__ import annotations

from dataclasses import dataclass, fields

from tallyhouse.datasets import Dataset


@dataclass(frozen=True)
class Lakehouse:
    """The base path of each layer. ``ops`` holds the audit trail showing that the controls ran."""

    landing: str
    bronze: str
    quarantine: str
    silver: str
    gold: str
    ops: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Lakehouse:
        """Return a layout with every layer under ``root``, unless its path is given in ``overrides``."""
        return cls(
            **{layer.name: f"{root.rstrip('/')}/{layer.name}" for layer in fields(cls)}
            | overrides
        )

    def bronze_table(self, dataset: Dataset) -> str:
        return f"{self.bronze}/{dataset.table}"

    @property
    def silver_payments(self) -> str:
        """The silver table path for jobs outside a quality-gated run, such as streaming jobs."""
        return f"{self.silver}/payments"

    def silver_of(self, run_id: str) -> str:
        """Return the build path for a run's silver table, isolated from the currently published one."""
        return f"{self.silver}/builds/{run_id}/payments"

    @property
    def research_studies(self) -> str:
        return f"{self.silver}/research_studies"

    @property
    def ownership_interests(self) -> str:
        return f"{self.silver}/ownership_interests"

    def star(self, run_id: str) -> str:
        """Return the build path for a run's star schema, isolated from the currently published one."""
        return f"{self.gold}/builds/{run_id}"

    @property
    def risk_scores(self) -> str:
        return f"{self.gold}/fact_risk_score"

    @property
    def high_scrutiny_totals(self) -> str:
        return f"{self.gold}/high_scrutiny_spend"

    @property
    def check_results(self) -> str:
        return f"{self.ops}/dq_results"

    @property
    def bronze_monitor(self) -> str:
        return f"{self.ops}/bronze_monitor"

    def stream_checkpoint(self, stream: str) -> str:
        return f"{self.ops}/streams/{stream}"

    def run_log(self, run_id: str) -> str:
        return f"{self.ops}/runs/{run_id}"

    @property
    def failure_notices(self) -> str:
        return f"{self.ops}/failure_notices"

    def failure_notice(self, run_id: str) -> str:
        return f"{self.failure_notices}/{run_id}"
