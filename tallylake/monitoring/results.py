"""Check result types and constants, and conversion of a load's results to check log rows."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.runtime import create_literal_df
from tallylake.sources.raw import SCHEMAS

QUALITY_STAGE, FACTS_STAGE = "quality", "facts"

PASSED = "passed"
FAILED = "failed"
REVIEW = "review"
MEASURED, RECORDED = "measured", "recorded"
OUTCOMES = (PASSED, FAILED, REVIEW, "explained", MEASURED, RECORDED)

REAL_PROBLEM = "real_problem"
DEFENSIVE_GUARD = "defensive_guard"
CHECK_CLASSES = (REAL_PROBLEM, DEFENSIVE_GUARD)

# Workspace id used for the local lakehouse's own results.
LOCAL_WORKSPACE_ID = 0


@dataclass(frozen=True)
class CheckMetadata:
    """Describes a check's target, its expected result and how its findings are handled."""

    check_id: str
    checked_table: str
    checked_attribute: str
    quality_dimension: str
    standard_dimension: str
    severity: str
    expected: str
    treatment: str
    check_class: str = REAL_PROBLEM
    rule_type: str = "rule"

    @property
    def layer(self) -> str:
        return self.checked_table.partition(".")[0]


@dataclass(frozen=True)
class CheckResult:
    """The outcome and metrics of a check in one run."""

    card: CheckMetadata
    outcome: str
    figures: Mapping[str, int | float | None]
    affected_rows: int | None

    @property
    def measured(self) -> str:
        observed = ", ".join(
            f"{label} {_format_value(value)}" for label, value in self.figures.items()
        )
        return f"found: {observed} | expected: {self.card.expected}"


def _format_value(value: int | float | None) -> str:
    return (
        "none"
        if value is None
        else f"{value:.10g}" if isinstance(value, float) else str(value)
    )


def build_log_entries(
    spark: SparkSession, run_id: str, stage: str, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert one attempt's results to the check log schema. Later attempts get larger ids."""
    attempt_id = time.time_ns()
    executed_at = datetime.now(UTC).isoformat()
    schema = SCHEMAS["check_log"]
    entries = (
        asdict(result.card)
        | {
            "entry_id": attempt_id + index,
            "workspace_id": LOCAL_WORKSPACE_ID,
            "attempt_id": attempt_id,
            "run_id": run_id,
            "stage": stage,
            "executed_at": executed_at,
            "layer": result.card.layer,
            "outcome": result.outcome,
            "measured": result.measured,
            "affected_rows": result.affected_rows,
        }
        for index, result in enumerate(results)
    )
    columns = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, ([entry[name] for name in columns] for entry in entries), schema
    )
