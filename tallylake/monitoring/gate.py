"""Quality gate that decides whether a load can proceed based on a stage's check results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.functions.sqltext import literals
from tallylake.monitoring import results
from tallylake.monitoring.state import ATTEMPT_KEY
from tallylake.operators.reshape import named
from tallylake.operators.versions import latest_per_key

GO = "go"
# Check ids logged by installations. C15 has three sub-checks and belongs to the facts stage.
LOGGED_FACT_CHECKS = ("C15.1", "C15.2", "C15.3")
LOGGED_QUALITY_CHECKS = tuple(
    f"C{number:02d}" for number in range(1, 31) if number != 15
)


def evaluate_quality_gate(
    check_log: DataFrame,
    quality_checks: Sequence[str] = LOGGED_QUALITY_CHECKS,
    fact_checks: Sequence[str] = LOGGED_FACT_CHECKS,
) -> DataFrame:
    """Return each attempt's verdict ('go' or a failure reason) from the latest entry per check.

    The reported checks must exactly match those declared for the stage. A defensive guard still
    under review blocks like a failure, because an unresolved guard provides no protection.
    """
    expected_checks = f"""IF(stage = '{results.FACTS_STAGE}',
                      array({literals(fact_checks)}), array({literals(quality_checks)}))"""
    is_valid = f"""outcome IN ({literals(results.OUTCOMES)})
                AND check_class IN ({literals(results.CHECK_CLASSES)})"""
    is_open_guard = (
        f"outcome = '{results.REVIEW}' AND check_class = '{results.DEFENSIVE_GUARD}'"
    )
    counts = named(
        checks="count(*)",
        missing=f"size({expected_checks}) - count_if(array_contains({expected_checks}, check_id))",
        extra=f"count_if(NOT array_contains({expected_checks}, check_id))",
        invalid=f"count_if(({is_valid}) IS NOT TRUE)",
        failed=f"count_if(outcome = '{results.FAILED}')",
        open_guards=f"count_if({is_open_guard})",
    )
    verdict = f"""CASE WHEN missing + extra > 0 THEN 'wrong_set'
                       WHEN invalid > 0 THEN 'invalid'
                       WHEN failed + open_guards > 0 THEN 'blocked'
                       ELSE '{GO}' END AS verdict"""
    latest_entries = latest_per_key(check_log, (*ATTEMPT_KEY, "check_id"), ["entry_id"])
    return latest_entries.groupBy(*ATTEMPT_KEY).agg(*counts).selectExpr("*", verdict)
