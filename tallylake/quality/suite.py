"""Run the registered data quality checks as one stage of a load."""

import tomllib
from collections.abc import Iterable
from functools import cache, partial
from importlib.resources import files

from pyspark.sql import DataFrame

from tallylake.load import Load
from tallylake.monitoring.results import QUALITY_STAGE, CheckMetadata, CheckResult
from tallylake.monitoring.store import store_results_and_apply_gate
from tallylake.operators.reshape import named
from tallylake.quality.checks import CHECKS, OTHER_CHECKS, RESPONSE_CHECKS, CheckInputs
from tallylake.runtime import run_concurrently, scratch_scope, create_literal_df

ROWS_CHECKED = "rows checked"


@cache
def declared_checks() -> dict[str, CheckMetadata]:
    """Load the metadata for every check that the stage must report."""
    configs = tomllib.loads(
        files(__package__).joinpath("checks.toml").read_text("utf-8")
    )
    return {
        name: CheckMetadata(check_id=name, **config) for name, config in configs.items()
    }


def evaluate_check(inputs: CheckInputs, name: str) -> CheckResult:
    """Aggregate a check's detail rows on the cluster and collect only the summary row."""
    check = CHECKS[name]
    details = check.evidence(inputs)
    failed_count_sql = "count_if(NOT passed)" if "passed" in details.columns else "NULL"
    metric_exprs = {ROWS_CHECKED: "count(*)", **check.figures}
    summary = details.agg(
        *named(_outcome=check.outcome, _failed=failed_count_sql, **metric_exprs)
    ).first()
    metrics = {label: summary[label] for label in metric_exprs}
    return CheckResult(
        declared_checks()[name], summary["_outcome"], metrics, summary["_failed"]
    )


def evaluate_checks(inputs: CheckInputs, names: Iterable[str]) -> list[CheckResult]:
    return run_concurrently(
        inputs.raw.spark, [partial(evaluate_check, inputs, name) for name in names]
    )


def run_suite(load: Load) -> DataFrame:
    """Check the stored Silver tables, saving results before the quality gate can fail a strict run."""
    inputs = CheckInputs(load.raw, load.lake)

    def run_response_checks() -> list[CheckResult]:
        inputs.share()
        return evaluate_checks(inputs, RESPONSE_CHECKS)

    def run_other_checks() -> list[CheckResult]:
        inputs.share_traits()
        return evaluate_checks(inputs, OTHER_CHECKS)

    with scratch_scope(load.spark):
        jobs = [run_response_checks, run_other_checks]
        results = [
            result for group in run_concurrently(load.spark, jobs) for result in group
        ]
    store_results_and_apply_gate(load, QUALITY_STAGE, results, list(declared_checks()))
    rows = [
        (
            r.card.check_id,
            r.figures[ROWS_CHECKED],
            r.affected_rows,
            r.outcome,
            r.measured,
        )
        for r in results
    ]
    schema = """check_name string, rows_checked bigint, rows_failed bigint, outcome string,
                measured string"""
    return create_literal_df(load.spark, rows, schema)
