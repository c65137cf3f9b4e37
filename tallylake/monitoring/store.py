"""Persistence for the history and current state of check results."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallylake.catalog.dictionary import get_annotations
from tallylake.errors import DataError
from tallylake.functions.sqltext import literals
from tallylake.load import Load
from tallylake.monitoring import history
from tallylake.monitoring.gate import GO, evaluate_quality_gate
from tallylake.monitoring.results import FAILED, REVIEW, CheckResult, build_log_entries
from tallylake.monitoring.state import STATE_KEY, merge_attempts, with_attempt_time
from tallylake.operators.versions import latest_per_key_sql
from tallylake.runtime import run_concurrently
from tallylake.storage.lakehouse import BATCH, Lakehouse
from tallylake.storage.table import Table

CHECK_HISTORY = Table("gold", "check_history", history.HISTORY_KEY)
CHECK_STATE = Table("gold", "check_state", STATE_KEY)


def _entries_table(name: str) -> Table:
    return Table("gold", f"{name}_entries", batched=True)


def create_history_view(lake: Lakehouse, name: str = CHECK_HISTORY.name) -> None:
    """Register a view of the latest entry per run and check, unless it is already in the catalog."""
    view = Table("gold", name)
    entries_table = _entries_table(name)
    if lake.exists(entries_table) and not lake.is_listed(view):
        entries_sql = (
            f"(SELECT * EXCEPT ({BATCH}) FROM {lake.qualified(entries_table)})"
        )
        latest_sql = latest_per_key_sql(
            entries_sql, history.HISTORY_KEY, history.ENTRY_ORDER
        )
        lake.define_view(view, latest_sql, get_annotations(CHECK_HISTORY))


def upsert_history(
    lake: Lakehouse,
    log: DataFrame,
    batch: int | None = None,
    name: str = CHECK_HISTORY.name,
) -> None:
    """Upsert log entries into the run history without rewriting existing entries.

    Upserts are idempotent and order-independent. The history is created if it does not exist,
    and an invalid `name` is rejected before anything is written.
    """
    lake.append(_entries_table(name), history.build_history(log), batch)
    create_history_view(lake, name)


def report_unresolved(load: Load, log: DataFrame, batch: int | None = None) -> None:
    unresolved_df = log.filter(history.IS_UNRESOLVED).select("run_id")
    load.report_rows("entries refused for an unresolved run id", unresolved_df, batch)


def merge_into_state(lake: Lakehouse, attempts: DataFrame) -> DataFrame:
    """Atomically merge the output of `with_attempt_time` into the state table."""
    state_df = lake.read(CHECK_STATE) if lake.exists(CHECK_STATE) else None
    return lake.replace(CHECK_STATE, merge_attempts(state_df, attempts))


def store_results_and_apply_gate(
    load: Load,
    stage: str,
    results: Sequence[CheckResult],
    declared_checks: Sequence[str],
) -> None:
    """Store a stage's results before enforcing the quality gate, so failed runs can be diagnosed.

    Failed checks abort the run only in strict mode. Results that don't match the declared checks,
    or that contain values outside the allowed set, indicate a bug in the checks and abort any run.
    """
    history.require_resolved_run_id(load.run_id)
    entries_df = build_log_entries(load.spark, load.run_id, stage, results)
    *_, gate = run_concurrently(
        load.spark,
        [
            partial(upsert_history, load.lake, entries_df),
            partial(merge_into_state, load.lake, with_attempt_time(entries_df)),
            evaluate_quality_gate(entries_df, declared_checks, declared_checks).first,
        ],
    )
    if gate is None or gate.missing or gate.extra or gate.invalid:
        raise DataError(
            f"stage {stage} didn't report its declared checks validly: {gate}"
        )
    if gate.verdict != GO:
        flagged = {
            r.card.check_id: r.outcome for r in results if r.outcome in (FAILED, REVIEW)
        }
        load.report(f"stage {stage} is {gate.verdict}, see {CHECK_STATE}: {flagged}")


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into about `num_batches` consecutive time ranges with similar row counts.

    Processing a large backlog in batches means that a failure loses only the current batch.
    """
    quantiles = literals(i / num_batches for i in range(1, num_batches))
    cutoffs = df.selectExpr(
        f"percentile_approx(unix_micros({time_col}), array({quantiles}), 100)"
    ).first()[0]
    before_cutoff = [
        expr(f"{time_col} < timestamp_micros({ts})")
        for ts in sorted(set(cutoffs or []))
    ]
    bounds = [lit(False), *before_cutoff, lit(True)]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(bounds)
    ]
