"""Check history by run. A retry overwrites its own run's results without affecting other runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallylake.functions.sqltext import literals
from tallylake.monitoring.results import FACTS_STAGE, FAILED
from tallylake.operators.reshape import named
from tallylake.operators.versions import latest_per_key

HISTORY_KEY = ("workspace_id", "run_key", "check_id")
ENTRY_ORDER = ("executed_at", "entry_id")

# A job parameter that the scheduler failed to resolve keeps its template braces. All such runs
# would share one id and overwrite each other.
PLACEHOLDER_DELIMITERS = ("{{", "}}")
IS_UNRESOLVED = f"(run_id LIKE ANY ({literals(f'%{delimiter}%' for delimiter in PLACEHOLDER_DELIMITERS)})) IS TRUE"
# Run ids that indicate a manual trigger. Each manual attempt is treated as a separate run.
MANUAL_RUN_IDS = ("", "manual")


def require_resolved_run_id(run_id: str) -> None:
    if any(delimiter in run_id for delimiter in PLACEHOLDER_DELIMITERS):
        raise ValueError(f"the run id {run_id!r} is an unresolved job parameter")


def get_history_entries(check_log: DataFrame) -> DataFrame:
    """Drop entries with unresolved run ids and add `run_key`, which is unique per manual attempt."""
    is_manual = f"coalesce(trim(run_id), '') IN ({literals(MANUAL_RUN_IDS)})"
    run_key = f"IF({is_manual}, concat('manual-', attempt_id), trim(run_id))"
    return check_log.filter(f"NOT {IS_UNRESOLVED}").withColumn("run_key", expr(run_key))


def build_history(check_log: DataFrame) -> DataFrame:
    """Return the latest entry per run and check, equivalent to upserting the whole log."""
    return latest_per_key(get_history_entries(check_log), HISTORY_KEY, ENTRY_ORDER)


def summarise_runs(history: DataFrame) -> DataFrame:
    """Return each run's start, check and failure counts, and whether it reached the facts stage."""
    return history.groupBy("workspace_id", "run_key").agg(
        *named(
            started_at="min(executed_at)",
            checks="count(*)",
            failed=f"count_if(outcome = '{FAILED}')",
            reached_facts=f"bool_or(stage = '{FACTS_STAGE}')",
        )
    )


def get_open_failures(history: DataFrame) -> DataFrame:
    """List each run's checks whose latest result failed. Assumes one row per run and check."""
    return history.groupBy("workspace_id", "run_key").agg(
        *named(
            checks="count(*)",
            last_executed_at="max(executed_at)",
            failed_checks=f"sort_array(collect_list(check_id) FILTER (WHERE outcome = '{FAILED}'))",
        )
    )
