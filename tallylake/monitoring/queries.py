"""Jobs that process the check log collected from multiple installations."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.load import Load
from tallylake.monitoring.gate import evaluate_quality_gate
from tallylake.monitoring.history import HISTORY_KEY, build_history, summarise_runs
from tallylake.monitoring.state import ATTEMPT_TIME, STATE_KEY, with_attempt_time
from tallylake.monitoring.store import (
    CHECK_HISTORY,
    CHECK_STATE,
    split_by_time,
    merge_into_state,
    report_unresolved,
    upsert_history,
)
from tallylake.runtime import materialise
from tallylake.sources.raw import RawTables

BACKLOG_BATCHES = 3


def check_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole log into a new run history table and return that table."""
    load = Load.scratch(spark, data_dir)
    report_unresolved(load, load.raw.check_log)
    for batch in split_by_time(load.raw.check_log, "executed_at", BACKLOG_BATCHES):
        upsert_history(load.lake, batch)
    result_cols = ("stage", "executed_at", "outcome", "measured", "affected_rows")
    return load.lake.by_name(CHECK_HISTORY).select(
        *HISTORY_KEY, "entry_id", "attempt_id", *result_cols
    )


def check_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every logged attempt into a new current-state table and return that table."""
    load = Load.scratch(spark, data_dir)
    attempts = materialise(with_attempt_time(load.raw.check_log))
    for batch in split_by_time(attempts, ATTEMPT_TIME, BACKLOG_BATCHES):
        merge_into_state(load.lake, batch)
    result_cols = ("layer", "executed_at", "outcome", "affected_rows", "rule_type")
    return load.lake.read(CHECK_STATE).select(
        *STATE_KEY, "entry_id", "attempt_id", *result_cols
    )


def check_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate for every logged stage attempt."""
    return evaluate_quality_gate(RawTables(spark, data_dir).check_log)


def check_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run in the history with its start time, check count and failure count."""
    return summarise_runs(build_history(RawTables(spark, data_dir).check_log))
