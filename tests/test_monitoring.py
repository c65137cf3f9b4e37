"""Tests for quality check history and state, using sequential replay of attempts as the reference."""

from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tallylake.errors import DataError, QualityCheckError
from tallylake.monitoring import queries
from tallylake.monitoring.results import CheckMetadata, CheckResult, build_log_entries
from tallylake.monitoring.state import with_attempt_time
from tallylake.monitoring.store import (
    CHECK_HISTORY,
    CHECK_STATE,
    merge_into_state,
    store_results_and_apply_gate,
    upsert_history,
)
from tests.support import assert_same_rows, day, read_raw_rows, write_raw_tables


def result(
    check_id: str, outcome: str = "passed", layer: str = "silver", **metadata
) -> CheckResult:
    default_fields = ("a", "validity", "validity", "low", "nothing odd", "None.")
    return CheckResult(
        CheckMetadata(check_id, f"{layer}.t", *default_fields, **metadata),
        outcome,
        {"rows": 1},
        0,
    )


def record(load, stage: str, *results: CheckResult) -> None:
    store_results_and_apply_gate(
        load, stage, results, [r.card.check_id for r in results]
    )


def test_state_merge_matches_sequential_replay_of_attempts(spark, awkward):
    attempts = defaultdict(list)
    for entry in read_raw_rows("check_log", awkward):
        if not any(delimiter in (entry["run_id"] or "") for delimiter in ("{{", "}}")):
            attempts[entry["attempt_id"], entry["stage"], entry["workspace_id"]].append(
                entry
            )
    state_by_workspace = defaultdict(dict)
    for key in sorted(
        attempts, key=lambda k: (max(e["executed_at"] for e in attempts[k]), k)
    ):
        _, stage, workspace_id = key
        retained_entries = {
            check_id: entry
            for check_id, entry in state_by_workspace[workspace_id].items()
            if entry["layer"] is None
            or (entry["layer"] == "gold") != (stage == "facts")
        }
        new_entries = {
            e["check_id"]: e for e in sorted(attempts[key], key=lambda e: e["entry_id"])
        }
        state_by_workspace[workspace_id] = retained_entries | new_entries
    expected = [
        [entry["entry_id"]]
        for state in state_by_workspace.values()
        for entry in state.values()
    ]
    assert_same_rows(
        queries.check_state_merge(spark, awkward).select("entry_id").collect(), expected
    )


def test_retry_overwrites_only_its_own_results(lake, load_of):
    first_load = load_of("run-1")
    second_load = load_of("run-2")
    record(first_load, "quality", result("kept"), result("dropped"))
    record(first_load, "facts", result("C15.1", layer="gold"))
    record(first_load, "quality", result("kept", "failed"))
    record(second_load, "quality", result("kept"))
    history_df = lake.by_name(CHECK_HISTORY).select("run_key", "check_id", "outcome")
    assert sorted(history_df.collect()) == [
        ("run-1", "C15.1", "passed"),
        ("run-1", "dropped", "passed"),
        ("run-1", "kept", "failed"),
        ("run-2", "kept", "passed"),
    ]
    state_df = lake.read(CHECK_STATE).select("check_id", "run_id")
    assert dict(state_df.collect()) == {"C15.1": "run-1", "kept": "run-2"}


def test_run_summary_counts_only_latest_result_per_check(spark, tmp_path):
    results = [
        ("C01", "quality", "failed"),
        ("C02", "quality", "failed"),
        ("C01", "quality", "passed"),
    ]
    log_entries = [
        dict(entry_id=n, workspace_id=1, attempt_id=n, run_id=" r ", executed_at=day(n))
        | dict(check_id=check_id, stage=stage, outcome=outcome)
        for n, (check_id, stage, outcome) in enumerate(
            [*results, ("C15.1", "facts", "passed")]
        )
    ]
    summary_df = queries.check_run_summary(
        spark, write_raw_tables(tmp_path, check_log=log_entries)
    )
    assert_same_rows(summary_df.collect(), [(1, "r", day(1), 3, 1, True)])


def test_manual_runs_get_distinct_run_keys(lake, load_of):
    for _ in range(2):
        record(load_of("manual"), "quality", result("a"))
    assert lake.by_name(CHECK_HISTORY).select("run_key").distinct().count() == 2


def test_rejects_unresolved_run_id_or_invalid_table_name_before_writing(lake, load_of):
    with pytest.raises(ValueError, match="unresolved"):
        record(load_of("{{run}}"), "quality", result("a"))
    with pytest.raises(ValueError, match="invalid name"):
        upsert_history(lake, load_of().raw.check_log, name="history; --")
    assert lake.tables("gold") == []


def test_review_outcome_blocks_only_for_guard_checks_after_storing_results(
    lake, load_of
):
    load = load_of(strict=True)
    record(load, "quality", result("known", "review"))
    with pytest.raises(QualityCheckError, match="blocked"):
        record(
            load, "quality", result("guard", "review", check_class="defensive_guard")
        )
    assert lake.by_name(CHECK_HISTORY).count() == 2


def test_missing_check_raises_even_in_non_strict_mode(load_of):
    with pytest.raises(DataError, match="missing=1"):
        store_results_and_apply_gate(load_of(), "quality", [result("a")], ["a", "b"])


def test_legacy_state_survives_failed_merge_and_backfills_rule_type(spark, lake):
    legacy_df = build_log_entries(
        spark,
        "old",
        "facts",
        [result("C15.1", layer="gold"), result("x", layer="gold")],
    )
    lake.replace(CHECK_STATE, legacy_df.drop("rule_type"))
    attempt_df = with_attempt_time(
        build_log_entries(spark, "new", "quality", [result("C01")])
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        merge_into_state(
            lake,
            attempt_df.withColumn("outcome", raise_error("stopped").cast("string")),
        )
    assert lake.read(CHECK_STATE).count() == 2
    merged_df = merge_into_state(lake, attempt_df).select("check_id", "rule_type")
    assert dict(merged_df.collect()) == {"C15.1": "rule", "x": None, "C01": "rule"}
