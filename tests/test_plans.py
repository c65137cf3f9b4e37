"""Tests for pipeline stages, retries, run locking, recovery, idempotency and the full refresh."""

import pytest

from tallylake import plain_sql
from tallylake.catalog.store import DICTIONARY_EXPORT
from tallylake.errors import DataError, QualityCheckError, RunInProgressError
from tallylake.gold.tables import DIM_MODE
from tallylake.plans import queries
from tallylake.plans.drills import REPEAT_REPORT, require_identical_versions
from tallylake.plans.refresh import full_refresh
from tallylake.plans.stages import Journal, exclusive_run, run_stages
from tallylake.runtime import materialise
from tallylake.silver.store import store_respondents
from tallylake.silver.tables import RESPONDENTS
from tallylake.storage.lakehouse import Lakehouse
from tests.support import (
    uri_to_path,
    build_identity_crosswalk,
    sheet,
    run_reference_sql,
)


def get_started_stages(load) -> list[str]:
    events = Journal(load.lake.folder, load.run_id).events()
    return [event["stage"] for event in events if event["event"] == "started"]


def make_flaky_stage(*errors: Exception):
    """Return a stage that raises the given errors in order, one per call, and then succeeds."""
    remaining_errors = list(errors)

    def stage(_):
        if remaining_errors:
            raise remaining_errors.pop(0)

    return stage


def test_failed_stage_is_retried_once_and_resumed_on_next_launch(load_of):
    load = load_of("2027/01 a")
    stages = {
        "a": make_flaky_stage(OSError()),
        "b": make_flaky_stage(OSError(), OSError()),
        "c": make_flaky_stage(),
    }
    with pytest.raises(OSError):
        run_stages(load, stages)
    assert get_started_stages(load) == ["a", "a", "b", "b"]
    run_stages(load, stages)
    assert get_started_stages(load)[4:] == ["b", "c"]


@pytest.mark.parametrize("run_id", ["manual", " "])
def test_each_manual_run_gets_new_run_id(load_of, run_id):
    load, run_ids = load_of(run_id), []
    for _ in range(2):
        run_stages(load, {"a": lambda stage_load: run_ids.append(stage_load.run_id)})
    assert len(set(run_ids)) == 2


def test_second_manual_run_loads_changed_input(lake, load_of):
    for responses in ([sheet(1)], [sheet(1), sheet(2)]):
        load = load_of(
            "manual",
            survey_responses=responses,
            arrangement_crosswalk=build_identity_crosswalk(),
        )
        run_stages(load, {"silver": store_respondents})
        assert lake.by_name(RESPONDENTS).count() == len(responses)


def test_quality_check_failure_is_not_retried(load_of):
    load = load_of()
    with pytest.raises(QualityCheckError):
        run_stages(
            load, {"a": make_flaky_stage(QualityCheckError()), "b": make_flaky_stage()}
        )
    assert get_started_stages(load) == ["a"]


def test_lakehouse_lock_prevents_concurrent_runs(lake, load_of):
    load = load_of()
    with exclusive_run(lake.folder):
        with pytest.raises(RunInProgressError):
            run_stages(load, {"a": make_flaky_stage()})
        assert get_started_stages(load) == []
        run_stages(load, {"a": make_flaky_stage()}, take_over=True)
    run_stages(load_of("run-2"), {"a": make_flaky_stage()})


def test_resumed_run_reruns_only_failed_stage(spark, sample):
    silver_tables = ("silver_respondents", "silver_telework", "silver_occupation")
    silver_count = sum(len(run_reference_sql(name, sample)) for name in silver_tables)
    stages = {
        row.stage: row[1:]
        for row in queries.refresh_resume_after_stop(spark, sample).collect()
    }
    assert stages.pop("dimensions")[:2] == (1, 1)
    assert stages == {
        "silver": (1, 1, silver_count),
        "facts": (2, 2, silver_count),
        "integrity": (1, 2, 3),
    }


def test_refresh_is_idempotent(spark, awkward):
    report = {
        row.table_name: row
        for row in queries.refresh_idempotency_check(spark, awkward).collect()
    }
    assert len({row.fingerprint for row in report.values()}) == 11
    row_count = len(run_reference_sql("silver_respondents", awkward))
    assert report["fact_response"][1:6] == (row_count, row_count, 0, 0, True)


def test_version_mismatch_raises_after_writing_report(spark, lake):
    with pytest.raises(DataError, match="dim_mode"):
        require_identical_versions(
            lake, {DIM_MODE: spark.range(3)}, {DIM_MODE: spark.range(1, 4)}
        )
    assert lake.current_export(REPEAT_REPORT)


def test_full_refresh_populates_and_documents_every_layer(spark, sample, tmp_path):
    scratch_root = uri_to_path(materialise(spark.range(1)).inputFiles()[0]).parents[1]
    scratch_before = set(scratch_root.iterdir())
    summary = full_refresh(spark, sample, str(tmp_path), "run-1").collect()
    assert set(scratch_root.iterdir()) == scratch_before
    row_counts = {row.table_name: row.row_count for row in summary}
    assert len(row_counts) == 19 and all(row_counts.values())
    assert (row_counts["quality_suite_run"], row_counts["remote_logit_model"]) == (
        22,
        10,
    )
    for name in row_counts.keys() & plain_sql.names():
        assert row_counts[name] == len(run_reference_sql(name, sample))
    assert spark.table("tallylake_gold.check_history").count() == 22 + 3
    assert spark.table("tallylake_gold.home_vs_rest").count() == len(
        run_reference_sql("home_vs_rest", sample)
    )

    lake = Lakehouse(spark, str(tmp_path))
    part_files = uri_to_path(lake.current_export(DICTIONARY_EXPORT)).glob("*/*/part-*")
    dictionary = "".join(file.read_text() for file in part_files)
    for layer in ("bronze", "silver", "gold"):
        assert all(
            f"### {table}\n" in dictionary
            for table in lake.tables(layer) + lake.views(layer)
        )
    assert (
        f"| vintage | int | 0 of {row_counts['fact_response']} |" in dictionary
        and "observed from" in dictionary
    )

    initial_files = lake.read(DIM_MODE).inputFiles()
    assert full_refresh(spark, sample, str(tmp_path), "run-1").collect() == summary
    with pytest.raises(QualityCheckError):
        full_refresh(spark, sample, str(tmp_path), "run-2", strict=True)
    assert lake.read(DIM_MODE).inputFiles() == initial_files
    assert full_refresh(spark, sample, str(tmp_path), "run-3").collect() == summary
    assert lake.read(DIM_MODE).inputFiles() != initial_files


def test_non_strict_refresh_handles_empty_input(spark, empty, caplog):
    row_counts = dict(
        queries.lakehouse_full_refresh(spark, empty).drop("layer").collect()
    )
    assert (
        row_counts["fact_response"],
        row_counts["dim_period"],
        row_counts["remote_logit_model"],
    ) == (0, 1, 0)
    assert "model can't be fitted" in caplog.text
