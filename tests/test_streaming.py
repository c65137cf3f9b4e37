"""Tests for streaming with late corrections, duplicate deliveries and mid-batch failures."""

import re
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallylake.catalog.lake_dictionary import publish_dictionary
from tallylake.errors import QualityCheckError
from tallylake.load import Load
from tallylake.monitoring.store import CHECK_HISTORY
from tallylake.storage.folder import Folder
from tallylake.storage.lakehouse import Lakehouse
from tallylake.streaming import queries
from tallylake.streaming.feeds import follow_checks, follow_landing, landing_ledger
from tallylake.streaming.inbox import inbox_path, read_inbox, replay
from tallylake.streaming.respondents import (
    LIVE_QUARANTINE,
    LIVE_RESPONDENTS,
    LIVE_SHARES,
    RESPONSE_CHANGES,
    WORKER_CHANGES,
    follow_sheets,
)
from tests.landing_cases import CASES, landing_files, parse_expected_records
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    day,
    uri_to_path,
    build_identity_crosswalk,
    sheet,
    run_reference_sql,
    write_raw_tables,
)


@pytest.fixture
def deliver(lake):
    """Provide a function that writes a new file to a table's inbox and returns the inbox stream."""
    file_ids = count()

    def write_to_inbox(table: str, *rows: dict):
        stream_df = read_inbox(lake, table)
        folder = uri_to_path(lake.folder.path(inbox_path(table)))
        pq.write_table(
            build_arrow_table(table, rows), folder / f"{next(file_ids)}.parquet"
        )
        return stream_df

    return write_to_inbox


@pytest.fixture
def crash_once(monkeypatch):
    """Make the next write to a table fail after its files are written but before they are committed."""

    def inject_failure(table):
        original_move = Folder.move

        def fail_or_move(self, source, target):
            if target.startswith(f"{table.layer}/{table.name}/") and "=" in target:
                monkeypatch.undo()
                raise OSError("the machine is gone")
            original_move(self, source, target)

        monkeypatch.setattr(Folder, "move", fail_or_move)

    return inject_failure


def counts(lake) -> dict[str, int]:
    return dict(
        lake.by_name(LIVE_SHARES).select("arrangement", "respondents").collect()
    )


def test_corrections_retract_superseded_responses(lake, load_of, deliver):
    load = load_of(arrangement_crosswalk=build_identity_crosswalk())
    seen_ids = set()

    def ingest_batch(*responses: dict) -> dict[str, int]:
        follow_sheets(load, deliver("survey_responses", *responses))
        seen_ids.update(response["record_id"] for response in responses)
        current_df = lake.by_name(LIVE_RESPONDENTS).select("_record_id")
        output_rows = current_df.union(
            lake.by_name(LIVE_QUARANTINE).select("record_id")
        ).collect()
        assert sorted(row[0] for row in output_rows) == sorted(seen_ids)
        return counts(lake)

    hybrid_response = sheet(3, remote_work="Hybrid")
    assert ingest_batch(sheet(1), sheet(2), hybrid_response) == {
        "Remote": 2,
        "Hybrid": 1,
    }
    valid_correction = sheet(
        4, response_id="01", ingested_at=day(5), remote_work="Onsite"
    )
    invalid_correction = sheet(
        5, response_id="2", ingested_at=day(5), remote_work="At sea"
    )
    assert ingest_batch(valid_correction, invalid_correction) == {
        "Onsite": 1,
        "Hybrid": 1,
    }
    stale_responses = [
        sheet(6, response_id="1", ingested_at=day(4)),
        sheet(7, response_id="2", ingested_at=day(4)),
    ]
    assert ingest_batch(*stale_responses, hybrid_response) == {"Onsite": 1, "Hybrid": 1}
    assert dict(
        lake.by_name(LIVE_RESPONDENTS).select("response_id", "_record_id").collect()
    ) == {1: 4, 3: 3}
    quarantine_columns = ("reason", "offending", "remote_work")
    assert lake.by_name(LIVE_QUARANTINE).filter("record_id = 5").select(
        *quarantine_columns
    ).collect() == [("unmapped_arrangement", "At sea", "At sea")]
    assert ingest_batch(sheet(8, response_id="2", ingested_at=day(6))) == {
        "Onsite": 1,
        "Hybrid": 1,
        "Remote": 1,
    }
    assert lake.by_name(LIVE_QUARANTINE).filter("record_id = 5").select(
        *quarantine_columns
    ).collect() == [("superseded", "2", "At sea")]


def test_batch_writes_are_incremental_and_restart_recovers_state(
    spark, lake, load_of, deliver
):
    load = load_of(arrangement_crosswalk=build_identity_crosswalk())
    follow_sheets(load, deliver("survey_responses", *map(sheet, range(500))))
    root = uri_to_path(lake.folder.root)
    stream_df = deliver("survey_responses", sheet(500))
    existing_files = set(root.rglob("*.parquet"))
    follow_sheets(load, stream_df)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(root.rglob("*.parquet")) - existing_files
        )
        == 3
    )
    restarted_lake = Lakehouse(spark, lake.folder.root, f"{lake.name}_again")
    follow_sheets(replace(load, lake=restarted_lake), stream_df)
    assert (
        restarted_lake.by_name(LIVE_RESPONDENTS).count()
        == counts(restarted_lake)["Remote"]
        == 501
    )


def test_full_rows_are_shuffled_only_for_duplicate_keys(
    lake, load_of, deliver, written_plans
):
    correction = sheet(3, response_id="1", ingested_at=day(5), remote_work="Onsite")
    stream_df = deliver(
        "survey_responses", sheet(1), sheet(2), correction, sheet(4, response_id=None)
    )
    follow_sheets(load_of(arrangement_crosswalk=build_identity_crosswalk()), stream_df)
    reasons = lake.read(RESPONSE_CHANGES).select("_record_id", "reason").collect()
    assert_same_rows(reasons, [(1, "superseded"), (2, None), (3, None), (4, "bad_id")])
    (plan,) = (plan for plan in written_plans if "AS change#" in plan)
    operators = " ".join(
        re.findall("Exchange hash|LeftSemi|FileScan|arrived_sheets", plan)
    )
    assert "Exchange hash LeftSemi FileScan arrived_sheets" in operators
    assert "Exchange hash FileScan arrived_sheets" not in operators


def test_strict_stream_fails_on_unmapped_label_before_applying_changes(
    lake, load_of, deliver
):
    strict_load = load_of(strict=True, arrangement_crosswalk=build_identity_crosswalk())
    follow_sheets(strict_load, deliver("survey_responses", sheet(1)))
    stream_df = deliver("survey_responses", sheet(2), sheet(3, remote_work="At sea"))
    with pytest.raises(QualityCheckError, match="At sea"):
        follow_sheets(strict_load, stream_df)
    assert counts(lake) == {"Remote": 1}
    rule = build_identity_crosswalk()[0] | {"source_label": "At sea"}
    follow_sheets(
        load_of(strict=True, arrangement_crosswalk=[*build_identity_crosswalk(), rule]),
        stream_df,
    )
    assert counts(lake) == {"Remote": 3}


def test_check_history_is_complete_after_each_batch_and_strict_mode_rejects_unresolved_run_id(
    lake, load_of, deliver
):
    def ingest_entry(
        entry_id: int, check_id: str, day_offset: int, run_id: str = "r"
    ) -> dict[str, int]:
        entry = dict(
            entry_id=entry_id,
            workspace_id=1,
            attempt_id=1,
            stage="quality",
            executed_at=day(day_offset),
        )
        follow_checks(
            load_of(strict=True),
            deliver("check_log", entry | dict(run_id=run_id, check_id=check_id)),
        )
        return dict(
            lake.by_name(CHECK_HISTORY).select("check_id", "entry_id").collect()
        )

    assert (
        ingest_entry(1, "a", day_offset=5)
        == ingest_entry(2, "a", day_offset=4)
        == {"a": 1}
    )
    assert ingest_entry(3, "b", day_offset=1) == {"a": 1, "b": 3}
    assert ingest_entry(4, "a", day_offset=6) == {"a": 4, "b": 3}
    restarted_lake = Lakehouse(lake.spark, lake.folder.root, f"{lake.name}_again")
    follow_checks(
        replace(load_of(), lake=restarted_lake), read_inbox(restarted_lake, "check_log")
    )
    assert restarted_lake.by_name(CHECK_HISTORY).count() == 2
    with pytest.raises(QualityCheckError, match="unresolved"):
        ingest_entry(5, "a", day_offset=7, run_id="{{run}}")


@pytest.mark.parametrize("table", [WORKER_CHANGES, RESPONSE_CHANGES], ids=str)
def test_response_batch_is_applied_exactly_once_after_crash(
    lake, load_of, deliver, crash_once, table
):
    load = load_of(arrangement_crosswalk=build_identity_crosswalk())
    follow_sheets(load, deliver("survey_responses", sheet(1), sheet(2)))
    stream_df = deliver(
        "survey_responses", sheet(3, response_id="1", remote_work="Onsite"), sheet(4)
    )
    crash_once(table)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        follow_sheets(load, stream_df)
    follow_sheets(load, stream_df)
    assert counts(lake) == {"Remote": 2, "Onsite": 1}
    assert sorted(
        row._record_id for row in lake.by_name(LIVE_RESPONDENTS).collect()
    ) == [2, 3, 4]


def test_stream_quarantine_matches_batch_load_and_views_are_documented(spark, awkward):
    load = Load.scratch(spark, awkward)
    replay(load, "survey_responses", follow_sheets)
    assert len(load.lake.folder.names("checkpoints/answer_sheets/commits")) == 3
    expected = [
        (row["record_id"], row["reason"])
        for row in run_reference_sql("survey_quarantine", awkward)
    ]
    assert_same_rows(
        load.lake.by_name(LIVE_QUARANTINE).select("record_id", "reason").collect(),
        expected,
    )
    assert (
        publish_dictionary(load)
        .filter("object_type = 'VIEW'")
        .select("object_name")
        .distinct()
        .count()
        == 3
    )


def test_every_streamed_file_is_validated_and_loaded_once(spark, tmp_path):
    files = landing_files()
    expected = [
        (
            file["file_id"],
            file["kind"],
            status,
            len(parse_expected_records(file)) if status == "accepted" else 0,
        )
        for file, (status, *_) in zip(files, CASES, strict=True)
    ]
    ledger_df = queries.stream_landing_ingest(
        spark, write_raw_tables(tmp_path, landing_files=files)
    )
    assert_same_rows(ledger_df.collect(), expected)


def test_strict_stream_fails_on_rejected_file_without_data_loss(lake, load_of, deliver):
    files = landing_files()
    stream_df = deliver("landing_files", files[0], files[-1])
    with pytest.raises(QualityCheckError, match="unknown_kind"):
        follow_landing(load_of(strict=True), stream_df)
    follow_landing(load_of(), stream_df)
    assert sorted(row.loaded_rows for row in landing_ledger(lake).collect()) == [0, 2]


@pytest.mark.parametrize(
    "job", [queries.stream_arrangement_trend, queries.stream_check_history]
)
def test_empty_stream_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()
