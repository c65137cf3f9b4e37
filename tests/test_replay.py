"""Tests for replaying a raw table as streaming micro-batches."""

import pytest

from tallylake.streaming.inbox import process_available_batches, replay
from tests.support import sheet


@pytest.mark.parametrize(("size", "deliveries"), [(1, 1), (60, 3)])
def test_replay_delivers_each_row_once_without_sorting(
    load_of, written_plans, size, deliveries
):
    load = load_of(survey_responses=list(map(sheet, range(size))))
    batches = []

    def collect_batches(load, stream_df):
        process_available_batches(
            load.lake,
            "sheets",
            stream_df,
            lambda df, batch_id: batches.append(df.collect()),
        )

    replay(load, "survey_responses", collect_batches)
    assert len(batches) == deliveries
    assert sorted(row for rows in batches for row in rows) == sorted(
        load.raw.survey_responses.collect()
    )
    assert len(written_plans) == deliveries
    assert not any("Sort" in plan or "AS delivery#" in plan for plan in written_plans)
