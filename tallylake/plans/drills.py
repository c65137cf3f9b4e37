"""Drills that verify on real input that a load is resumable and idempotent."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallylake.errors import DataError
from tallylake.gold import tables as gold
from tallylake.gold.store import (
    FACT_LOAD_SPECS,
    check_facts,
    store_dimensions,
    store_facts,
)
from tallylake.load import Load
from tallylake.monitoring.store import CHECK_HISTORY
from tallylake.operators.compare import compare_versions
from tallylake.plans.stages import FINISHED, STARTED, Journal, Stages, run_stages
from tallylake.runtime import run_concurrently, create_literal_df
from tallylake.silver import tables as silver
from tallylake.silver.store import store_tables
from tallylake.storage.exports import export_json
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import Table, drop_internal_columns

STAR_STAGES: Stages = {
    "silver": partial(store_tables, wanted=silver.STAR_SOURCES),
    "dimensions": store_dimensions,
    "facts": store_facts,
}
CHECKED_STAR_STAGES: Stages = {**STAR_STAGES, "integrity": check_facts}
STAGE_TABLES = {
    "silver": (silver.RESPONDENTS, silver.TELEWORK, silver.OCCUPATION),
    "dimensions": gold.DIMENSIONS,
    "facts": gold.FACTS,
    "integrity": (CHECK_HISTORY,),
}
# Tables derived from the input data. The run history is excluded because it is expected to grow.
REPEATABLE_TABLES = (
    *STAGE_TABLES["silver"],
    gold.DIM_PERIOD,
    gold.DIM_GEOGRAPHY,
    gold.DIM_PROFILE,
    gold.DIM_MODE,
    gold.DIM_ACTIVITY,
    *gold.FACTS,
)
REPEAT_REPORT = "repeat_report"


class _SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing retries and leaving the stage unfinished."""


def _store_one_fact_and_crash(load: Load) -> None:
    store_facts(load, FACT_LOAD_SPECS[:1])
    raise _SimulatedCrash


def run_resume_drill(load: Load) -> DataFrame:
    """Simulate a crash after one fact table is written, resume the run and summarise each stage."""
    with suppress(_SimulatedCrash):
        run_stages(load, {**CHECKED_STAR_STAGES, "facts": _store_one_fact_and_crash})
    lake = Lakehouse(load.spark, load.lake.folder.root, load.lake.name)
    run_stages(replace(load, lake=lake), CHECKED_STAR_STAGES)
    events = Journal(lake.folder, load.run_id).events()

    def summarise_stage(stage: str) -> tuple:
        stage_events = [event for event in events if event["stage"] == stage]
        start_count = sum(event["event"] == STARTED for event in stage_events)
        launch = next(
            event["launch"] for event in stage_events if event["event"] == FINISHED
        )
        row_count = sum(lake.by_name(table).count() for table in STAGE_TABLES[stage])
        return stage, start_count, launch, row_count

    rows = run_concurrently(
        load.spark, [partial(summarise_stage, stage) for stage in STAGE_TABLES]
    )
    schema = "stage string, times_started int, finished_in_launch int, row_count bigint"
    return create_literal_df(load.spark, rows, schema)


def run_idempotency_drill(load: Load) -> DataFrame:
    """Load the star schema twice into the same lakehouse, and fail if the results differ."""
    snapshots = []
    for run_id in (load.run_id, f"{load.run_id}-again"):
        run_stages(replace(load, run_id=run_id), STAR_STAGES)
        snapshot = {
            table: drop_internal_columns(load.lake.read(table))
            for table in REPEATABLE_TABLES
        }
        snapshots.append(snapshot)
    return require_identical_versions(load.lake, *snapshots)


def require_identical_versions(
    lake: Lakehouse,
    first_dfs: Mapping[Table, DataFrame],
    second_dfs: Mapping[Table, DataFrame],
) -> DataFrame:
    """Compare two versions of each table, export the report, and then fail on any difference."""

    def compare_table(table: Table) -> tuple:
        comparison_df = compare_versions(first_dfs[table], second_dfs[table])
        return table.name, *comparison_df.first()

    rows = run_concurrently(
        lake.spark, [partial(compare_table, table) for table in first_dfs]
    )
    schema = """table_name string, rows_first bigint, rows_second bigint, only_first bigint,
                only_second bigint, same_fingerprint boolean, fingerprint string"""
    report_df = export_json(
        lake, REPEAT_REPORT, create_literal_df(lake.spark, rows, schema)
    )
    if changed := report_df.filter(
        "only_first + only_second > 0 OR NOT same_fingerprint"
    ).collect():
        raise DataError(f"loading again changed {[row.table_name for row in changed]}")
    return report_df
