"""Silver layer writes. Tables are published after rule validation and row count reconciliation."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from tallylake.errors import DataError
from tallylake.load import Load
from tallylake.operators.reshape import union_labelled
from tallylake.operators.sparse_join import sparse_join
from tallylake.quality.statistics import reconcile_national_totals
from tallylake.runtime import materialise, materialised, run_concurrently
from tallylake.silver import tables
from tallylake.silver.cells import (
    OCCUPATION_DATA,
    TELEWORK_DATA,
    Dataset,
    describe_faults,
    parse_cells,
    find_excluded_cells,
)
from tallylake.silver.crosswalk import build_crosswalk, find_rejected_rules
from tallylake.silver.questions import build_question_grid
from tallylake.silver.respondents import (
    UNMAPPED,
    build_quarantine,
    find_rejected,
    harmonise,
    cast_responses,
)
from tallylake.silver.statistics import build_occupation, build_telework, telework_cells
from tallylake.silver.tables import Silver
from tallylake.storage.lakehouse import StagedWrite
from tallylake.storage.table import Table


def store_crosswalk(load: Load) -> DataFrame:
    """Report invalid and conflicting rules, then replace the crosswalk table."""
    rules = load.raw.arrangement_crosswalk

    def store_rejected_rules() -> None:
        rejected_df = load.lake.replace(
            tables.CROSSWALK_REJECTS, find_rejected_rules(rules)
        )
        load.report_rows("crosswalk rules that were left out", rejected_df)

    stage = partial(load.lake.stage, tables.CROSSWALK, build_crosswalk(rules))
    staged, _ = run_concurrently(load.spark, [stage, store_rejected_rules])
    return load.lake.publish(staged)


def report_unmapped(load: Load, judged: DataFrame, batch: int | None = None) -> None:
    """Report the arrangement labels of responses rejected for having no crosswalk rule."""
    unmapped_df = judged.filter(col("reason") == UNMAPPED)
    labels_df = unmapped_df.selectExpr("vintage", "arrangement_source AS label")
    load.report_rows("work arrangements without a crosswalk rule", labels_df, batch)


def store_respondents(load: Load) -> DataFrame:
    """Replace the crosswalk, quarantine and respondents tables, and report unmapped labels.

    Responses are cast once and validated once, by key. The quarantine and respondents tables
    are both derived from that result, which only requires shuffling the rejected rows.
    """
    lake = load.lake
    responses = load.raw.survey_responses
    input_metrics = Observation()
    typed_df = cast_responses(responses).observe(
        input_metrics, count("*").alias("rows")
    )
    with materialised(harmonise(typed_df, store_crosswalk(load))) as df:
        rejected_df = materialise(find_rejected(df))
        valid_df = sparse_join(df, rejected_df, "_record_id", "left_anti").select(
            *df.columns
        )
        jobs = [
            partial(
                lake.replace,
                tables.QUARANTINE,
                build_quarantine(responses, rejected_df),
            ),
            partial(lake.stage, tables.RESPONDENTS, valid_df),
            partial(report_unmapped, load, rejected_df),
        ]
        quarantine_df, staged, _ = run_concurrently(load.spark, jobs)
    parts = {"written": staged.rows, "rejected": quarantine_df}
    reconcile_row_counts(tables.RESPONDENTS, input_metrics.get["rows"], **parts)
    return lake.publish(staged)


def store_question_grid(load: Load) -> DataFrame:
    """Replace the question grid, which records the questions asked in each vintage."""
    return load.lake.replace(
        tables.QUESTION_GRID, build_question_grid(load.raw.survey_questions)
    )


def store_telework(load: Load) -> DataFrame:
    """Replace the telework table; report faulty cells and totals that differ from the published."""
    staged = _stage_cells(
        load, TELEWORK_DATA, tables.TELEWORK, build_telework, telework_cells
    )
    mismatches_df = reconcile_national_totals(
        staged.rows, load.raw.published_totals
    ).filter("NOT passed")
    load.report_rows(
        "national figures that differ from the published ones",
        mismatches_df.select("category_code", "published_k", "loaded_k"),
    )
    return load.lake.publish(staged)


def store_occupation(load: Load) -> DataFrame:
    """Replace the quarterly employment table and report invalid cells."""
    staged = _stage_cells(load, OCCUPATION_DATA, tables.OCCUPATION, build_occupation)
    return load.lake.publish(staged)


def store_silver(load: Load) -> None:
    """Write all Silver tables, along with their rejected rows and reports."""
    jobs = (store_respondents, store_telework, store_occupation, store_question_grid)
    run_concurrently(load.spark, [partial(job, load) for job in jobs])


def store_tables(load: Load, wanted: Sequence[Table]) -> Silver:
    """Write only the `wanted` tables, for jobs that read them repeatedly. Rules still apply."""
    derived = Silver(load.raw)

    def store_table(table: Table) -> None:
        load.lake.replace(table, derived.rows(table))

    run_concurrently(load.spark, [partial(store_table, table) for table in wanted])
    return Silver(load.raw, load.lake)


def reconcile_row_counts(table: Table, expected: int, **parts: DataFrame) -> None:
    """Raise `DataError` unless the row counts of `parts` sum to `expected`."""
    dfs = {name: df.select() for name, df in parts.items()}
    counts = dict(union_labelled("part", dfs).groupBy("part").count().collect())
    if sum(counts.values()) != expected:
        raise DataError(
            f"{table} stays as it was; its rows don't add up to {expected}: {counts}"
        )


def _stage_cells(
    load: Load,
    dataset: Dataset,
    table: Table,
    build: Callable[[DataFrame], DataFrame],
    to_cells: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StagedWrite:
    """Parse a dataset once, then stage its table, write excluded cells and report invalid ones."""
    lake = load.lake
    records = dataset.records(load.raw)
    excluded_table = tables.EXCLUDED_CELL_TABLES[dataset]

    def store_excluded_cells(cells_df: DataFrame) -> DataFrame:
        df = lake.replace(excluded_table, find_excluded_cells(cells_df))
        load.report_rows(
            f"faulty cells, listed in {excluded_table}", describe_faults(df, dataset)
        )
        return df

    with materialised(parse_cells(records, dataset)) as cells_df:
        jobs = [
            partial(lake.stage, table, build(cells_df)),
            partial(store_excluded_cells, cells_df),
            records.filter("record_no > 0").count,
        ]
        staged, excluded_df, input_count = run_concurrently(load.spark, jobs)
    reconcile_row_counts(
        table, input_count, written=to_cells(staged.rows), set_aside=excluded_df
    )
    return staged
