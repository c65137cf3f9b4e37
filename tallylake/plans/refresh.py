"""Full refresh from raw data to the Gold star schema, its views, the model and the catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.answers.views import create_views, export_views, view_tables
from tallylake.bronze.landed import BronzeBackedTables, extraction_record, unite_sheets
from tallylake.bronze.store import read_bronze, replace_bronze
from tallylake.catalog.domains import comment_domains
from tallylake.catalog.lake_dictionary import publish_dictionary
from tallylake.errors import ModelError
from tallylake.gold import tables as gold
from tallylake.gold.store import check_facts, store_dimensions, store_facts
from tallylake.load import Load
from tallylake.models.remote_work import (
    MODEL_TABLE,
    fit_remote_work,
    store_model,
    select_model_terms,
    clear_model,
)
from tallylake.monitoring.results import LOCAL_WORKSPACE_ID, QUALITY_STAGE
from tallylake.monitoring.store import CHECK_STATE, create_history_view
from tallylake.plans.stages import Stages, run_stages
from tallylake.profiling.bronze_tables import count_bronze_values, store_bronze_profile
from tallylake.profiling.report import store_attribute_report
from tallylake.quality.checks import CHECKS
from tallylake.quality.suite import run_suite
from tallylake.runtime import collect_bounded, run_concurrently, create_literal_df
from tallylake.silver import tables as silver
from tallylake.silver.store import store_silver
from tallylake.sources.landing import JSON_KINDS
from tallylake.sources.raw import RawTables
from tallylake.storage.lakehouse import Lakehouse

# Maps each Bronze load to the kinds of source file it ingests.
BRONZE_LOADS = {
    "bronze_survey_load": ("results",),
    "bronze_questions_load": ("questions",),
    "bronze_stat_load": JSON_KINDS,
}
COUNTED_TABLES = (
    *silver.SILVER_TABLES,
    silver.QUARANTINE,
    gold.DIM_PERIOD,
    gold.DIM_GEOGRAPHY,
    gold.DIM_PROFILE,
    gold.DIM_MODE,
    gold.DIM_ACTIVITY,
    *gold.FACTS,
)


def _read_suite_results(lake: Lakehouse) -> DataFrame:
    suite_filter = f"workspace_id = {LOCAL_WORKSPACE_ID} AND stage = '{QUALITY_STAGE}'"
    return lake.read(CHECK_STATE).filter(suite_filter)


def _load_bronze(load: Load) -> None:
    replace_bronze(load, load.raw.landing_files)
    if isinstance(load.raw, BronzeBackedTables):
        jobs = (unite_sheets, extraction_record)
        run_concurrently(load.spark, [partial(job, load.lake) for job in jobs])


def _publish_views(load: Load) -> None:
    create_views(load.lake)
    export_views(load.lake)


def _fit_model(load: Load) -> None:
    try:
        store_model(load.lake, fit_remote_work(load.lake.read(silver.RESPONDENTS)))
    except ModelError as error:
        load.report(f"the remote-work model can't be fitted: {error}")
        clear_model(load.lake)


def _profile_bronze(load: Load) -> DataFrame:
    """Profile the Bronze tables and add value-domain comments, sharing one set of value counts."""
    counts = count_bronze_values(load.lake)
    jobs = partial(store_bronze_profile, load, counts), partial(
        comment_domains, load.lake, counts
    )
    profile_df, _ = run_concurrently(load.spark, jobs)
    return profile_df


def _profile_attributes(load: Load) -> None:
    results_df = _read_suite_results(load.lake).select("check_id", "outcome")
    outcomes = dict(collect_bounded(results_df, len(CHECKS), "check results"))
    store_attribute_report(load, outcomes, partial(_profile_bronze, load))


def _document(load: Load) -> None:
    lake = load.lake
    # If the run resumed in a new session, a non-persistent catalog no longer has the views.
    if not all(map(lake.is_listed, view_tables(lake))):
        create_views(lake)
    create_history_view(lake)
    publish_dictionary(load)


REFRESH_STAGES: Stages = {
    "bronze": _load_bronze,
    "silver": store_silver,
    "quality": run_suite,
    "dimensions": store_dimensions,
    "facts": store_facts,
    "integrity": check_facts,
    "views": _publish_views,
    "model": _fit_model,
    "profiles": _profile_attributes,
    "catalog": _document,
}


def refresh(load: Load, take_over: bool = False) -> DataFrame:
    """Run all unfinished stages and return the row counts of the main tables."""
    run_stages(load, REFRESH_STAGES, take_over)
    return count_stored_rows(load.lake)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    strict: bool = False,
) -> DataFrame:
    """Load the raw tables in `input_dir` into the lakehouse at `output_dir`.

    Pass a new `run_id` to reload, or the id of an unfinished run to resume it. A `strict` run
    fails on the first reported issue. For other sources or schema names, pass a `Load` to `refresh`.
    """
    return refresh(
        Load(RawTables(spark, input_dir), Lakehouse(spark, output_dir), run_id, strict)
    )


def count_stored_rows(lake: Lakehouse) -> DataFrame:
    """Count the rows stored for each Bronze load and main table, the quality suite and the model."""
    bronze_dfs = read_bronze(lake)
    dfs_by_table = {
        (name, "bronze"): [
            df for target, df in bronze_dfs.items() if target.kind in kinds
        ]
        for name, kinds in BRONZE_LOADS.items()
    }
    dfs_by_table |= {
        (table.name, table.layer): [lake.read(table)] for table in COUNTED_TABLES
    }
    dfs_by_table["quality_suite_run", CHECK_STATE.layer] = [_read_suite_results(lake)]
    dfs_by_table[MODEL_TABLE.name, MODEL_TABLE.layer] = [
        select_model_terms(lake.read(MODEL_TABLE))
    ]

    def count_rows(name: str, layer: str) -> tuple[str, str, int]:
        return name, layer, sum(df.count() for df in dfs_by_table[name, layer])

    counts = run_concurrently(
        lake.spark, [partial(count_rows, *key) for key in dfs_by_table]
    )
    return create_literal_df(
        lake.spark, counts, "table_name string, layer string, row_count bigint"
    )
