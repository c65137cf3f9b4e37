"""Silver jobs that run directly on a folder of raw tables. Load jobs return the data they write."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.load import Load
from tallylake.operators.reshape import union_labelled
from tallylake.runtime import materialised
from tallylake.silver import store
from tallylake.silver.cells import DATASETS, classify_cells, extract_roles
from tallylake.silver.deliveries import overwrite_if_valid
from tallylake.silver.respondents import (
    build_quarantine,
    changes_since_first_extraction,
    find_rejected,
    harmonise,
    cast_responses,
)
from tallylake.silver.tables import QUARANTINE, Silver
from tallylake.sources.raw import RawTables
from tallylake.storage.table import drop_internal_columns


def crosswalk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, expand and store the rules that harmonise work-arrangement labels."""
    return store.store_crosswalk(Load.scratch(spark, data_dir))


def silver_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonise all vintages into one typed table, keeping the latest response per respondent."""
    return drop_internal_columns(store.store_respondents(Load.scratch(spark, data_dir)))


def survey_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the responses excluded from Silver and return each with its rejection reason."""
    load = Load.scratch(spark, data_dir)
    responses = load.raw.survey_responses
    harmonised = harmonise(cast_responses(responses), Silver(load.raw).crosswalk)
    with materialised(find_rejected(harmonised)) as rejected:
        stored = load.lake.replace(QUARANTINE, build_quarantine(responses, rejected))
    return stored.select("record_id", "batch_id", "vintage", "reason", "offending")


def silver_question_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store whether each question was asked in each vintage."""
    return store.store_question_grid(Load.scratch(spark, data_dir))


def silver_telework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per area and telework mode, with symbols, precision and availability."""
    return store.store_telework(Load.scratch(spark, data_dir))


def silver_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store worker counts per territory, quarter and activity, from each cell's latest fetch."""
    return store.store_occupation(Load.scratch(spark, data_dir))


def rule_gated_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deliveries against the table rules and store the latest valid one per vintage."""
    load = Load.scratch(spark, data_dir)
    return overwrite_if_valid(load.lake, load.raw.survey_responses)


def stat_header_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the territory, variable, period and category slots from each extract's header."""
    raw = RawTables(spark, data_dir)
    return union_labelled(
        "dataset", {d.name: extract_roles(d.records(raw)) for d in DATASETS}
    )


def stat_cell_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every statistical cell and classify it as current, invalid or superseded."""
    silver = Silver.derive(spark, data_dir)
    cells = {
        dataset.name: classify_cells(silver.cells(dataset)) for dataset in DATASETS
    }
    return drop_internal_columns(union_labelled("dataset", cells))


def respondent_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver respondent rows that late-arriving deliveries removed, added or changed."""
    silver = Silver.derive(spark, data_dir)
    changes = changes_since_first_extraction(
        silver.raw.survey_responses, silver.crosswalk
    )
    output_cols = (
        "vintage",
        "response_id",
        "working",
        "arrangement",
        "pay",
        "satisfaction",
    )
    return changes.select("side", *output_cols)
