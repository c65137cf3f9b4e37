"""Profiling jobs that run directly against a directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tallylake.codebook import ANSWER_COLUMNS
from tallylake.load import Load
from tallylake.operators.reshape import union_labelled
from tallylake.profiling.multiselect import find_multiselect, list_options
from tallylake.profiling.silver_rules import MEASURES
from tallylake.quality.checks import CheckInputs
from tallylake.quality.suite import evaluate_checks
from tallylake.runtime import run_concurrently
from tallylake.silver.store import store_tables
from tallylake.silver.tables import (
    OCCUPATION,
    RESPONDENTS,
    SILVER_TABLES,
    TELEWORK,
    Silver,
)
from tallylake.sources.raw import RawTables
from tallylake.storage.table import drop_internal_columns

MAIN_RAW_TABLES = (
    "survey_responses",
    "survey_questions",
    "telework_records",
    "occupation_records",
)
MAIN_SILVER_TABLES = (RESPONDENTS, TELEWORK, OCCUPATION)


def _main_tables(silver: Silver) -> dict[str, DataFrame]:
    return {
        table.name: drop_internal_columns(silver.rows(table))
        for table in MAIN_SILVER_TABLES
    }


def multiselect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multi-select answer columns from the questionnaire metadata."""
    raw = RawTables(spark, data_dir)
    return find_multiselect(
        raw.survey_responses, raw.survey_batches, raw.survey_questions
    )


def multiselect_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split multi-select answers and list the distinct options in each column."""
    responses = RawTables(spark, data_dir).survey_responses
    return list_options(responses, multiselect_columns(spark, data_dir))
