"""Bronze jobs that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.bronze.landed import (
    BronzeBackedTables,
    union_extracts,
    union_questions,
    union_survey_responses,
    unite_sheets,
)
from tallylake.bronze.manifest import reconcile_batches
from tallylake.bronze.questionnaire import explode_header_columns, match_questions
from tallylake.load import Load
from tallylake.silver.tables import Silver
from tallylake.sources.raw import RawTables
from tallylake.storage.table import drop_internal_columns

DISPLAYED_ANSWER_COLUMNS = (
    "response_id",
    "employment",
    "remote_work",
    "country",
    "org_size",
    "years_code_pro",
    "job_sat",
    "open_remarks",
)


def batch_count_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the declared and loaded row counts of each survey batch."""
    raw = RawTables(spark, data_dir)
    return reconcile_batches(raw.survey_responses, raw.survey_batches)


def column_question_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each source answer column to the plain text of its survey question."""
    raw = RawTables(spark, data_dir)
    return match_questions(
        explode_header_columns(raw.survey_batches), raw.survey_questions
    )
