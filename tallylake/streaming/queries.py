"""Streaming jobs that run by replaying the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.load import Load
from tallylake.monitoring.history import get_open_failures
from tallylake.monitoring.store import CHECK_HISTORY
from tallylake.streaming.feeds import follow_checks, follow_landing, landing_ledger
from tallylake.streaming.inbox import replay
from tallylake.streaming.respondents import (
    LIVE_QUARANTINE,
    LIVE_RESPONDENTS,
    LIVE_SHARES,
    follow_sheets,
)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming files into Bronze exactly once and return a per-file load summary."""
    load = Load.scratch(spark, data_dir)
    replay(load, "landing_files", follow_landing)
    return landing_ledger(load.lake)


def stream_respondent_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed survey responses and late corrections into the Silver respondents."""
    load = Load.scratch(spark, data_dir)
    replay(load, "survey_responses", follow_sheets)
    return load.lake.by_name(LIVE_RESPONDENTS).selectExpr(
        "vintage",
        "response_id",
        "_record_id AS record_id",
        "working",
        "arrangement",
        "country",
        "size_band",
        "dev_role",
        "years_coding",
        "pay",
        "satisfaction",
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the response quarantine, updating rejection reasons as later responses arrive."""
    load = Load.scratch(spark, data_dir)
    replay(load, "survey_responses", follow_sheets)
    quarantine_df = load.lake.by_name(LIVE_QUARANTINE)
    return quarantine_df.select(
        "record_id", "batch_id", "vintage", "reason", "offending"
    )


def stream_arrangement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the share of workers in each work arrangement as responses stream in."""
    load = Load.scratch(spark, data_dir)
    replay(load, "survey_responses", follow_sheets)
    return load.lake.by_name(LIVE_SHARES)


def stream_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of check results and return the failures not resolved by a retry."""
    load = Load.scratch(spark, data_dir)
    replay(load, "check_log", follow_checks)
    return get_open_failures(load.lake.by_name(CHECK_HISTORY))
