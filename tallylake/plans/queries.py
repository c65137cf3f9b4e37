"""End-to-end loads from a directory of raw tables into a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.load import Load
from tallylake.plans.drills import run_idempotency_drill, run_resume_drill
from tallylake.plans.refresh import refresh


def lakehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw ingestion to the catalog, and return the stored row counts."""
    return refresh(Load.scratch(spark, data_dir))


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load without rerunning completed stages or duplicating results."""
    return run_resume_drill(Load.scratch(spark, data_dir))


def refresh_idempotency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that reloading produces identical tables, using fingerprints and a two-way diff."""
    return run_idempotency_drill(Load.scratch(spark, data_dir))
