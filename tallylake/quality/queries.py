"""Run individual quality checks or the full suite directly against a directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.load import Load
from tallylake.quality.checks import CHECKS, CheckInputs
from tallylake.quality.respondents import mapping_evidence
from tallylake.quality.suite import run_suite
from tallylake.runtime import run_concurrently
from tallylake.silver.store import store_occupation, store_tables, store_telework
from tallylake.silver.tables import CROSSWALK, QUESTION_GRID, RESPONDENTS, Silver


def _get_check_evidence(
    check_name: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    return CHECKS[check_name].evidence(CheckInputs.derive(spark, data_dir))


def quality_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all registered checks, write their results and history, and return their outcomes."""
    load = Load.scratch(spark, data_dir)
    store_survey = partial(store_tables, wanted=(RESPONDENTS, CROSSWALK, QUESTION_GRID))
    writers = (store_survey, store_telework, store_occupation)
    run_concurrently(spark, [partial(writer, load) for writer in writers])
    return run_suite(load)


def snapshot_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a republished source by comparing key metrics against the first extraction."""
    return _get_check_evidence("snapshot_regression_check", spark, data_dir)


def arrangement_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that missing work arrangements come from non-working respondents."""
    return _get_check_evidence("arrangement_completeness", spark, data_dir)


def column_presence_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish columns missing from a vintage's schema from those respondents left blank."""
    return _get_check_evidence("column_presence_by_vintage", spark, data_dir)


def arrangement_option_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect answer options that changed between vintages or are missing from the crosswalk."""
    return _get_check_evidence("arrangement_option_drift", spark, data_dir)


def arrangement_mapping_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents by source label and the category that the crosswalk maps it to."""
    return mapping_evidence(Silver.derive(spark, data_dir).respondents)


def size_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all company-size labels have a band and apostrophe normalisation loses none."""
    return _get_check_evidence("size_label_check", spark, data_dir)


def currency_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently currency answers delimit the code and name."""
    return _get_check_evidence("currency_format_check", spark, data_dir)


def response_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that response IDs are unique within a vintage, and report reuse across vintages."""
    return _get_check_evidence("response_id_uniqueness", spark, data_dir)


def country_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable respondents per country to flag samples too small to segment further."""
    return _get_check_evidence("country_sample_sizes", spark, data_dir)


def published_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and published row counts, and test simple causes of any difference."""
    return _get_check_evidence("published_count_reconciliation", spark, data_dir)


def years_censoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the experience answers that are censored at either end or lost in conversion."""
    return _get_check_evidence("years_censoring_report", spark, data_dir)


def nonresponse_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish workers who skipped workplace questions from those who abandoned the survey."""
    return _get_check_evidence("nonresponse_structure", spark, data_dir)


def role_multivalue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles dropped by keeping only the first role of a multi-select answer."""
    return _get_check_evidence("role_multivalue_loss", spark, data_dir)


def stat_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each extract's header record and duplicate cells, and reconcile its record counts."""
    return _get_check_evidence("stat_extract_audit", spark, data_dir)


def stat_symbol_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every symbol and negative value that appears in place of a valid number."""
    return _get_check_evidence("stat_symbol_inventory", spark, data_dir)


def precision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count territorial estimates by precision band."""
    return _get_check_evidence("precision_distribution", spark, data_dir)


def national_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the loaded national values match the published totals."""
    return _get_check_evidence("national_totals_check", spark, data_dir)


def telework_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that telework modes follow the declared hierarchy and overlaps."""
    return _get_check_evidence("telework_hierarchy_check", spark, data_dir)


def activity_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that activities sum to their total and the subgroup does not exceed its parent."""
    return _get_check_evidence("activity_total_check", spark, data_dir)


def suppression_availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that suppressed cells have no value, and count values at unavailable levels."""
    return _get_check_evidence("suppression_availability_check", spark, data_dir)


def universe_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference in worker totals between the telework and occupation tables."""
    return _get_check_evidence("universe_gap", spark, data_dir)


def source_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods that each source covers and how far it lags the survey."""
    return _get_check_evidence("source_timeliness", spark, data_dir)
