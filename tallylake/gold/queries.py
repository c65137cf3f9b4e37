"""Gold jobs that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.gold import dimensions, facts
from tallylake.gold.store import check_facts, store_dimensions, store_star_schema
from tallylake.gold.tables import DIM_ARRANGEMENT, DIM_COMPANY_SIZE
from tallylake.load import Load
from tallylake.operators.reshape import union_labelled
from tallylake.silver.store import store_tables
from tallylake.silver.tables import STAR_SOURCES, Silver
from tallylake.storage.table import drop_internal_columns


def dim_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the period dimension, shared by yearly and quarterly facts."""
    silver = Silver.derive(spark, data_dir)
    return dimensions.build_periods(
        silver.respondents, silver.telework, silver.occupation
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed geography dimension of survey countries and statistical territories."""
    silver = Silver.derive(spark, data_dir)
    return dimensions.build_geography(
        silver.telework, silver.occupation, silver.raw.territories, silver.respondents
    )


def dim_ordered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union the work-arrangement and company-size dimensions, keyed by sort order."""
    crosswalk = Silver.derive(spark, data_dir).crosswalk
    members = {
        DIM_ARRANGEMENT.name: dimensions.build_arrangements(crosswalk),
        DIM_COMPANY_SIZE.name: dimensions.build_company_sizes(spark),
    }
    return union_labelled("dimension", members)


def dim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of distinct role and experience pairs among respondents."""
    return dimensions.build_profiles(Silver.derive(spark, data_dir).respondents)


def dim_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the telework-mode dimension with its parent-child hierarchy."""
    return dimensions.build_modes(Silver.derive(spark, data_dir).telework)


def dim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the economic-activity dimension, flagging members that must be excluded from sums."""
    return dimensions.build_activities(Silver.derive(spark, data_dir).occupation)


def fact_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response fact, with separate dimension keys for blank and unmatched answers."""
    return drop_internal_columns(
        facts.build_response_fact(Silver.derive(spark, data_dir).respondents)
    )


def fact_telework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national and territorial telework estimates, keyed to the conformed dimensions."""
    return facts.build_telework_fact(Silver.derive(spark, data_dir).telework)


def fact_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly employment estimates, keyed to the conformed dimensions."""
    return facts.build_occupation_fact(Silver.derive(spark, data_dir).occupation)


def bridge_respondent_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the respondent-role bridge table, weighted to avoid double counting."""
    return facts.build_role_bridge(Silver.derive(spark, data_dir).respondents)


def gold_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven dimensions, and count their rows, special members and duplicate keys."""
    load = Load.scratch(spark, data_dir)
    store_tables(load, STAR_SOURCES)
    return store_dimensions(load)


def gold_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, and check for missing, duplicate or orphaned fact rows."""
    load = Load.scratch(spark, data_dir)
    store_star_schema(load)
    return check_facts(load)
