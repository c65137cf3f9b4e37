"""Catalog jobs that run directly on a directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.answers.views import create_views, view_tables
from tallylake.catalog.coverage import find_documentation_gaps
from tallylake.catalog.domains import comment_domains, read_column_comments
from tallylake.catalog.lake_dictionary import publish_dictionary, read_dictionary
from tallylake.catalog.store import (
    annotate_tables,
    export_dictionary,
    read_catalog_listing,
)
from tallylake.gold import tables as gold
from tallylake.gold.store import store_star_schema
from tallylake.load import Load
from tallylake.runtime import run_concurrently
from tallylake.silver.store import store_question_grid
from tallylake.silver.tables import OCCUPATION, RESPONDENTS, SILVER_TABLES, TELEWORK
from tallylake.sources.raw import RawTables

CORE_TABLES = (RESPONDENTS, TELEWORK, OCCUPATION, gold.DIM_GEOGRAPHY, *gold.FACTS)
# Dimensions built from fixed lists rather than derived from the data.
_STATIC_DIMENSIONS = (gold.DIM_ARRANGEMENT, gold.DIM_COMPANY_SIZE)


def catalog_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and annotate the core tables, and read each column's comment and tags back."""
    load = Load.scratch(spark, data_dir)
    store_star_schema(load)
    annotate_tables(load.lake, CORE_TABLES)
    listing_df = read_catalog_listing(load.lake, CORE_TABLES)
    return listing_df.filter("NOT startswith(field_name, '_')").selectExpr(
        "object_name AS table_name",
        "field_name AS column_name",
        "layer",
        "personal_data",
        "quasi_identifier",
        "documented",
        "field_comment AS column_comment",
    )


def catalog_markdown_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each workspace's catalog listing as Markdown, one section per table or view."""
    load = Load.scratch(spark, data_dir)
    return export_dictionary(load, load.raw.catalog_columns)


def documentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables and views whose comments lack a description, domain or lineage."""
    return find_documentation_gaps(RawTables(spark, data_dir).catalog_columns)
