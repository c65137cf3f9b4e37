"""Check the documentation coverage of a catalog listing."""

from pyspark.sql import DataFrame

from tallylake.catalog.dictionary import DOMAIN_MARK, LINEAGE_MARK
from tallylake.functions.sqltext import literals
from tallylake.operators.reshape import named
from tallylake.storage.table import LAYERS

OBJECT_KEY = ("workspace_id", "layer", "object_name")


def filter_to_lake_layers(listing_df: DataFrame) -> DataFrame:
    """Filter out sandboxes and other schemas that don't require documentation."""
    return listing_df.filter(f"layer IN ({literals(LAYERS)})")


def find_documentation_gaps(listing_df: DataFrame) -> DataFrame:
    """Count the columns missing a comment, domain or lineage in each table or view."""
    has_field_comment = "trim(field_comment) <> ''"
    agg_exprs = named(
        has_comment="count_if(trim(object_comment) <> '') > 0",
        column_count="count(*)",
        uncommented=f"count(*) - count_if({has_field_comment})",
        no_domain=f"count_if({has_field_comment} AND NOT contains(field_comment, '{DOMAIN_MARK}'))",
        no_lineage=f"count_if({has_field_comment} AND NOT contains(field_comment, '{LINEAGE_MARK}'))",
    )
    passed_expr = "has_comment AND uncommented + no_domain + no_lineage = 0 AS passed"
    return (
        filter_to_lake_layers(listing_df)
        .groupBy(*OBJECT_KEY)
        .agg(*agg_exprs)
        .selectExpr("*", passed_expr)
    )
