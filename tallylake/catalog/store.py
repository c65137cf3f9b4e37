"""Annotate stored tables, read their catalog metadata, and export data dictionaries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallylake.catalog.coverage import find_documentation_gaps
from tallylake.catalog.dictionary import (
    PERSONAL_DATA_TAG,
    QUASI_IDENTIFIERS_TAG,
    get_annotations,
    is_documented,
)
from tallylake.catalog.markdown import object_sections
from tallylake.errors import DataError
from tallylake.load import Load
from tallylake.monitoring.results import LOCAL_WORKSPACE_ID
from tallylake.runtime import materialise, run_concurrently, create_literal_df
from tallylake.sources.raw import SCHEMAS
from tallylake.storage.exports import export_markdown
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.registry import read_annotations
from tallylake.storage.table import Table

DICTIONARY_EXPORT = "data_dictionary"


def annotate_tables(lake: Lakehouse, tables: Sequence[Table]) -> None:
    """Apply the data dictionary's comments and tags. They persist when a table is replaced."""
    run_concurrently(
        lake.spark,
        [partial(lake.annotate, table, get_annotations(table)) for table in tables],
    )


def read_catalog_listing(lake: Lakehouse, objects: Sequence[Table]) -> DataFrame:
    """Read column metadata for the tables and views; raise `DataError` if a column has no comment.

    The result has the `catalog_columns` schema, followed by the governance tags.
    """
    spark = lake.spark

    def describe_columns(table: Table) -> list[tuple]:
        qualified_name = lake.qualified(table)
        annotations = read_annotations(spark, qualified_name)
        columns = spark.table(qualified_name).dtypes
        if uncommented := [
            column
            for column, _ in columns
            if not annotations.column_comments.get(column)
        ]:
            raise DataError(f"{table} has columns without a comment: {uncommented}")
        table_metadata = (
            table.layer,
            table.name,
            "TABLE" if lake.exists(table) else "VIEW",
            annotations.comment,
        )
        quasi_identifiers = annotations.properties.get(QUASI_IDENTIFIERS_TAG, "").split(
            ","
        )
        personal_data = annotations.properties.get(PERSONAL_DATA_TAG)
        rows = []
        for ordinal, (column, data_type) in enumerate(columns, 1):
            comment = annotations.column_comments[column]
            tags = (personal_data, column in quasi_identifiers, is_documented(comment))
            rows.append(
                (
                    LOCAL_WORKSPACE_ID,
                    *table_metadata,
                    ordinal,
                    column,
                    data_type,
                    comment,
                    *tags,
                )
            )
        return rows

    rows_per_object = run_concurrently(
        spark, [partial(describe_columns, table) for table in objects]
    )
    rows = (row for object_rows in rows_per_object for row in object_rows)
    tags_ddl = "personal_data string, quasi_identifier boolean, documented boolean"
    numbered_rows = ((column_id, *row) for column_id, row in enumerate(rows, 1))
    return create_literal_df(
        spark, numbered_rows, f"{SCHEMAS['catalog_columns']}, {tags_ddl}"
    )


def export_dictionary(load: Load, listing_df: DataFrame) -> DataFrame:
    """Export each workspace's dictionary, with Bronze in its own document, and return the sections.

    Documentation gaps are reported first, so a strict run never exports an incomplete dictionary.
    """
    gaps_df = find_documentation_gaps(listing_df).filter("NOT passed").select("layer")
    load.report_rows("tables and views with incomplete documentation", gaps_df)
    sections_df = materialise(object_sections(listing_df))
    export_sections(load.lake, sections_df)
    return sections_df


def export_sections(lake: Lakehouse, sections_df: DataFrame) -> None:
    """Overwrite the export with one Bronze document and one Silver/Gold document per workspace."""
    documents_df = sections_df.selectExpr(
        "workspace_id",
        "IF(layer = 'bronze', 'bronze', 'silver_and_gold') AS document",
        "layer = 'gold' AS comes_last",
        "object_name",
        r"concat(markdown, '\n') AS markdown",
    )
    partition_columns = ["document", "workspace_id"]
    sort_columns = ["comes_last", "object_name"]
    export_markdown(
        lake, DICTIONARY_EXPORT, documents_df, partition_columns, sort_columns
    )
