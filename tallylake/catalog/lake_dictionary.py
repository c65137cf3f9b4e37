"""Build the lakehouse's data dictionary from catalog metadata and missing value counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, regexp_extract, split

from tallylake.catalog.dictionary import get_annotations
from tallylake.catalog.markdown import escape, object_sections
from tallylake.catalog.store import (
    DICTIONARY_EXPORT,
    annotate_tables,
    export_sections,
    read_catalog_listing,
)
from tallylake.errors import DataError
from tallylake.load import Load
from tallylake.operators.reshape import named
from tallylake.profiling.attributes import count_missing
from tallylake.runtime import run_concurrently, create_literal_df
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import LAYERS, Table

NOT_MEASURED = "n/a (view)"

_COLUMN_KEY = ["layer", "object_name", "field_name"]


def _count_missing_values(lake: Lakehouse, tables: Sequence[Table]) -> DataFrame:
    """Count rows and missing values per column, scanning each table once."""

    def profile_table(table: Table) -> list[tuple]:
        counts_df = count_missing(
            lake.read(table), blank_is_missing=table.layer == "bronze"
        )
        return [(table.layer, table.name, *row) for row in counts_df.collect()]

    table_profiles = run_concurrently(
        lake.spark, [partial(profile_table, table) for table in tables]
    )
    schema = """layer string, object_name string, row_count bigint, field_name string,
                missing_count bigint"""
    return create_literal_df(
        lake.spark, (row for rows in table_profiles for row in rows), schema
    )


def publish_dictionary(load: Load) -> DataFrame:
    """Annotate the stored tables, export a section per table and view, and return their columns.

    Objects not created by this library are reported and skipped. Nothing is exported if a column
    lacks its description, domain or lineage.
    """
    lake = load.lake
    stored_tables = [table for layer in LAYERS for table in lake.tables(layer)]
    objects = [
        *stored_tables,
        *(view for layer in LAYERS for view in lake.views(layer)),
    ]
    known_objects = [obj for obj in objects if get_annotations(obj).comment]
    if unknown_names := [str(obj) for obj in objects if obj not in known_objects]:
        load.report(
            f"tables and views that the dictionary doesn't describe: {unknown_names}"
        )
    tables = [table for table in stored_tables if table in known_objects]

    def annotate_and_list() -> DataFrame:
        annotate_tables(lake, tables)
        return read_catalog_listing(lake, known_objects)

    listing_df, missing_counts_df = run_concurrently(
        lake.spark, [annotate_and_list, partial(_count_missing_values, lake, tables)]
    )
    if undocumented_row := listing_df.filter("NOT documented").first():
        column = f"{undocumented_row.object_name}.{undocumented_row.field_name}"
        raise DataError(
            f"the comment of {column} lacks a description, domain or lineage"
        )
    missing_label = expr(
        f"coalesce(concat(missing_count, ' of ', row_count), '{NOT_MEASURED}')"
    )
    columns_df = listing_df.join(missing_counts_df, _COLUMN_KEY, "left").withColumn(
        "missing", missing_label
    )
    escaped_df = columns_df.withColumn("field_name", escape("field_name"))
    export_sections(lake, object_sections(escaped_df, extra={"Missing": "missing"}))
    return columns_df


def read_dictionary(lake: Lakehouse) -> DataFrame:
    """Parse each column's missing value and comment cells from the exported Markdown."""
    sections_df = lake.spark.read.text(
        lake.current_export(DICTIONARY_EXPORT), lineSep="\n\n"
    )
    heading_exprs = named(
        layer=regexp_extract("value", r"^### (\w+)\.", 1),
        object_name=regexp_extract("value", r"^### \w+\.(\w+)", 1),
    )
    lines_df = sections_df.select(
        *heading_exprs, explode(split("value", "\n")).alias("line")
    )
    cells = split(expr("substring(line, 3, length(line) - 4)"), r" \| ")
    cell_exprs = named(
        ordinal=cells[0].cast("int"), nulls_cell=cells[3], comment_cell=cells[4]
    )
    is_column_row = col("line").rlike(r"^\| [0-9]+ \| ")
    return lines_df.filter(is_column_row).select("layer", "object_name", *cell_exprs)
