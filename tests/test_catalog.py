"""Tests for catalog annotations and the Markdown data dictionary export."""

from dataclasses import replace

import pytest

from tallylake.catalog import queries
from tallylake.catalog.dictionary import is_documented
from tallylake.catalog.store import (
    DICTIONARY_EXPORT,
    annotate_tables,
    export_dictionary,
    read_catalog_listing,
)
from tallylake.errors import DataError, QualityCheckError
from tallylake.gold.queries import fact_response
from tallylake.gold.tables import DIM_MODE
from tallylake.load import Load
from tests.support import uri_to_path


def test_core_tables_are_documented_and_tagged(spark, empty):
    rows = queries.catalog_annotate(spark, empty).collect()
    assert all(row.documented for row in rows)
    catalog_columns = [
        row.column_name for row in rows if row.table_name == "fact_response"
    ]
    assert catalog_columns == fact_response(spark, empty).columns
    personal_data_tables = {
        row.table_name for row in rows if row.personal_data == "anonymised"
    }
    assert personal_data_tables == {"silver_respondents", "fact_response"}
    assert {row[:2] for row in rows if row.quasi_identifier} == {
        ("silver_respondents", "country"),
        ("silver_respondents", "pay"),
        ("silver_respondents", "years_coding"),
        ("fact_response", "pay"),
        ("fact_response", "years_coding"),
    }


@pytest.mark.parametrize(
    "comment", [None, "Pay.", "Pay. Domain: any.", "Domain: any. Lineage: raw."]
)
def test_comment_requires_description_domain_and_lineage(comment):
    assert not is_documented(comment)


def test_catalog_listing_raises_on_column_missing_from_dictionary(spark, lake):
    lake.replace(DIM_MODE, spark.range(1).selectExpr("id AS mode_key", "1 AS novelty"))
    annotate_tables(lake, [DIM_MODE])
    with pytest.raises(DataError, match="novelty"):
        read_catalog_listing(lake, [DIM_MODE])


def test_export_writes_ordered_sections_per_workspace(spark, awkward):
    load = Load.scratch(spark, awkward)
    with pytest.raises(QualityCheckError, match="incomplete documentation"):
        export_dictionary(replace(load, strict=True), load.raw.catalog_columns)
    assert load.lake.current_export(DICTIONARY_EXPORT) is None

    sections = sorted(export_dictionary(load, load.raw.catalog_columns).collect())
    export_dir = uri_to_path(load.lake.current_export(DICTIONARY_EXPORT))
    for document, layers in {
        "bronze": ["bronze"],
        "silver_and_gold": ["silver", "gold"],
    }.items():
        part_files = sorted(
            export_dir.glob(f"document={document}/workspace_id=1/part-*")
        )
        expected = [
            s.markdown for layer in layers for s in sections if s[:2] == (1, layer)
        ]
        assert (
            "".join(file.read_text() for file in part_files)
            == "\n\n".join(expected) + "\n\n"
        )
