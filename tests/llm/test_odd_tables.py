"""Tests for every operator on empty tables and tables with conflicting column names."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tallylake.llm.decontamination import decontaminate, mark_contamination
from tallylake.llm.exact_dedup import find_exact_duplicates
from tallylake.llm.html_extraction import extract_main_text
from tallylake.llm.jaccard_join import drop_near_duplicates
from tallylake.llm.licenses import scan_licenses
from tallylake.llm.line_dedup import remove_repeated_lines
from tallylake.llm.piece_encoding import encode_pieces
from tallylake.llm.pii import sanitise
from tallylake.llm.queries import load_corpus_piece_model
from tallylake.llm.quotations import link_quotations
from tallylake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents
from tests.support import get_physical_plan


def _build_benchmark(docs):
    return docs.where("doc_id = 1").withColumn("item_id", col("doc_id"))


NATIVE_OPERATORS = {
    "lines": remove_repeated_lines,
    "quotations": link_quotations,
    "exact": find_exact_duplicates,
    "pii": sanitise,
}
OPERATORS = NATIVE_OPERATORS | {
    "licenses": scan_licenses,
    "contamination": lambda docs: mark_contamination(docs, _build_benchmark(docs)),
    "spans": lambda docs: decontaminate(docs, _build_benchmark(docs), remove="spans"),
    "html": extract_main_text,
    "near": drop_near_duplicates,
    "pieces": lambda docs: encode_pieces(
        docs, load_corpus_piece_model(), decode_again=True
    ),
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, docs)),
}
CONFLICTING_COLUMNS = """row _row document _document _ranges _fields _found _word _word_index _salt _text_hash
    _replacements digest content count spans score ids licenses N_WORDS n_hit n_lines keep_id message
    position component_id stays col pos a.b""".split()


@pytest.fixture(scope="module")
def table(spark):
    # The email address is fictitious.
    texts = {
        1: "a\nb\nc x@y.zz",
        2: "a\nb\nc x@y.zz",
        3: "> a\nAll rights reserved",
        4: None,
        5: "",
    }
    extra_columns = (
        "1L AS conv_id",
        "doc_id AS turn",
        "'user' AS role",
        "text AS html",
        "doc_id % 2 AS toxic",
    )
    return documents(spark, texts).selectExpr("*", *extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input_and_conflicting_columns(table, name):
    baseline_df = OPERATORS[name](table)
    empty_df = OPERATORS[name](table.where("doc_id < 0"))
    assert empty_df.collect() == [] and empty_df.dtypes == baseline_df.dtypes
    wide_df = OPERATORS[name](
        table.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))
    )
    assert sorted(map(repr, wide_df.select(*baseline_df.columns).collect())) == sorted(
        map(repr, baseline_df.collect())
    )
    if "html" in baseline_df.columns:
        passthrough_columns = {
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in baseline_df.columns
        }
        assert (
            wide_df.first().asDict().items()
            >= dict.fromkeys(passthrough_columns, "own").items()
        )


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    table, written_plans, name
):
    plans = [get_physical_plan(NATIVE_OPERATORS[name](table)), *written_plans]
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
