"""Tests for the built-in jobs against their reference SQL, and for each pipeline stage."""

import html
import re
from hashlib import sha256
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallylake import plain_sql
from tallylake.llm import queries
from tallylake.llm.tables import SCHEMAS, read_table
from tallylake.runtime import materialise
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, random_text, write_corpus
from tests.support import assert_same_rows, read_raw_rows


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] for row in read_raw_rows("documents", sample)}


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_lines",
        "benchmark_contamination",
        "exact_duplicates",
        "near_copy_classes",
    ],
)
def test_job_matches_reference_sql(spark, sample, name):
    actual_df = getattr(queries, name)(spark, sample)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        expected = connection.sql(plain_sql.build_statement(name))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


def test_extracts_article_text_from_each_page(spark, sample):
    actual = collect_by_id(queries.page_main_text(spark, sample))
    for page in read_raw_rows("pages", sample):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))


def test_reports_pii_for_each_document(spark, sample, texts):
    actual = collect_by_id(queries.personal_data(spark, sample))
    for doc_id, text in texts.items():
        spans = [":".join(map(str, span)) for span in brute_force.personal_data(text)]
        assert (sum(actual[doc_id][1:5]), actual[doc_id].base_sha256) == (
            len(spans),
            digest(",".join(spans)),
        )
        assert actual[doc_id].spans.startswith(",".join(spans))


def test_encoding_round_trip_is_lossless(spark, sample, texts):
    actual_df = queries.piece_round_trip(spark, sample).select(
        "doc_id", "decoded_sha256"
    )
    assert dict(actual_df.collect()) == {
        doc_id: digest(text) for doc_id, text in texts.items()
    }


def test_detects_licenses_only_in_documents_with_a_notice(spark, sample, texts):
    expected = {
        n
        for n, text in texts.items()
        if re.search("(?i)(licensed|released) under|rights reserved", text)
    }
    assert (
        set(
            collect_by_id(
                queries.document_licenses(spark, sample).filter("license IS NOT NULL")
            )
        )
        == expected
        != set()
    )


def test_transcripts_include_every_message(spark, sample):
    transcripts = collect_by_id(queries.chat_transcripts(spark, sample))
    rows = read_raw_rows("conversations", sample)
    assert sum(part.n_messages for part in transcripts.values()) == len(rows)
    assert all(
        f"{row['role']}\n{row['text']}<|im_end|>" in transcripts[row["conv_id"]].text
        for row in rows
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of clean texts plus cases that only one stage removes. The insults are nonsense words."""
    rng = Random(0)
    texts = {
        n: "\n".join(random_text(rng, 30, 300) for _ in range(4)) for n in range(200)
    }
    texts |= {
        n: f"{random_text(rng, 60, 300)} grokk blarg snerf" for n in range(200, 240)
    }
    benchmark_text = random_text(rng, 20)
    texts |= {
        300: texts[0],
        301: f"{texts[1]}\nIts own line.",
        302: texts[2].replace("\n", " ") + " more",
    }
    texts |= {303: f"{random_text(rng, 50)} {benchmark_text}", 304: None, 305: ""}
    docs = [
        (n, text, "en", None, text and len(text) or None)
        for n, text in [*texts.items(), (5, texts[5])]
    ]
    labels = [(n, 1, int(n >= 200)) for n in range(235)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=docs,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, planted):
    conflicting_columns = dict.fromkeys(
        ["row", "score", "n_lines_removed", "component_id", "contaminated", "ids"],
        lit("own"),
    )
    docs = read_table(spark, planted, "documents").withColumns(conflicting_columns)
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialise(stage(spark, docs, planted))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            collect_by_id(docs).keys() - collect_by_id(filtered_df).keys()
        )
        docs = filtered_df
    assert removed_ids == [set(range(200, 240)), {300}, {302}, {303}]
    assert collect_by_id(docs)[301] == (
        301,
        "Its own line.",
        "en",
        None,
        13,
        *["own"] * len(conflicting_columns),
    )
    assert (
        corpus_pipeline.as_token_ids(spark, docs, planted).filter("lossless").count()
        == 203
    )


def test_pipeline_drops_near_duplicates_at_80_percent_jaccard_on_five_word_shingles(
    spark, tmp_path
):
    def build_text(prefix: str, n_changed: int) -> str:
        return " ".join(f"{prefix}{'x' * (n < n_changed)}{n}" for n in range(104))

    # The pairs have Jaccard similarity 90/110 and 88/112 on 5-word shingles; both are below 0.85 on 4-word shingles.
    texts = {
        1: build_text("a", 0),
        2: build_text("a", 10),
        3: build_text("b", 0),
        4: build_text("b", 12),
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", None, len(text)) for n, text in texts.items()],
    )
    deduped_df = corpus_pipeline.without_near_copies(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert set(collect_by_id(deduped_df)) == {1, 3, 4}


def test_pipeline_outputs_token_ids(spark, planted):
    rows = corpus_pipeline.run(spark, planted).collect()
    assert sorted(row.doc_id for row in rows) == [*range(200), 301, 304, 305]
    assert all(
        row.lossless and (row.n_tokens == len(row.ids) > 0) == (row.doc_id < 304)
        for row in rows
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
