"""Predefined corpus queries over a directory of tables. Each reports on all of its input rows."""

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lower, sha2

from tallylake.llm.decontamination import mark_contamination
from tallylake.llm.exact_dedup import find_exact_duplicates
from tallylake.llm.html_extraction import extract_main_text
from tallylake.llm.jaccard_join import cluster_similar_docs
from tallylake.llm.licenses import scan_licenses
from tallylake.llm.line_dedup import remove_repeated_lines
from tallylake.llm.piece_encoding import encode_pieces
from tallylake.llm.piece_model import PieceModel, load_piece_model
from tallylake.llm.pii import ENTITY_TYPES, sanitise
from tallylake.llm.quotations import format_conversations, link_quotations
from tallylake.llm.tables import read_table
from tallylake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallylake.operators.reshape import named

# Shingle width and Jaccard similarity threshold used by `near_copy_classes`.
NEAR_DUPLICATE_PARAMS = {"width": 4, "threshold": Fraction(85, 100)}
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Hold out 20% of the documents from training to measure accuracy.
_IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def fit_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT {_IS_HOLDOUT}"))


def load_corpus_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the tokenizer model from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return load_piece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _sha256_of_list(values: Column | str) -> Column:
    return sha2(array_join(values, ","), 256)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_lines_removed")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and all license matches with their spans."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    best_match = "get(filter(licenses, found -> found.coverage = array_max(licenses.coverage)), 0)"
    spans = "transform(licenses, found -> concat_ws(':', found.license, found.start, found.end))"
    return scanned.select(
        "doc_id",
        *named(
            license=f"{best_match}.license",
            coverage="coalesce(array_max(licenses.coverage), 0D)",
        ),
        *named(n_matches="bigint(size(licenses))", matches=f"array_join({spans}, ',')"),
    )


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Build transcripts in reply order, stripping quotations and counting the linked ones."""
    return format_conversations(link_quotations(messages)).select(
        "conv_id",
        "part",
        *named(
            n_messages="bigint(size(messages))",
            n_quotes="bigint(size(flatten(messages.quotes)))",
            turns="array_join(cast(messages.turn AS array<string>), ',', '')",
        ),
        "text",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations as training transcripts, in reply order and without quotations."""
    return build_transcripts(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_cols = named(
        n_items="bigint(size(item_ids))", items_sha256=_sha256_of_list("item_ids")
    )
    marked = mark_contamination(docs, benchmark)
    return marked.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", *named(n_chars="bigint(length(text))")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    dedup_results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    return cluster_similar_docs(
        read_table(spark, data_dir, "documents"), **NEAR_DUPLICATE_PARAMS
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, load_corpus_piece_model(), decode_again=True).select(
        "doc_id",
        *named(
            n_tokens="bigint(size(ids))",
            ids_sha256=_sha256_of_list(col("ids").cast("array<string>")),
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, including PII-revealing terms inferred from the corpus."""

    def format_spans(spans: str) -> Column:
        return expr(f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))")

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in ENTITY_TYPES
    }
    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *named(**counts),
        _sha256_of_list(format_spans("filter(spans, s -> s.kind <> 'term')")).alias(
            "base_sha256"
        ),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_corpus_toxicity_model(docs, data_dir))
    prediction_cols = named(
        predicted="int(score >= 0.5)", n_passages="bigint(size(passages))"
    )
    return scored.select(
        "doc_id", *named(held_out=_IS_HOLDOUT), "score", *prediction_cols
    )
