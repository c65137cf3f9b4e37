"""Corpus pipeline: run the `tallylake.llm` stages in order, from raw documents to token ids.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. Null and empty texts pass through every
stage and produce no tokens; see each operator's docstring for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallylake.llm.decontamination import decontaminate
from tallylake.llm.jaccard_join import drop_near_duplicates
from tallylake.llm.line_dedup import remove_repeated_lines
from tallylake.llm.piece_encoding import encode_pieces
from tallylake.llm.queries import load_corpus_piece_model, fit_corpus_toxicity_model
from tallylake.llm.tables import read_table
from tallylake.llm.toxicity import drop_toxic
from tallylake.runtime import materialise, scratch_scope


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop documents predicted toxic."""
    return drop_toxic(docs, fit_corpus_toxicity_model(docs, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, recompute `n_chars` and drop documents left blank by the removal."""
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("n_lines_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered = deduped.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(updated_row.alias("row")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group.

    Near-duplicates have a Jaccard similarity of at least 0.8 on their five-word shingles.
    """
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids; `lossless` is true if they decode to the original text."""
    encoded = encode_pieces(docs, load_corpus_piece_model(), decode_again=True)
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet."""
    *cleaning_stages, (_, encoding_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return persist_result(encoding_stage(spark, docs, sf_dir))
