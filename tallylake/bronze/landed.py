"""Read Bronze tables with fixed column names, so Silver can be built from landed files alone.

Each Bronze table's schema depends on its source files. Columns are selected here by source
name, and columns missing from a vintage are filled with null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.bronze.layout import Destination, source_columns
from tallylake.bronze.store import LANDING_VERDICTS, read_bronze
from tallylake.codebook import ANSWER_COLUMNS
from tallylake.functions.sqltext import identifier, literal
from tallylake.operators.numbering import with_running_total
from tallylake.operators.reshape import named, union_all
from tallylake.runtime import broadcast_if_small, materialise, create_literal_df
from tallylake.sources.landing import ACCEPTED, JSON_KINDS
from tallylake.sources.raw import STAT_FIELDS, RawTables, string_columns
from tallylake.storage.exports import export_json
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import Table

BronzeFrames = Mapping[Destination, DataFrame]
SourceColumnMap = Mapping[str, Sequence[str]]

SURVEY_RESPONSES = Table("bronze", "survey_responses", primary_key=("record_id",))
EXTRACTION_RECORD = "extraction_record"
# Maps each questionnaire column to its source header name.
QUESTION_HEADERS = {
    "qid": ["qid"],
    "qname": ["qname"],
    "question": ["question"],
    "force_resp": ["force_resp"],
    "qtype": ["type"],
    "selector": ["selector"],
    "sub": ["sub"],
    "sq_id": ["sq_id"],
}


def _source_column_exprs(df: DataFrame, wanted: SourceColumnMap) -> list[str]:
    """Build select expressions that coalesce the source columns of each target column."""
    available = source_columns(df.schema)
    exprs = []
    for column, source_names in wanted.items():
        candidates = [
            identifier(available[name]) for name in source_names if name in available
        ]
        exprs.append(
            f"coalesce({', '.join([*candidates, 'string(NULL)'])}) AS {column}"
        )
    return exprs


def _union_or_empty(
    spark: SparkSession, dfs: list[DataFrame], schema: str
) -> DataFrame:
    return union_all(dfs) if dfs else create_literal_df(spark, [], schema)


def union_survey_responses(
    spark: SparkSession, bronze_dfs: BronzeFrames, column_map: SourceColumnMap
) -> DataFrame:
    """Union the given answer columns across vintages, with field and character counts per row."""

    def select_columns(df: DataFrame) -> DataFrame:
        fields = ", ".join(map(identifier, source_columns(df.schema).values()))
        return df.selectExpr(
            "_file_id AS file_id",
            "_vintage AS vintage",
            *_source_column_exprs(df, column_map),
            "_field_count AS field_count",
            f"bigint(length(concat_ws('', {fields}))) AS char_count",
            "_record_no",
            "_arrived_at",
        )

    dfs = [
        select_columns(df)
        for destination, df in bronze_dfs.items()
        if destination.kind == "results"
    ]
    answer_ddl = "".join(f"{name} string, " for name in column_map)
    schema = f"""file_id bigint, vintage int, {answer_ddl} field_count int,
                 char_count bigint, _record_no int, _arrived_at timestamp"""
    return _union_or_empty(spark, dfs, schema)


def union_questions(spark: SparkSession, bronze_dfs: BronzeFrames) -> DataFrame:
    """Union the questionnaire rows of all vintages."""
    file_metadata_exprs = ("_file_id AS file_id", "_vintage AS vintage")
    dfs = [
        df.selectExpr(*file_metadata_exprs, *_source_column_exprs(df, QUESTION_HEADERS))
        for destination, df in bronze_dfs.items()
        if destination.kind == "questions"
    ]
    schema = f"file_id bigint, vintage int, {string_columns(*QUESTION_HEADERS)}"
    return _union_or_empty(spark, dfs, schema)


def union_extracts(spark: SparkSession, bronze_dfs: BronzeFrames) -> DataFrame:
    """Union the records of the telework and occupation statistics extracts."""
    dfs = [
        df.selectExpr(
            "_file_id AS file_id",
            "_record_no AS record_no",
            f"{literal(destination.kind)} AS kind",
            "_vintage AS vintage",
            *_source_column_exprs(df, {name: [name.upper()] for name in STAT_FIELDS}),
            "_extra_keys AS extra_keys",
            "_arrived_at",
        )
        for destination, df in bronze_dfs.items()
        if destination.kind in JSON_KINDS
    ]
    schema = f"""file_id bigint, record_no int, kind string, vintage int,
                 {string_columns(*STAT_FIELDS)}, extra_keys int, _arrived_at timestamp"""
    return _union_or_empty(spark, dfs, schema)


def extraction_record(lake: Lakehouse) -> DataFrame:
    """Export each landed file's verdict, size, checksum, and Bronze row and character counts."""
    bronze_dfs = read_bronze(lake)
    responses_df = union_survey_responses(lake.spark, bronze_dfs, {}).select(
        "file_id", "char_count"
    )
    other_dfs = (
        df.selectExpr("_file_id AS file_id")
        for destination, df in bronze_dfs.items()
        if destination.kind != "results"
    )
    agg_exprs = named(loaded_rows="count(*)", char_count="sum(char_count)")
    file_totals_df = (
        union_all([responses_df, *other_dfs]).groupBy("file_id").agg(*agg_exprs)
    )
    audit_df = (
        lake.read(LANDING_VERDICTS)
        .join(file_totals_df, "file_id", "left")
        .selectExpr(
            *(
                "file_id",
                "file_path",
                "kind",
                "vintage",
                "verdict",
                "byte_count",
                "sha256",
            ),
            "coalesce(loaded_rows, 0) AS loaded_rows",
            "IF(kind = 'results', coalesce(char_count, 0), NULL) AS char_count",
        )
    )
    return export_json(lake, EXTRACTION_RECORD, audit_df)


def _file_record_offsets(responses_df: DataFrame) -> DataFrame:
    """Return each file's offset: the total record count of all files with a smaller `file_id`."""
    file_counts_df = (
        responses_df.groupBy("file_id").count().withColumn("all_files", lit(True))
    )
    offsets_df = with_running_total(
        file_counts_df, ["all_files"], ["file_id"], weight="count"
    )
    return materialise(offsets_df.select("file_id", *named(records_before="before")))


def unite_sheets(lake: Lakehouse) -> DataFrame:
    """Union the responses of all vintages and overwrite the `survey_responses` table.

    Spaces in header names are treated as underscores. Record ids increase by file and position, so
    the later of two duplicates in a file takes precedence. Only files are sorted to assign the ids.
    """
    bronze_dfs = read_bronze(lake)
    column_map = {name: [name] for name in ANSWER_COLUMNS}
    source_names = {
        name for df in bronze_dfs.values() for name in source_columns(df.schema)
    }
    for source_name in sorted(source_names):
        column_map.get(source_name.replace(" ", "_"), []).append(source_name)
    responses_df = union_survey_responses(lake.spark, bronze_dfs, column_map)
    numbered_df = responses_df.join(
        broadcast_if_small(_file_record_offsets(responses_df)), "file_id"
    ).selectExpr(
        "records_before + _record_no AS record_id",
        "file_id AS batch_id",
        "vintage",
        "_arrived_at AS ingested_at",
        *ANSWER_COLUMNS,
    )
    return lake.replace(SURVEY_RESPONSES, numbered_df)


def _read_manifest(lake: Lakehouse) -> DataFrame:
    accepted_df = lake.read(LANDING_VERDICTS).filter(
        f"kind = 'results' AND verdict = '{ACCEPTED}'"
    )
    return accepted_df.selectExpr(
        "file_id AS batch_id",
        "vintage",
        "file_path AS source_file",
        "arrived_at AS delivered_at",
        "record_count AS declared_rows",
        "bigint(NULL) AS published_rows",
        "transform(source_names, name -> replace(name, ' ', '_')) AS column_names",
    )


class BronzeBackedTables(RawTables):
    """Raw tables that read ingested data from the Bronze layer of `lake`.

    Manually maintained tables, such as the crosswalk, are still read from `data_dir`.
    """

    def __init__(self, lake: Lakehouse, data_dir: str):
        super().__init__(lake.spark, data_dir)
        self.lake = lake

    def read(self, name: str) -> DataFrame:
        match name:
            case "survey_responses":
                return self.lake.read(SURVEY_RESPONSES)
            case "survey_batches":
                return _read_manifest(self.lake)
            case "survey_questions":
                return union_questions(self.spark, read_bronze(self.lake)).drop(
                    "file_id"
                )
            case "telework_records" | "occupation_records":
                extracts_df = union_extracts(self.spark, read_bronze(self.lake))
                return extracts_df.filter(
                    f"kind = '{name.removesuffix('_records')}'"
                ).selectExpr(
                    "file_id AS extract_id",
                    "record_no",
                    "_arrived_at AS fetched_at",
                    *STAT_FIELDS,
                )
        return super().read(name)
