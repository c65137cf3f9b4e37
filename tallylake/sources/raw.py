"""Raw input tables, read with explicit schemas to avoid schema inference."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallylake.codebook import ANSWER_COLUMNS

# Fields of a statistics extract record: level, unit, value and four coded dimensions.
STAT_FIELDS = (
    "nc",
    "nn",
    "mc",
    "mn",
    "v",
    "d1c",
    "d1n",
    "d2c",
    "d2n",
    "d3c",
    "d3n",
    "d4c",
    "d4n",
)


def string_columns(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_STAT_RECORDS = f"extract_id bigint, record_no int, fetched_at timestamp, {string_columns(*STAT_FIELDS)}"

SCHEMAS = {
    "survey_responses": "record_id bigint, batch_id bigint, vintage int, ingested_at timestamp, "
    + string_columns(*ANSWER_COLUMNS),
    "survey_batches": "batch_id bigint, vintage int, source_file string, delivered_at timestamp, "
    "declared_rows bigint, published_rows bigint, column_names array<string>",
    "survey_questions": "vintage int, "
    + string_columns(
        "qid", "qname", "question", "force_resp", "qtype", "selector", "sub", "sq_id"
    ),
    "arrangement_crosswalk": string_columns(
        "vintage_text", "source_label", "arrangement", "in_series", "remark"
    ),
    "telework_records": _STAT_RECORDS,
    "occupation_records": _STAT_RECORDS,
    "territories": string_columns("territory_code", "abbreviation"),
    "published_totals": "category_code string, persons_k double",
    "landing_files": "file_id bigint, file_path string, kind string, vintage int, "
    "arrived_at timestamp, declared_bytes bigint, declared_rows bigint, declared_columns int, "
    "body string",
    "check_log": "entry_id bigint, workspace_id bigint, attempt_id bigint, run_id string, "
    "stage string, executed_at timestamp, check_id string, layer string, checked_table string, "
    "checked_attribute string, quality_dimension string, standard_dimension string, "
    "outcome string, measured string, affected_rows bigint, check_class string, "
    "rule_type string, severity string, treatment string",
    "catalog_columns": "column_id bigint, workspace_id bigint, layer string, object_name string, "
    "object_type string, object_comment string, ordinal int, field_name string, "
    "field_type string, field_comment string",
}


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class RawTables:
    """Lazy accessor for the input tables, each a Parquet file or folder named `<table>.parquet`.

    Assign a DataFrame to an attribute to override that table's source.
    """

    survey_responses = _table("survey_responses")
    survey_batches = _table("survey_batches")
    survey_questions = _table("survey_questions")
    arrangement_crosswalk = _table("arrangement_crosswalk")
    telework_records = _table("telework_records")
    occupation_records = _table("occupation_records")
    territories = _table("territories")
    published_totals = _table("published_totals")
    landing_files = _table("landing_files")
    check_log = _table("check_log")
    catalog_columns = _table("catalog_columns")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )
