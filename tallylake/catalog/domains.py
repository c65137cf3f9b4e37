"""Document each Bronze answer column with its question and the values observed in its vintage."""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import explode, expr, translate

from tallylake.bronze.landed import union_questions
from tallylake.bronze.layout import MAX_SOURCE_COLUMNS, Destination
from tallylake.bronze.questionnaire import match_questions
from tallylake.bronze.store import read_bronze, source_comment
from tallylake.functions.sqltext import literals
from tallylake.functions.text import items
from tallylake.operators.order_statistics import smallest_values
from tallylake.operators.reshape import named
from tallylake.profiling.attributes import COLUMN_KEY
from tallylake.profiling.bronze_tables import bronze_columns
from tallylake.profiling.capture import MAX_DOMAIN_SIZE, VALUE_RULES, profile_capture
from tallylake.profiling.multiselect import UNDECLARED_COLUMN, find_multiselect
from tallylake.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialise,
    run_concurrently,
    create_literal_df,
)
from tallylake.storage.exports import export_json
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.registry import get_column_comments

DOMAINS_EXPORT = "bronze_domains"
# Columns whose domain is defined by a validation rule, regardless of the observed values.
DECLARED_DOMAIN_COLUMNS = tuple(name for name in VALUE_RULES if name != "work_exp")
# A comment lists a domain's values only if their count and lengths are within these limits.
MAX_LISTED, MAX_LISTED_LENGTH = 40, 160


def _get_column_metadata(lake: Lakehouse, counts: DataFrame) -> DataFrame:
    """Return each vintage's source columns with `qname`, `wording` and multi-select `basis`."""
    source_columns_df = bronze_columns(lake).filter(
        "vintage IS NOT NULL AND source_name IS NOT NULL"
    )
    columns_df = source_columns_df.withColumn(
        "answer", translate("source_name", " ", "_")
    )
    questions_df = union_questions(lake.spark, read_bronze(lake))
    matched_df = match_questions(
        columns_df.selectExpr("vintage", "answer AS column_name"), questions_df
    )
    undeclared_counts_df = counts.filter(
        translate("column_name", " ", "_") == UNDECLARED_COLUMN
    )
    multiselect_df = find_multiselect(
        responses=undeclared_counts_df.join(columns_df, COLUMN_KEY).withColumnRenamed(
            "value", UNDECLARED_COLUMN
        ),
        batches=columns_df.selectExpr("vintage", "array(answer) AS column_names"),
        questions=questions_df,
    )
    for metadata_df in (matched_df, multiselect_df):
        lookup_df = metadata_df.withColumnRenamed("column_name", "answer")
        columns_df = columns_df.join(lookup_df, ["vintage", "answer"], "left")
    return materialise(columns_df)


def profile_domains(lake: Lakehouse, counts: DataFrame) -> DataFrame:
    """Return the question and domain per vintage and source column, given `count_bronze_values`.

    `observed` holds the distinct answers, or individual multi-select options, of low-cardinality
    columns. `listed` holds the same values if they fit the count and length limits for a comment.
    """
    columns_df = _get_column_metadata(lake, counts)
    answers_df = counts.join(
        broadcast_if_small(columns_df.select(*COLUMN_KEY, "basis")), COLUMN_KEY
    )
    options_df = answers_df.filter("basis IS NOT NULL").select(
        *COLUMN_KEY, explode(items("value"))
    )
    values_df = (
        answers_df.filter("basis IS NULL")
        .select(*COLUMN_KEY, "value")
        .union(options_df.distinct())
    )
    kind = f"""CASE WHEN answer IN ({literals(DECLARED_DOMAIN_COLUMNS)}) THEN 'declared'
                    WHEN coalesce(distinct_count, 0) = 0 THEN 'empty'
                    WHEN basis IS NOT NULL THEN 'options'
                    WHEN all_numeric THEN 'numeric'
                    WHEN distinct_count <= {MAX_DOMAIN_SIZE} THEN 'category'
                    ELSE 'text' END"""
    fits_comment = f"""domain_kind IN ('options', 'category') AND size(observed) <= {MAX_LISTED}
                       AND forall(observed, value -> length(value) <= {MAX_LISTED_LENGTH})"""
    return (
        columns_df.join(
            profile_capture(answers_df, by=["table_name"]), COLUMN_KEY, "left"
        )
        .join(
            smallest_values(values_df, COLUMN_KEY, MAX_DOMAIN_SIZE + 1, "found"),
            COLUMN_KEY,
            "left",
        )
        .select(
            *("vintage", "column_name", "source_name", "answer", "qname", "wording"),
            *("min_number", "max_number"),
            *named(domain_kind=kind),
            *named(
                observed=f"IF(array_size(found) <= {MAX_DOMAIN_SIZE}, found, array())"
            ),
        )
        .withColumn("listed", expr(f"IF({fits_comment}, observed, array())"))
    )


def _format_domain(profile: Row) -> str:
    descriptions = {
        "declared": VALUE_RULES.get(profile.answer),
        "empty": "no answer was observed",
        "options": "several options, separated by semicolons",
        "numeric": "a number",
        "category": "one of a few answers",
        "text": "free text",
    }
    parts = [descriptions[profile.domain_kind]]
    if profile.listed:
        parts.append("observed " + ", ".join(f'"{value}"' for value in profile.listed))
    if profile.min_number is not None:
        parts.append(f"observed from {profile.min_number} to {profile.max_number}")
    return "; ".join([*parts, "observed values don't define all admissible answers"])


def comment_domains(lake: Lakehouse, counts: DataFrame) -> DataFrame:
    """Export `profile_domains` as JSON and write it to each vintage table's column comments."""
    domains_df = export_json(lake, DOMAINS_EXPORT, profile_domains(lake, counts))
    comments_by_table = defaultdict(dict)
    for profile in collect_bounded(
        domains_df.drop("observed"), MAX_SOURCE_COLUMNS, "source columns"
    ):
        destination = Destination("results", profile.vintage)
        comment = source_comment(
            destination, profile.source_name, profile.wording, _format_domain(profile)
        )
        comments_by_table[destination.table][profile.column_name] = comment
    run_concurrently(
        lake.spark,
        [partial(lake.comment, *entry) for entry in comments_by_table.items()],
    )
    return domains_df


def read_column_comments(lake: Lakehouse) -> DataFrame:
    """Read the column comments of each vintage's table from the catalog."""
    rows = [
        (destination.vintage, column, comment)
        for destination in read_bronze(lake)
        if destination.vintage is not None
        for column, comment in get_column_comments(
            lake.by_name(destination.table).schema
        ).items()
    ]
    return create_literal_df(
        lake.spark, rows, "vintage int, column_name string, column_comment string"
    )
