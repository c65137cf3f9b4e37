"""Detect multi-select columns and extract their options.

Free text can also contain semicolons, so detection relies on the questionnaire metadata.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, split

from tallylake.bronze.questionnaire import explode_header_columns
from tallylake.codebook import ANSWER_COLUMNS
from tallylake.functions.sqltext import literal, literals
from tallylake.functions.text import (
    ITEM_SEPARATOR,
    fold_case,
    null_if_blank,
    strip_tags,
)
from tallylake.operators.order_statistics import smallest_values
from tallylake.operators.reshape import melt, named, union_all
from tallylake.profiling.capture import MAX_DOMAIN_SIZE
from tallylake.runtime import collect_bounded, materialise

# Question text that identifies a multi-select question when no selector is set.
SELECT_ALL_PATTERN = r"\b(?:select|check) all that apply\b"
# This question is multi-select but not declared as such, so it must be confirmed from the data.
UNDECLARED_COLUMN = "ai_agent_external"
UNDECLARED_WORDING = "any of the following"
# Suffixes of the multi-select columns that each matrix question expands into.
_TECHNOLOGY_USE = ("_have_worked_with", "_want_to_work_with", "_admired")
MATRIX_SUFFIXES = {
    "language": _TECHNOLOGY_USE,
    "database": _TECHNOLOGY_USE,
    "op_sys": ("_personal_use", "_professional_use"),
    "ai_tool": ("_currently_using",),
}
DETECTION_BASES = ("declared", "observed", "matrix")
# Longer values are treated as free text rather than options.
MAX_OPTION_LENGTH = 512

_KEY = ["vintage", "column_name"]


def find_multiselect(
    responses: DataFrame, batches: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the multi-select columns present in each vintage with their top-priority `basis`."""
    no_selector = "coalesce(selector, '') = ''"
    normalised_text = fold_case(strip_tags("question"))
    multiple_choice = questions.filter("qtype = 'MC'").withColumn(
        "wording", normalised_text
    )
    declared = multiple_choice.filter(
        f"selector = 'MAVR' OR ({no_selector} AND wording RLIKE {literal(SELECT_ALL_PATTERN)})"
    )
    multi_valued = responses.filter(col(UNDECLARED_COLUMN).contains(ITEM_SEPARATOR))
    observed = multiple_choice.filter(
        f"qname = '{UNDECLARED_COLUMN}' AND {no_selector} AND wording LIKE '%{UNDECLARED_WORDING}%'"
    ).join(multi_valued.select("vintage").distinct(), "vintage", "left_semi")
    map_entries = ", ".join(
        f"'{name}', array({literals(name + suffix for suffix in suffixes)})"
        for name, suffixes in MATRIX_SUFFIXES.items()
    )
    matrix = questions.filter("qtype = 'Matrix'").selectExpr(
        "vintage", f"explode(map({map_entries})[qname]) AS qname"
    )
    candidates = union_all(
        df.selectExpr("vintage", "qname AS column_name", f"{priority} AS strength")
        for priority, df in enumerate([declared, observed, matrix])
    )
    headers = explode_header_columns(batches).filter(
        f"column_name IN ({literals(ANSWER_COLUMNS)})"
    )
    return (
        candidates.join(headers.distinct(), _KEY, "left_semi")
        .groupBy(*_KEY)
        .agg(*named(basis=f"array({literals(DETECTION_BASES)})[min(strength)]"))
    )


def list_options(responses: DataFrame, multiselect: DataFrame) -> DataFrame:
    """Count and list the distinct options per multi-select column (empty list if `truncated`).

    Column names are collected first so that the scan is pruned to those columns.
    """
    targets = materialise(multiselect.select(*_KEY))
    rows = collect_bounded(
        targets.select("column_name").distinct(), len(ANSWER_COLUMNS), "columns"
    )
    option_dfs = [targets.withColumn("value", lit(None).cast("string"))]
    if rows:
        unpivoted = melt(
            responses, ["vintage"], [row.column_name for row in rows], "cell"
        )
        option_array = split(null_if_blank("cell"), ITEM_SEPARATOR)
        exploded = unpivoted.withColumn("piece", explode(option_array))
        option_dfs.append(
            exploded.selectExpr(*_KEY, "nullif(trim(piece), '') AS value")
        )
    options = materialise(union_all(option_dfs).distinct())
    too_long = f"count_if(length(value) > {MAX_OPTION_LENGTH}) > 0"
    truncated = f"count(value) > {MAX_DOMAIN_SIZE} OR {too_long}"
    counts = options.groupBy(*_KEY).agg(
        *named(option_count="count(value)", truncated=truncated)
    )
    return (
        targets.join(counts, _KEY)
        .join(smallest_values(options, _KEY, MAX_DOMAIN_SIZE, "option_list"), _KEY)
        .withColumn("option_list", expr("IF(truncated, array(), option_list)"))
    )
