"""Checks on raw survey responses, including duplicate and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, grouping, split, when

from tallylake import codebook
from tallylake.functions.formulas import percent
from tallylake.functions.numbers import whole_number
from tallylake.functions.sqltext import literals
from tallylake.functions.text import (
    BLANK_MARKERS,
    ITEM_SEPARATOR,
    is_not_blank,
    null_if_blank,
)
from tallylake.operators.order_statistics import smallest_values, value_counts
from tallylake.operators.reshape import conditional_counts, named
from tallylake.operators.tallies import conditional_frequency_sums
from tallylake.runtime import materialise
from tallylake.silver.respondents import IN_FIRST_EXTRACTION

# A currency answer is a three-letter code, a tab or a space, and a name on the same line.
CURRENCY_FORMAT = r"^[A-Z]{3}[ \t][^\r\n]*+\z"
MAX_CURRENCY_EXAMPLES = 5
# Responses with at most this many answers are considered nearly empty.
LOW_ANSWER_THRESHOLD = 3
# The only vintage that allowed multiple roles to be selected.
MULTI_ROLE_VINTAGE = 2022
# Answer columns whose values the checks read. The rest only need a non-blank flag.
CHECKED_ANSWERS = (
    "response_id",
    "main_branch",
    "employment",
    "remote_work",
    "years_code",
    "dev_type",
    "org_size",
    "country",
    "currency",
    "converted_comp_yearly",
    "job_sat",
)
# Answer columns used in single-column checks, which only need a frequency table.
COUNTED_ANSWERS = ("remote_work", "years_code", "dev_type", "currency")


def select_checked_columns(responses: DataFrame) -> DataFrame:
    """Select the raw columns that the checks need, plus a `has_<answer>` flag for every answer."""
    # Using NOT IN for every column would make the generated method too large for the JVM to compile.
    flags = (
        f"array_contains(array({literals(BLANK_MARKERS)}), trim({name})) IS FALSE AS has_{name}"
        for name in codebook.ANSWER_COLUMNS
    )
    return responses.selectExpr(
        "record_id", "vintage", "ingested_at", *CHECKED_ANSWERS, *flags
    )


def count_answer_values(responses: DataFrame) -> dict[str, DataFrame]:
    """Materialise per-vintage frequency tables for all `COUNTED_ANSWERS` in a single scan.

    Responses from the first extraction are counted separately from later ones, so each row's
    minimum `ingested_at` identifies which group it belongs to.
    """
    keys = ["vintage", "is_early"]
    aggs = named(
        column_name=coalesce(*(when(grouping(n) == 0, n) for n in COUNTED_ANSWERS)),
        ingested_at="min(ingested_at)",
        frequency="count(*)",
    )
    frequencies = materialise(
        responses.withColumn("is_early", expr(IN_FIRST_EXTRACTION))
        .groupingSets(
            [[*keys, name] for name in COUNTED_ANSWERS], *keys, *COUNTED_ANSWERS
        )
        .agg(*aggs)
    )
    return {
        name: frequencies.filter(col("column_name") == name) for name in COUNTED_ANSWERS
    }


def check_id_uniqueness(responses: DataFrame) -> DataFrame:
    """Check for duplicate IDs within each vintage and count IDs shared with other vintages.

    Shared IDs are expected, which is why the respondent key includes the vintage.
    """
    per_id = (
        responses.groupBy("vintage", *named(id=whole_number("response_id")))
        .agg(*named(sheets="count(*)"))
        .selectExpr("*", "count(id) OVER (PARTITION BY id) AS vintages")
    )
    aggs = named(
        row_count="sum(sheets)",
        bad_ids="sum(IF(id IS NULL, sheets, 0))",
        distinct_ids="count(id)",
        repeated_ids="count_if(id IS NOT NULL AND sheets > 1)",
        surplus_rows="sum(IF(id IS NULL, 0, sheets - 1))",
        shared_ids="count_if(vintages > 1)",
    )
    passed = "repeated_ids = 0 AND shared_ids > 0 AS passed"
    return per_id.groupBy("vintage").agg(*aggs).selectExpr("*", passed)


def count_currency_tabs(frequencies: DataFrame) -> DataFrame:
    """Count non-blank currency answers and those containing a tab, per vintage."""
    aggs = conditional_frequency_sums(
        filled=is_not_blank("currency"), with_tab=r"contains(currency, '\t')"
    )
    percentage = named(pct_tab=percent("with_tab", "filled"))
    return frequencies.groupBy("vintage").agg(*aggs).select("*", *percentage)


def check_currency_format(frequencies: DataFrame) -> DataFrame:
    """Extend `count_currency_tabs` with a malformed count and the first examples in sort order."""
    malformed = frequencies.filter(
        is_not_blank("currency") & ~col("currency").rlike(CURRENCY_FORMAT)
    )
    counts = value_counts(malformed, ["vintage"], "currency", count="sum(frequency)")
    total = counts.groupBy("vintage").agg(*named(nonconforming="sum(frequency)"))
    examples = smallest_values(counts, ["vintage"], MAX_CURRENCY_EXAMPLES, "examples")
    return (
        count_currency_tabs(frequencies)
        .join(total, "vintage", "left")
        .join(examples, "vintage", "left")
        .fillna({"nonconforming": 0})
        .withColumn("examples", expr("coalesce(examples, array())"))
    )


def reconcile_published_counts(responses: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute raw minus published row counts per vintage, and test simple causes of the gap."""
    answer_count = " + ".join(
        f"int(has_{n})" for n in codebook.ANSWER_COLUMNS if n != "response_id"
    )
    cause_conditions = {
        "no_answer_rows": "answered = 0",
        "few_answer_rows": f"answered <= {LOW_ANSWER_THRESHOLD}",
        "blank_branch_rows": "blank_branch",
    }
    derived_cols = named(answered=answer_count, blank_branch="NOT has_main_branch")
    raw_counts = (
        responses.select("vintage", "response_id", *derived_cols)
        .groupBy("vintage", "response_id")
        .agg(*named(sheets="count(*)"), *conditional_counts(**cause_conditions))
        .groupBy("vintage")
        .agg(
            *named(delivered_rows="sum(sheets)", repeated_ids="count_if(sheets > 1)"),
            *named(**{name: f"sum({name})" for name in cause_conditions}),
        )
    )
    published_counts = batches.groupBy("vintage").agg(
        *named(published_rows="sum(published_rows)")
    )
    gap = "delivered_rows - published_rows"
    causes = [*cause_conditions, "repeated_ids"]
    return raw_counts.join(published_counts, "vintage", "left").selectExpr(
        "vintage",
        "delivered_rows",
        "published_rows",
        f"{gap} AS gap",
        *causes,
        f"({gap}) IN ({', '.join(causes)}) AS explained",
    )


def check_years_censoring(frequencies: DataFrame) -> DataFrame:
    """Count experience answers censored at either end, capped or lost in conversion, by vintage."""
    categories = {
        "low_label": f"answer = '{codebook.UNDER_ONE_YEAR}'",
        "high_label": f"answer = '{codebook.OVER_MAX_YEARS}'",
        "in_range": f"years BETWEEN 0 AND {codebook.MAX_YEARS}",
        "capped": f"years > {codebook.MAX_YEARS}",
    }
    lost_count = f"filled - ({' + '.join(categories)})"
    parsed = named(answer=null_if_blank("years_code"), years=whole_number("years_code"))
    return (
        frequencies.select("vintage", "frequency", *parsed)
        .groupBy("vintage")
        .agg(*conditional_frequency_sums(filled="answer IS NOT NULL", **categories))
        .select("*", *named(lost=lost_count, passed=f"{lost_count} = 0"))
    )


def count_dropped_roles(frequencies: DataFrame) -> DataFrame:
    """Count the roles dropped per vintage by keeping only each respondent's first role."""
    role_count = array_size(split(null_if_blank("dev_type"), ITEM_SEPARATOR))
    count_aggs = conditional_frequency_sums(
        informed="roles IS NOT NULL", multi_valued="roles > 1"
    )
    loss_aggs = named(
        discarded="coalesce(sum((roles - 1) * frequency), 0)", max_values="max(roles)"
    )
    return (
        frequencies.select("vintage", "frequency", *named(roles=role_count))
        .groupBy("vintage")
        .agg(*count_aggs, *loss_aggs)
        .selectExpr(
            "*", f"vintage = {MULTI_ROLE_VINTAGE} OR multi_valued = 0 AS passed"
        )
    )
