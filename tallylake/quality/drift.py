"""Checks for schema, answer option and metric drift across vintages and extractions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallylake.answers.pay import describe_pay
from tallylake.answers.populations import IS_HOME_COUNTRY, HAS_ARRANGEMENT
from tallylake.bronze.questionnaire import explode_header_columns
from tallylake.codebook import ANSWER_COLUMNS, VINTAGES
from tallylake.functions.text import null_if_blank
from tallylake.operators.reshape import (
    conditional_counts,
    melt,
    named,
    union_all,
    union_labelled,
)
from tallylake.quality.sheets import count_currency_tabs
from tallylake.runtime import materialise, create_literal_df
from tallylake.silver.respondents import build_respondents, filter_first_extraction

_DISTINCT_WORDING_COUNT = "count(DISTINCT trim(question))"

SNAPSHOT_COUNTS = {"informed": HAS_ARRANGEMENT, "home_respondents": IS_HOME_COUNTRY}
SNAPSHOT_PAY = ("min_pay", "max_pay", "p50", "mean_pay")
# Allowed absolute difference between extractions. Unlisted metrics must match exactly.
SNAPSHOT_TOLERANCES = {"mean_pay": "< 1", "pct_tab": "<= 0.05D"}


def column_presence(
    responses: DataFrame, batches: DataFrame, question_grid: DataFrame
) -> DataFrame:
    """Report whether each answer column was absent, blank, asked or reworded, per vintage."""
    keys = ["vintage", "column_name"]
    pairs = [(vintage, name) for vintage in VINTAGES for name in ANSWER_COLUMNS]
    expected = create_literal_df(
        responses.sparkSession, pairs, "vintage int, column_name string"
    )
    non_blank_aggs = {name: f"count_if(has_{name})" for name in ANSWER_COLUMNS}
    per_vintage = responses.groupBy("vintage").agg(
        *named(row_count="count(*)", **non_blank_aggs)
    )
    counts = melt(per_vintage, ["vintage", "row_count"], ANSWER_COLUMNS, "filled_rows")
    headers = (
        explode_header_columns(batches).distinct().withColumn("in_header", lit(True))
    )
    questions = question_grid.selectExpr(
        "vintage",
        "qname AS column_name",
        "asked",
        "bigint(size(collect_set(trim(question)) OVER (PARTITION BY qname))) AS wordings",
    )
    absence = """CASE WHEN NOT in_header THEN 'structural'
                      WHEN filled_rows = 0 THEN 'total'
                      WHEN filled_rows < row_count THEN 'partial'
                      ELSE 'none' END AS absence"""
    return (
        expected.join(headers, keys, "left")
        .join(counts, keys, "left")
        .join(questions, keys, "left")
        .fillna(
            dict(in_header=False, asked=False, row_count=0, filled_rows=0, wordings=0)
        )
        .selectExpr(
            *keys, "in_header", "row_count", "filled_rows", absence, "asked", "wordings"
        )
    )


def option_drift(
    frequencies: DataFrame, crosswalk: DataFrame, question_grid: DataFrame
) -> DataFrame:
    """Flag new, unmapped and unused work-arrangement labels per vintage.

    Options can change while the question text stays the same, so identical wording does not
    guarantee that two vintages are comparable.
    """
    keys = ["vintage", "source_label"]
    label = named(source_label=null_if_blank("remote_work"))
    counts = materialise(
        frequencies.groupBy("vintage", *label).agg(*named(answers="sum(frequency)"))
    )
    prior_counts = counts.selectExpr(
        "vintage + 1L AS vintage", "source_label", "answers AS earlier"
    )
    prior_totals = prior_counts.groupBy("vintage").agg(
        *named(earlier_sheets="sum(earlier)")
    )
    same_wording = (
        question_grid.filter("qname = 'remote_work'")
        .selectExpr(f"{_DISTINCT_WORDING_COUNT} <= 1")
        .scalar()
    )
    status = """CASE WHEN arrangement IS NULL THEN 'unmapped'
                     WHEN answers IS NULL THEN 'unused'
                     ELSE 'expected' END"""
    return (
        counts.join(crosswalk, keys, "full")
        .filter("source_label IS NOT NULL")
        .join(prior_counts, keys, "left")
        .join(prior_totals, "vintage", "left")
        .select(
            *keys,
            *named(
                answers="coalesce(answers, 0)",
                arrangement="arrangement",
                status=status,
                is_new="IF(earlier_sheets > 0, answers IS NOT NULL AND earlier IS NULL, NULL)",
                same_wording=same_wording,
            ),
        )
        .selectExpr("*", "status = 'expected' AND same_wording AS passed")
    )


def snapshot_regression(
    responses: DataFrame,
    crosswalk: DataFrame,
    current: DataFrame,
    currency_counts: DataFrame,
) -> DataFrame:
    """Compare each vintage's key metrics with its first extraction to detect republished data.

    `currency_counts` is the frequency table of the currency answers in `responses`.
    """
    keys = ["extraction", "vintage"]
    baseline = build_respondents(filter_first_extraction(responses), crosswalk)
    # Materialise before aggregating so that no task holds both the sort and the counts in memory.
    baseline = materialise(baseline.select("vintage", "pay", "arrangement", "country"))
    versions = {"snapshot": baseline, "current": current}
    respondents = union_labelled("extraction", versions)
    count_aggs = named(frequency="count(*)") + conditional_counts(**SNAPSHOT_COUNTS)
    counts_by_pay = materialise(respondents.groupBy(*keys, "pay").agg(*count_aggs))
    counts = counts_by_pay.groupBy(*keys).agg(
        *named(**{n: f"sum({n})" for n in SNAPSHOT_COUNTS})
    )
    extractions = {
        "snapshot": filter_first_extraction(currency_counts),
        "current": currency_counts,
    }
    tab_counts = union_labelled(
        "extraction", {n: count_currency_tabs(df) for n, df in extractions.items()}
    )
    metrics = [
        (v, name)
        for v in VINTAGES
        for name in (*SNAPSHOT_COUNTS, *SNAPSHOT_PAY, "pct_tab")
    ]
    metric_dfs = [
        create_literal_df(
            responses.sparkSession, metrics, "vintage int, column_name string"
        ),
        melt(counts, keys, list(SNAPSHOT_COUNTS), "figure"),
        melt(
            describe_pay(counts_by_pay, keys, count="sum(frequency)"),
            keys,
            SNAPSHOT_PAY,
            "figure",
        ),
        melt(tab_counts, keys, ["pct_tab"], "figure").filter(
            col("vintage").isin(*VINTAGES)
        ),
    ]

    def get_metric_value(extraction: str):
        value = expr(f"max(figure) FILTER (WHERE extraction = '{extraction}')")
        return coalesce(value, when(col("metric").isin(*SNAPSHOT_COUNTS), 0.0))

    in_tolerance = " OR ".join(
        f"(metric = '{metric}' AND abs(snapshot_value - current_value) {tolerance})"
        for metric, tolerance in SNAPSHOT_TOLERANCES.items()
    )
    return (
        union_all(metric_dfs)
        .withColumnRenamed("column_name", "metric")
        .groupBy("vintage", "metric")
        .agg(
            *named(
                snapshot_value=get_metric_value("snapshot"),
                current_value=get_metric_value("current"),
            )
        )
        .selectExpr(
            "*",
            f"snapshot_value <=> current_value OR ({in_tolerance}) IS TRUE AS passed",
        )
    )
