"""Completeness and nonresponse checks on the harmonised respondents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallylake.answers.populations import IS_HOME_COUNTRY, HAS_ARRANGEMENT
from tallylake.answers.remote_rates import IS_PUBLISHABLE
from tallylake.codebook import UNSURE_BAND
from tallylake.functions.formulas import percent
from tallylake.functions.text import RIGHT_QUOTE, null_if_blank
from tallylake.operators.reshape import named
from tallylake.operators.tallies import conditional_frequency_sums, with_unit_frequency
from tallylake.silver.respondents import with_raw_answers

# Up to 1.0% of workers (rounded to one decimal place) may have a missing arrangement.
MISSING_WORKERS_LIMIT = 1.05
# This vintage let workers skip the workplace questions, and merged the two smallest size labels.
REDESIGNED_VINTAGE = 2025
SIZE_LABELS, REDESIGNED_SIZE_LABELS = 10, 9

WORKPLACE_QUESTIONS = ("org_size", "ic_or_pm")
LATER_QUESTIONS = (
    "purchase_influence",
    "industry",
    "job_sat",
    "country",
    "currency",
    "language_have_worked_with",
    "database_have_worked_with",
)
_MISSING = f"NOT {HAS_ARRANGEMENT}"


def count_by_attributes(respondents: DataFrame) -> DataFrame:
    """Select the respondent attributes that the checks count by, with a frequency of 1 per row."""
    flags = ("comparable", "working", "employee", "self_employed", "professional")
    return with_unit_frequency(
        respondents.select("vintage", "country", "arrangement", *flags)
    )


def completeness(attribute_counts: DataFrame) -> DataFrame:
    """Measure missing arrangements among workers and non-workers per vintage.

    A flag that is never true indicates that the publisher changed its source label.
    """
    aggs = conditional_frequency_sums(
        respondents="true",
        missing=_MISSING,
        workers="working",
        workers_missing=f"working AND {_MISSING}",
        employees="employee",
        self_employed="self_employed",
        professionals="professional",
    )
    percentages = named(
        pct_missing=percent("missing", "respondents"),
        pct_missing_workers=percent("workers_missing", "workers"),
        pct_missing_others=percent(
            "missing - workers_missing", "respondents - workers"
        ),
    )
    passed = f"""least(employees, self_employed, professionals) > 0
        AND (vintage = {REDESIGNED_VINTAGE} OR pct_missing_workers < {MISSING_WORKERS_LIMIT}D)"""
    per_vintage = attribute_counts.groupBy("vintage").agg(*aggs)
    return per_vintage.select("*", *percentages).withColumn("passed", expr(passed))


def join_raw_responses(respondents: DataFrame, responses: DataFrame) -> DataFrame:
    """Join respondents to raw flags from `select_checked_columns`; `partners` counts matches."""
    raw_flags = named(
        was_curly=f"contains(org_size, '{RIGHT_QUOTE}')",
        skipped_block=" AND ".join(f"NOT has_{name}" for name in WORKPLACE_QUESTIONS),
        went_on=" OR ".join(f"has_{name}" for name in LATER_QUESTIONS),
    )
    # The join output is already partitioned by record ID, so counting matches adds no shuffle.
    return with_raw_answers(respondents, responses, raw_flags).selectExpr(
        *("vintage", "working", "employee", "arrangement", "size_source", "size_band"),
        *("was_curly", "skipped_block", "went_on"),
        "count(went_on) OVER (PARTITION BY _record_id) AS partners",
    )


def check_size_labels(joined_df: DataFrame) -> DataFrame:
    """Check per vintage that all size labels have a band and none with curly quotes were lost."""
    expected = (
        f"IF(vintage = {REDESIGNED_VINTAGE}, {REDESIGNED_SIZE_LABELS}, {SIZE_LABELS})"
    )
    aggs = named(
        labels="count(DISTINCT size_source)",
        expected_labels=expected,
        unmapped="count_if(size_source IS NOT NULL AND size_band IS NULL)",
        raw_curly="count_if(was_curly)",
        unsure=f"count_if(size_band = {UNSURE_BAND})",
        curly_left=f"count_if(contains(size_source, '{RIGHT_QUOTE}'))",
    )
    passed = (
        "labels = expected_labels AND raw_curly = unsure AND unmapped + curly_left = 0"
    )
    return joined_df.groupBy("vintage").agg(*aggs).withColumn("passed", expr(passed))


def mapping_evidence(respondents: DataFrame) -> DataFrame:
    """Count respondents and workers by vintage, source label and mapped arrangement."""
    label = named(source_label=null_if_blank("arrangement_source"))
    aggs = named(respondents="count(*)", workers="count_if(working)")
    return respondents.groupBy("vintage", *label, "arrangement").agg(*aggs)


def check_sample_sizes(attribute_counts: DataFrame) -> DataFrame:
    """Count usable respondents by vintage and country, and flag samples large enough to publish."""
    aggs = named(is_home=IS_HOME_COUNTRY) + conditional_frequency_sums(
        respondents="true",
        informed=HAS_ARRANGEMENT,
        n_comparable="working AND comparable",
    )
    with_country = attribute_counts.filter("country IS NOT NULL")
    per_country = with_country.groupBy("vintage", "country").agg(*aggs)
    return per_country.withColumn("publishable", expr(IS_PUBLISHABLE))


def check_nonresponse(joined_df: DataFrame) -> DataFrame:
    """Count workers with no arrangement who skipped workplace questions but answered later ones.

    Counts are per vintage. The job fails unless every worker joins to exactly one raw row.
    """
    cardinality_error = (
        "raise_error('pairing with the raw rows lost or doubled a worker')"
    )
    aggs = named(
        workers=f"IF(bool_and(partners = 1), count(*), {cardinality_error})",
        missing=f"count_if({_MISSING})",
        employees="count_if(employee)",
        employees_missing=f"count_if(employee AND {_MISSING})",
        self_only="count_if(NOT employee)",
        self_only_missing=f"count_if(NOT employee AND {_MISSING})",
        pct_missing_employees=percent("employees_missing", "employees"),
        pct_missing_self_only=percent("self_only_missing", "self_only"),
        block_empty=f"count_if({_MISSING} AND skipped_block)",
        answered_elsewhere=f"count_if({_MISSING} AND skipped_block AND went_on)",
    )
    return joined_df.filter("working").groupBy("vintage").agg(*aggs)
