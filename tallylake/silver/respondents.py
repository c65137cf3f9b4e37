"""Transform raw survey responses into one typed row per respondent and quarantine rejected rows.

A response may be delivered many times. Deduplication keeps the latest version per vintage and
numeric id; if that version is rejected, the respondent is dropped with no fallback to earlier ones.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, trim

from tallylake import codebook
from tallylake.functions import numbers, text
from tallylake.functions.sqltext import literals
from tallylake.operators.compare import count_row_occurrences
from tallylake.operators.reshape import named
from tallylake.operators.sparse_join import sparse_join
from tallylake.operators.versions import flag_superseded, latest_per_key
from tallylake.runtime import broadcast_if_small, materialise
from tallylake.storage.table import drop_internal_columns

RESPONDENT_KEY = ("response_id", "vintage")
VERSION_ORDER = ("_ingested_at", "_record_id")

RESPONDENT_COLUMNS = (
    "vintage",
    "response_id",
    "professional",
    "employee",
    "self_employed",
    "working",
    "arrangement_source",
    "arrangement",
    "comparable",
    "country",
    "size_source",
    "size_band",
    "dev_role",
    "years_coding",
    "experience_band",
    "pay",
    "pay_outlier",
    "satisfaction",
    "_all_roles",
    *VERSION_ORDER,
)

# Each vintage is first extracted on 1 October (UTC) of its year.
IN_FIRST_EXTRACTION = "ingested_at < try_make_timestamp(vintage, 10, 1, 0, 0, 0, 'UTC')"

BAD_ID, SUPERSEDED = "bad_id", "superseded"
UNMAPPED = "unmapped_arrangement"
NEGATIVE_PAY = "negative_pay"
# Selects the offending raw value for each rejection `reason`.
OFFENDING_VALUE_SQL = f"""CASE reason WHEN '{UNMAPPED}' THEN remote_work
                            WHEN '{NEGATIVE_PAY}' THEN converted_comp_yearly
                            ELSE response_id END"""


@cache
def _typed_answers() -> list[Column]:
    def clean_label(col_name: str) -> Column:
        return text.straighten_quotes(text.null_if_blank(col_name))

    censoring_args = (
        codebook.UNDER_ONE_YEAR,
        codebook.OVER_MAX_YEARS,
        codebook.MAX_YEARS,
    )
    return named(
        vintage="vintage",
        response_id=numbers.whole_number("response_id"),
        professional=text.null_if_blank("main_branch") == codebook.PROFESSIONAL_BRANCH,
        employee=text.has_item("employment", codebook.EMPLOYED, qualified=True),
        self_employed=text.has_item("employment", codebook.SELF_EMPLOYED),
        arrangement_source="remote_work",
        country=trim(clean_label("country")),
        size_source=clean_label("org_size"),
        years_coding=numbers.parse_censored_count(col("years_code"), *censoring_args),
        pay=numbers.number("converted_comp_yearly"),
        satisfaction=numbers.null_if_out_of_range(
            numbers.number("job_sat"), codebook.SATISFACTION_SCALE
        ),
        _all_roles=clean_label("dev_type"),
        _ingested_at="ingested_at",
        _record_id="record_id",
    )


@cache
def _derived_answers() -> dict[str, Column]:
    bands = (codebook.EXPERIENCE_LIMITS, codebook.EXPERIENCE_BANDS)
    return {
        "working": expr("employee OR self_employed"),
        "comparable": expr(
            f"arrangement IN ({literals(codebook.COMPARABLE_ARRANGEMENTS)})"
        ),
        "size_band": numbers.recode("size_source", codebook.SIZE_BAND_BY_LABEL),
        "dev_role": text.first_item("_all_roles"),
        "experience_band": numbers.assign_band(col("years_coding"), *bands),
        "pay_outlier": numbers.is_out_of_range(col("pay"), codebook.PLAUSIBLE_PAY),
    }


def cast_responses(
    responses: DataFrame, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Select, clean and cast the response columns used in Silver, without deduplicating."""
    return responses.select(*_typed_answers(), *extra_cols)


def with_arrangement(
    responses: DataFrame, crosswalk: DataFrame, answer_col: str
) -> DataFrame:
    """Add `arrangement` by looking up `answer_col` in the crosswalk; null if no rule matches.

    The join is null-safe because a blank answer must match the rule with the null label.
    """
    rules = crosswalk.selectExpr(
        "vintage AS _vintage", "source_label AS _label", "arrangement"
    )
    join_cond = expr("vintage = _vintage") & equal_null(
        text.null_if_blank(answer_col), "_label"
    )
    return responses.join(broadcast_if_small(rules), join_cond, "left").drop(
        "_vintage", "_label"
    )


def harmonise(
    responses: DataFrame, crosswalk: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Conform typed responses to the Silver schema, without filtering out rejected rows."""
    mapped = with_arrangement(responses, crosswalk, "arrangement_source")
    return mapped.withColumns(_derived_answers()).selectExpr(
        *RESPONDENT_COLUMNS, *extra_cols
    )


def rejection_reason(superseded: str = "false") -> Column:
    """Return a response's first rejection reason, or null. Requires `arrangement` and `pay`."""
    return expr(f"""CASE WHEN response_id IS NULL THEN '{BAD_ID}'
                           WHEN {superseded} THEN '{SUPERSEDED}'
                           WHEN arrangement IS NULL THEN '{UNMAPPED}'
                           WHEN pay < 0 THEN '{NEGATIVE_PAY}' END""")


def build_respondents(responses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Deduplicate and validate responses, returning one row per vintage and respondent.

    Columns are cast before the only shuffle, so flags and numbers are shuffled instead of raw text.
    """
    latest = latest_per_key(cast_responses(responses), RESPONDENT_KEY, VERSION_ORDER)
    return harmonise(latest, crosswalk).filter(rejection_reason().isNull())


def find_rejected(responses: DataFrame) -> DataFrame:
    """Return the id, vintage, label and `reason` of harmonised responses excluded from Silver."""
    classified = flag_superseded(responses, RESPONDENT_KEY, VERSION_ORDER).select(
        "_record_id",
        "vintage",
        "arrangement_source",
        *named(reason=rejection_reason("superseded")),
    )
    return classified.filter("reason IS NOT NULL")


def build_quarantine(responses: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the raw rows of rejected responses, with their `reason` and `offending` value.

    `rejected` is the materialised output of `find_rejected`. The raw text of all other rows is
    dropped at the scan and never shuffled.
    """
    reasons = rejected.selectExpr("_record_id AS record_id", "reason")
    joined = sparse_join(responses, reasons, "record_id")
    return joined.selectExpr(
        *responses.columns, "reason", f"{OFFENDING_VALUE_SQL} AS offending"
    )


def with_raw_answers(
    respondents: DataFrame, responses: DataFrame, answer_exprs: Sequence[Column]
) -> DataFrame:
    """Add columns computed from each respondent's raw source row; null if that row is missing.

    They are evaluated before the join to avoid shuffling raw text. Spark then underestimates the
    raw side, which still has a row per response, so a sort-merge hint prevents a broadcast.
    """
    raw = responses.select(*named(_record_id="record_id"), *answer_exprs)
    return respondents.join(raw.hint("merge"), "_record_id", "left")


def filter_first_extraction(responses: DataFrame) -> DataFrame:
    """Keep the responses ingested before their vintage's first extraction."""
    return responses.filter(IN_FIRST_EXTRACTION)


def changes_since_first_extraction(
    responses: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the Silver rows changed by late deliveries, with `side` set to 'removed' or 'added'.

    A single shuffle finds each respondent's latest response before and after the first extraction.
    Only respondents with a late response can change, so only those are harmonised and compared.
    """
    typed = cast_responses(responses, named(_is_early=IN_FIRST_EXTRACTION))
    value_cols = [
        name for name in typed.columns if name not in (*RESPONDENT_KEY, *VERSION_ORDER)
    ]
    latest = f"max(struct({', '.join([*VERSION_ORDER, *value_cols])}))"
    agg_exprs = named(
        old=f"{latest} FILTER (WHERE _is_early)",
        new=f"{latest} FILTER (WHERE NOT _is_early)",
    )
    per_respondent = typed.groupBy(*RESPONDENT_KEY).agg(*agg_exprs)
    updated = materialise(per_respondent.filter("new IS NOT NULL"))

    def build_snapshot(version_col: str) -> DataFrame:
        snapshot = updated.filter(f"{version_col} IS NOT NULL").select(
            *RESPONDENT_KEY, f"{version_col}.*"
        )
        return drop_internal_columns(
            harmonise(snapshot, crosswalk).filter(rejection_reason().isNull())
        )

    diff = count_row_occurrences(build_snapshot("old"), build_snapshot("new")).filter(
        "_in_old <> _in_new"
    )
    return drop_internal_columns(
        diff.selectExpr("IF(_in_new > 0, 'added', 'removed') AS side", "*")
    )
