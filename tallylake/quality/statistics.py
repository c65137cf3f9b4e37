"""Data quality checks on the official statistics: extracts, symbols, precision and totals."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_if, expr, lit, when

from tallylake import codebook
from tallylake.functions.figures import parse_conventional_symbol, figure
from tallylake.functions.formulas import percent
from tallylake.functions.numbers import recode
from tallylake.operators.reshape import named, union_all, union_labelled
from tallylake.runtime import materialise, create_literal_df
from tallylake.silver.cells import SUPERSEDED

# Values are published in whole thousands, so the rounding error is up to half a unit per value
# and accumulates with each term in a sum.
PUBLISHED_TOLERANCE = 0.5
IDENTITY_TOLERANCE = 2
ACTIVITY_SUM_TOLERANCE = 5.5


def _persons_where(code_column: str, code: str) -> str:
    return f"max(persons_k) FILTER (WHERE {code_column} = '{code}')"


def audit_extracts(records: DataFrame, excluded_cells: DataFrame) -> DataFrame:
    """Check each extract for a header and duplicate cells, and count its records by status."""
    is_header = expr("record_no = 0") & figure("v").isNull()
    cell_counts = (
        records.groupBy("extract_id", "nc", "d1c", "d2c", "d3c", "d4c")
        .agg(*named(labels=count_if(is_header), records="count_if(record_no > 0)"))
        .selectExpr("extract_id", "labels", "records")
    )
    agg_exprs = named(
        header_ok="sum(labels) > 0",
        data_records="sum(records)",
        repeated_cells="count_if(records > 1)",
        current_records="sum(records) - count(status)",
        superseded_records=f"count_if(status = '{SUPERSEDED}')",
        rejected_records=f"count_if(status <> '{SUPERSEDED}')",
    )
    return (
        union_all([cell_counts, excluded_cells.select("extract_id", "status")])
        .groupBy("extract_id")
        .agg(*agg_exprs)
        .selectExpr(
            "*", "header_ok AND repeated_cells = 0 AND rejected_records = 0 AS passed"
        )
    )


def symbol_inventory(records: DataFrame) -> DataFrame:
    """List each non-numeric or negative raw value with its meaning and occurrence counts."""
    meaning = coalesce(
        recode(parse_conventional_symbol("raw_value"), codebook.SYMBOL_MEANINGS),
        when(figure("raw_value").isNotNull(), "negative").otherwise("unknown"),
    )
    return (
        records.filter("record_no > 0")
        .filter(coalesce(figure("v") < 0, lit(True)))
        .groupBy(*named(raw_value="v"))
        .agg(*named(cells="count(*)", extracts="count(DISTINCT extract_id)"))
        .select("raw_value", *named(meaning=meaning), "cells", "extracts")
    )


def count_by_precision_band(telework: DataFrame) -> DataFrame:
    """Count territory-level estimates by measure, mode and precision band.

    If no CV of a measure exceeds 1, the service probably sent fractions instead of percentages.
    """
    unpivot_sql = """stack(2, 'persons', persons_cv, persons_cv_band, 'share', share_cv, share_cv_band)
                  AS (measure, cv, band)"""
    band_stats = materialise(
        telework.filter("available AND geo_level = 'territory'")
        .selectExpr("mode_code", unpivot_sql)
        .groupBy(
            "measure", "mode_code", *named(cv_band="coalesce(band, 'Not published')")
        )
        .agg(*named(estimates="count(*)", min_cv="min(cv)", max_cv="max(cv)"))
    )
    unit_flags = band_stats.groupBy("measure").agg(
        *named(unit_suspect="(max(max_cv) <= 1) IS TRUE")
    )
    return band_stats.join(unit_flags, "measure")


def reconcile_national_totals(telework: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile the loaded national totals against those published in the press release."""
    loaded = telework.filter(f"territory_code = '{codebook.NATION_CODE}'").selectExpr(
        "mode_code AS category_code", "persons_k AS loaded_k"
    )
    return (
        published.selectExpr("category_code", "persons_k AS published_k")
        .join(loaded, "category_code", "left")
        .selectExpr("*", "loaded_k - published_k AS difference")
        .selectExpr(
            "*", f"(abs(difference) <= {PUBLISHED_TOLERANCE}) IS TRUE AS passed"
        )
    )


def check_mode_hierarchy(telework: DataFrame) -> DataFrame:
    """Check that telework <= remote work <= total for each geographic area.

    At national level, also check that the location modes, less their overlap, sum to telework.
    """
    persons = {mode: _persons_where("mode_code", mode) for mode in codebook.MODES}
    gap = f"""{persons[codebook.MODE_AT_HOME]} + {persons[codebook.MODE_AWAY_FROM_HOME]}
              - {persons[codebook.MODE_BOTH_LOCATIONS]} - {persons[codebook.MODE_TELEWORK]}"""
    is_ordered = "telework_k <= remote_k AND remote_k <= everyone_k"
    agg_exprs = named(
        everyone_k=persons[codebook.MODE_TOTAL],
        remote_k=persons[codebook.MODE_REMOTE_WORK],
        telework_k=persons[codebook.MODE_TELEWORK],
        order_ok=f"IF(everyone_k + remote_k + telework_k IS NULL, NULL, {is_ordered})",
        identity_gap=f"IF(geo_level = 'country', {gap}, NULL)",
    )
    passed = f"(order_ok AND abs(identity_gap) <= {IDENTITY_TOLERANCE}) IS NOT FALSE AS passed"
    return (
        telework.groupBy("territory_code", "geo_level")
        .agg(*agg_exprs)
        .selectExpr("*", passed)
    )


def check_activity_totals(occupation: DataFrame) -> DataFrame:
    """Check that activity groups sum to the total for each territory and quarter.

    Also check that the industry subgroup does not exceed its parent group.
    """
    total = codebook.ALL_ACTIVITIES
    subgroup = codebook.INDUSTRY_SUBGROUP
    parent = codebook.INDUSTRY
    top_level_filter = f"FILTER (WHERE activity_code NOT IN ('{total}', '{subgroup}'))"
    persons = {
        code: _persons_where("activity_code", code)
        for code in (total, subgroup, parent)
    }
    agg_exprs = named(
        total_k=persons[total],
        groups_k=f"sum(persons_k) {top_level_filter}",
        groups_counted=f"count(persons_k) {top_level_filter}",
        deviation="abs(groups_k - total_k)",
        subgroup_exceeds=f"{persons[subgroup]} > {persons[parent]}",
    )
    passed = f"(deviation > {ACTIVITY_SUM_TOLERANCE} OR subgroup_exceeds) IS NOT TRUE AS passed"
    return (
        occupation.groupBy("territory_code", "period_code")
        .agg(*agg_exprs)
        .selectExpr("*", passed)
    )


def _count_signs(
    df: DataFrame, measures: Iterable[str], is_unavailable_level: str
) -> DataFrame:
    symbol_by_meaning = {
        meaning: symbol for symbol, meaning in codebook.SYMBOL_MEANINGS.items()
    }

    def build_counts_sql(measure: str) -> str:
        def has_symbol(meaning: str) -> str:
            return f"{measure}_sign = '{symbol_by_meaning[meaning]}'"

        return f"""struct(
            '{measure}' AS measure, count(*) AS cells,
            count_if({has_symbol("suppressed")}) AS suppressed,
            count_if({has_symbol("true_zero")}) AS true_zero,
            count_if({has_symbol("not_applicable")}) AS not_applicable,
            count_if({has_symbol("not_available")}) AS not_available,
            count_if({has_symbol("suppressed")} AND {measure} IS NOT NULL) AS suppressed_with_value,
            count_if({is_unavailable_level}) AS off_level,
            count_if({is_unavailable_level} AND {measure} IS NOT NULL) AS off_level_with_value)"""

    return df.selectExpr(f"inline(array({', '.join(map(build_counts_sql, measures))}))")


def check_suppression(telework: DataFrame, occupation: DataFrame) -> DataFrame:
    """Count symbols, suppressed cells with values, and values at unavailable levels per measure."""
    counts = {
        "telework": _count_signs(
            telework, codebook.TELEWORK_MEASURES.values(), "NOT available"
        ),
        "occupation": _count_signs(occupation, ["persons_k"], "false"),
    }
    return union_labelled("dataset", counts).selectExpr(
        "*", "suppressed_with_value = 0 AS passed"
    )


def compare_worker_totals(telework: DataFrame, occupation: DataFrame) -> DataFrame:
    """Compare the two tables' worker totals for the same quarter, by geographic area."""
    telework_totals = telework.filter(
        f"mode_code = '{codebook.MODE_TOTAL}'"
    ).selectExpr("territory_code", "persons_k AS telework_k")
    totals = occupation.filter(f"activity_code = '{codebook.ALL_ACTIVITIES}'")
    occupation_totals = totals.filter(
        f"period_code = '{codebook.TELEWORK_QUARTER}'"
    ).selectExpr(
        f"explode(array(territory_code, '{codebook.NATION_CODE}')) AS territory_code",
        "persons_k AS occupation_k",
    )
    nation = create_literal_df(
        telework.sparkSession, [[codebook.NATION_CODE]], "territory_code string"
    )
    gap = "occupation_k - telework_k"
    return (
        union_all([telework_totals, occupation_totals, nation])
        .groupBy("territory_code")
        .agg(*named(telework_k="max(telework_k)", occupation_k="sum(occupation_k)"))
        .select("*", *named(gap_k=gap, gap_pct=percent(gap, "telework_k")))
    )


def check_timeliness(
    respondents: DataFrame, telework: DataFrame, occupation: DataFrame
) -> DataFrame:
    """Report each source's period coverage and how many years it lags the survey."""

    def summarise_coverage(
        df: DataFrame, year: str, quarter: str = "int(NULL)"
    ) -> DataFrame:
        periods = df.selectExpr(f"{year} AS year", f"{quarter} AS quarter").distinct()
        return periods.selectExpr(
            "min(year) AS first_year",
            "max(year) AS last_year",
            "max(struct(year, quarter)).quarter AS last_quarter",
            "count(*) AS periods",
        )

    coverage_by_source = {
        "survey": summarise_coverage(respondents, "vintage"),
        "telework": summarise_coverage(telework, "ref_year"),
        "occupation": summarise_coverage(occupation, "ref_year", "ref_quarter"),
    }
    survey_year = "max(last_year) FILTER (WHERE dataset = 'survey') AS survey_year"
    return (
        union_labelled("dataset", coverage_by_source)
        .selectExpr("collect_list(struct(*)) AS three_sources", survey_year)
        .selectExpr("inline(three_sources)", "survey_year")
        .withColumn("years_behind_survey", expr("survey_year - last_year"))
        .drop("survey_year")
    )
