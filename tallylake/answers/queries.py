"""Query entry points that compute each answer directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.answers import (
    arrangements,
    market,
    pay,
    remote_rates,
    satisfaction,
    territories,
)
from tallylake.answers.reports import export_reports, read_exported_row_numbers
from tallylake.answers.views import (
    create_views,
    export_views,
    inspect_views,
    build_reports,
)
from tallylake.codebook import TECH_PROXY, TELEWORK_QUARTER
from tallylake.gold.dimensions import build_geography, build_modes
from tallylake.gold.facts import build_telework_fact
from tallylake.gold.store import store_star_schema
from tallylake.load import Load
from tallylake.operators.reshape import run_sql
from tallylake.runtime import broadcast_if_small, materialise
from tallylake.silver.tables import Silver


def _load_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.derive(spark, data_dir).respondents


def arrangement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work arrangement shares per vintage, with Wilson confidence intervals."""
    return run_sql(
        arrangements.trend_sql, respondents=_load_respondents(spark, data_dir)
    )


def flexible_sensitivity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each share's sensitivity bounds for the new, ambiguous Flexible option."""
    return arrangements.compute_flexible_share_bounds(
        _load_respondents(spark, data_dir)
    )


def remote_by_employment_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote trend and its sensitivity to non-response and the employment type mix."""
    return run_sql(
        arrangements.by_employment_tie_sql,
        respondents=_load_respondents(spark, data_dir),
    )


def arrangement_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work arrangement shares per company-size band."""
    return run_sql(
        arrangements.by_company_size_sql, respondents=_load_respondents(spark, data_dir)
    )


def home_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare work arrangements in the home country and the rest of the world, by vintage."""
    return run_sql(
        arrangements.home_vs_rest_sql, respondents=_load_respondents(spark, data_dir)
    )


def home_vs_rest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remote shares in the home country and elsewhere, pooling the last two vintages."""
    return remote_rates.pooled_remote_share_by_country_group(
        _load_respondents(spark, data_dir)
    )


def remote_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remote and hybrid shares per role and experience band."""
    return run_sql(
        remote_rates.by_profile_sql, respondents=_load_respondents(spark, data_dir)
    )


def remote_role_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the roles that meet the minimum sample size by remote share."""
    return remote_rates.rank_roles(_load_respondents(spark, data_dir))


def remote_by_all_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each role's remote share using first-listed roles versus all listed roles."""
    return remote_rates.remote_share_by_all_roles(_load_respondents(spark, data_dir))


def remote_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remote share per experience band, suppressed for small samples."""
    return remote_rates.remote_share_by_experience(_load_respondents(spark, data_dir))


def satisfaction_by_arrangement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job satisfaction per work arrangement, raw and standardised for experience."""
    return run_sql(
        satisfaction.by_arrangement_sql, respondents=_load_respondents(spark, data_dir)
    )


def satisfaction_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satisfaction effect sizes for remote and hybrid workers versus onsite workers."""
    return satisfaction.compute_effect_sizes(
        satisfaction_by_arrangement(spark, data_dir)
    )


def pay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay statistics per vintage, with exact quantiles and outlier counts."""
    return pay.describe_pay(_load_respondents(spark, data_dir))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate pay quantiles per country and vintage; tolerates skewed group sizes."""
    return pay.approx_pay_quantiles_by_country(_load_respondents(spark, data_dir))


def telework_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national and per-territory telework estimates with reliability labels."""
    silver = Silver.derive(spark, data_dir)
    telework = materialise(silver.telework)
    return run_sql(
        territories.telework_estimates_sql,
        telework_fact=build_telework_fact(telework),
        geography=build_geography(telework, silver.occupation, silver.raw.territories),
        modes=broadcast_if_small(materialise(build_modes(telework))),
    )


def tech_employment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four-quarter average tech employment and its year-over-year growth per territory."""
    occupation = Silver.derive(spark, data_dir).occupation_with(TECH_PROXY)
    return run_sql(territories.tech_growth_sql, occupation=occupation)


def tech_employment_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national quarterly technology employment series with a completeness flag."""
    return territories.build_national_series(tech_employment_growth(spark, data_dir))


def tech_employment_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories by technology employment in the latest quarter."""
    territory_lookup = Silver.derive(spark, data_dir).raw.territories
    return territories.rank_territories_in_latest_quarter(
        tech_employment_growth(spark, data_dir), territory_lookup
    )


def market_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the addressable market from official and survey rates, with an upper-bound check."""
    silver = Silver.derive(spark, data_dir)
    return run_sql(
        market.scenarios_sql,
        respondents=silver.respondents,
        telework=silver.telework,
        occupation=silver.occupation_with(TECH_PROXY, TELEWORK_QUARTER),
    )


def answer_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, publish the nine documented answer views, and export each as CSV."""
    load = Load.scratch(spark, data_dir)
    store_star_schema(load)
    create_views(load.lake)
    export_views(load.lake)
    return inspect_views(load.lake)


def ordered_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ten answers as sorted CSV reports and return each exported record's row number."""
    load = Load.scratch(spark, data_dir)
    store_star_schema(load)
    reports = build_reports(load.lake, load.raw.territories)
    export_reports(load.lake, reports)
    return read_exported_row_numbers(load.lake, reports)
