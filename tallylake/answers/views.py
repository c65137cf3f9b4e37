"""Publish the nine answers as documented views over the stored Gold star schema."""

from functools import partial

from pyspark.sql import DataFrame

from tallylake.answers import (
    arrangements,
    market,
    remote_rates,
    satisfaction,
    territories,
)
from tallylake.answers.populations import IS_COMPARABLE
from tallylake.answers.reports import export_reports
from tallylake.catalog.dictionary import get_annotations, is_documented
from tallylake.codebook import NOT_INFORMED
from tallylake.gold import tables
from tallylake.runtime import run_concurrently, create_literal_df
from tallylake.storage.exports import read_csv_export
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.registry import get_column_comments
from tallylake.storage.table import Table

# Maps each Silver attribute to its fact table foreign key and its star schema SQL expression.
_ATTRIBUTES = {
    "arrangement": ("arrangement_key", "dim_arrangement.member_name"),
    "country": ("geo_key", "IF(fact.geo_key >= 0, dim_geography.country, NULL)"),
    "size_band": (
        "size_key",
        "IF(fact.size_key > 0, dim_company_size.member_key, NULL)",
    ),
    "dev_role": ("profile_key", "IF(fact._role_given, dim_profile.dev_role, NULL)"),
    "experience_band": (
        "profile_key",
        f"nullif(dim_profile.experience_band, '{NOT_INFORMED}')",
    ),
    "ref_year": ("period_key", "dim_period.ref_year"),
    "ref_quarter": ("period_key", "dim_period.ref_quarter"),
}
# Filter out territory rows so the geography dimension stays small enough to broadcast.
_ATTRIBUTE_FILTERS = {"country": "AND dim_geography.geo_level <> 'territory'"}


def _star_join_sql(lake: Lakehouse, fact: Table, *attributes: str) -> str:
    """Build a subquery of the fact columns and `attributes`, joining only required dimensions."""
    select_exprs, joins = ["fact.*"], {}
    for attribute in attributes:
        foreign_key, expression = _ATTRIBUTES[attribute]
        dimension = fact.foreign_keys[foreign_key]
        join_condition = (
            f"{dimension.name}.{dimension.primary_key[0]} = fact.{foreign_key}"
        )
        select_exprs.append(f"{expression} AS {attribute}")
        joins[foreign_key] = (
            f"JOIN {lake.qualified(dimension)} ON {join_condition} {_ATTRIBUTE_FILTERS.get(attribute, '')}"
        )
    from_clause = " ".join([f"{lake.qualified(fact)} fact", *joins.values()])
    return f"(SELECT {', '.join(select_exprs)} FROM {from_clause})"


def view_queries(lake: Lakehouse) -> dict[str, str]:
    """Return the SQL query for each view, keyed by view name."""
    respondents = partial(_star_join_sql, lake, tables.FACT_RESPONSE, "arrangement")
    with_profile = respondents("dev_role", "experience_band")
    telework, occupation = map(
        lake.qualified, (tables.FACT_TELEWORK, tables.FACT_OCCUPATION)
    )
    geography, modes = map(lake.qualified, (tables.DIM_GEOGRAPHY, tables.DIM_MODE))
    quarterly = _star_join_sql(lake, tables.FACT_OCCUPATION, "ref_year", "ref_quarter")
    return {
        "arrangement_trend": arrangements.trend_sql(respondents()),
        "remote_by_employment_tie": arrangements.by_employment_tie_sql(respondents()),
        "arrangement_by_company_size": arrangements.by_company_size_sql(
            respondents("size_band")
        ),
        "home_vs_rest": arrangements.home_vs_rest_sql(respondents("country")),
        "remote_by_profile": remote_rates.by_profile_sql(with_profile),
        "satisfaction_by_arrangement": satisfaction.by_arrangement_sql(with_profile),
        "market_scenarios": market.scenarios_sql(
            respondents("country"), telework, occupation
        ),
        "telework_by_territory": territories.telework_estimates_sql(
            telework, geography, modes
        ),
        "tech_employment_growth": territories.tech_growth_sql(quarterly),
    }


def view_tables(lake: Lakehouse) -> list[Table]:
    return [Table("gold", name) for name in view_queries(lake)]


def create_views(lake: Lakehouse) -> None:
    """Create or replace the views, each with its question, assumptions and column comments."""

    def create_view(name: str, query: str) -> None:
        view = Table("gold", name)
        lake.define_view(view, query, get_annotations(view))

    run_concurrently(
        lake.spark, [partial(create_view, *view) for view in view_queries(lake).items()]
    )


def export_views(lake: Lakehouse) -> None:
    """Export each view as a sorted CSV report."""
    export_reports(lake, {view.name: lake.by_name(view) for view in view_tables(lake)})


def build_reports(lake: Lakehouse, territory_lookup: DataFrame) -> dict[str, DataFrame]:
    """Build the ten reports from the view queries, replacing the two long views with summaries."""
    reports = {
        name: lake.spark.sql(query) for name, query in view_queries(lake).items()
    }
    with_profile = _star_join_sql(
        lake, tables.FACT_RESPONSE, "arrangement", "dev_role", "experience_band"
    )
    respondents = lake.spark.sql(
        f"SELECT *, {IS_COMPARABLE} AS comparable FROM {with_profile}"
    )
    growth = reports.pop("tech_employment_growth")
    del reports["remote_by_profile"]
    return reports | {
        "remote_role_ranking": remote_rates.rank_roles(respondents),
        "remote_by_experience": remote_rates.remote_share_by_experience(respondents),
        "tech_employment_latest": territories.rank_territories_in_latest_quarter(
            growth, territory_lookup
        ),
    }


def inspect_views(lake: Lakehouse) -> DataFrame:
    """Return each view's row, column, documented column and exported row counts."""

    def get_stats(view: Table) -> tuple:
        df = lake.spark.table(lake.qualified(view))
        commented_columns = sum(
            map(is_documented, get_column_comments(df.schema).values())
        )
        exported_rows = read_csv_export(lake, view.name, df).count()
        return view.name, df.count(), len(df.columns), commented_columns, exported_rows

    stats = run_concurrently(
        lake.spark, [partial(get_stats, view) for view in view_tables(lake)]
    )
    counts_ddl = "row_count bigint, column_count int, commented_columns int, exported_rows bigint"
    return create_literal_df(lake.spark, stats, f"view_name string, {counts_ddl}")
