"""Fact tables: one row per Silver row, with dimension keys derived without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallylake.codebook import ARRANGEMENTS, HOME_COUNTRY, NOT_INFORMED_KEY, UNKNOWN_KEY
from tallylake.functions.numbers import ordinal
from tallylake.functions.sqltext import literal
from tallylake.functions.text import items
from tallylake.gold.keys import hash_key, fill_not_informed, period_key
from tallylake.operators.reshape import melt, named, union_labelled
from tallylake.runtime import broadcast_if_small, materialise


def build_response_fact(respondents: DataFrame) -> DataFrame:
    """Build one fact row per respondent. Blank answers get key -2, and unmatched answers -1."""
    country_key = hash_key("'country'", "country")
    fallback_size_key = f"IF(size_source IS NULL, {NOT_INFORMED_KEY}, {UNKNOWN_KEY})"
    return respondents.select(
        "vintage",
        "response_id",
        *named(
            period_key=period_key("vintage"),
            geo_key=f"IF(country IS NULL, {NOT_INFORMED_KEY}, {country_key})",
            arrangement_key=coalesce(
                ordinal("arrangement", ARRANGEMENTS), lit(UNKNOWN_KEY)
            ),
            size_key=f"coalesce(size_band, {fallback_size_key})",
            profile_key=hash_key(
                fill_not_informed("dev_role"), fill_not_informed("experience_band")
            ),
        ),
        "professional",
        "employee",
        "self_employed",
        "working",
        "pay_outlier",
        *named(respondents="1"),
        "pay",
        "satisfaction",
        "years_coding",
        # The profile dimension can't distinguish a blank role from a literal 'Not informed'.
        *named(_role_given="dev_role IS NOT NULL"),
    )


def build_telework_fact(telework: DataFrame) -> DataFrame:
    """Build one fact row per geography and telework mode.

    National rows share their geography key with home-country respondents.
    """
    geo_code = f"IF(geo_level = 'country', {literal(HOME_COUNTRY)}, territory_code)"
    foreign_keys = named(
        period_key=period_key("ref_year"),
        geo_key=hash_key("geo_level", geo_code),
        mode_key=hash_key("mode_code"),
    )
    grain = ("territory_code", "mode_code")
    dimension_attributes = ("geo_level", "territory_name", "mode_name", "ref_year")
    measures = [
        name for name in telework.columns if name not in grain + dimension_attributes
    ]
    return telework.select(*grain, *foreign_keys, *measures)


def build_occupation_fact(occupation: DataFrame) -> DataFrame:
    """Build one fact row per territory, quarter and activity, including totals and subgroups."""
    foreign_keys = named(
        period_key=period_key("ref_year", "ref_quarter"),
        geo_key=hash_key("'territory'", "territory_code"),
        activity_key=hash_key("activity_code"),
    )
    grain = ("territory_code", "period_code", "activity_code")
    return occupation.select(*grain, *foreign_keys, "persons_k", "persons_k_sign")


def resolve_dimension_keys(
    fact: DataFrame, dim_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace orphaned foreign keys with -1. They can occur when a stored dimension is stale.

    `dim_keys` maps each foreign key column to a single-column DataFrame of its dimension's keys.
    Only the fact's distinct keys are looked up. The fact is then joined to the orphaned keys, if
    there are any, so neither a large dimension nor a skewed key forces a shuffle of its rows.
    """
    keys = list(dim_keys)
    fact_keys = melt(
        fact.selectExpr(*(f"bigint({key}) AS {key}" for key in keys)), [], keys, "key"
    )
    members = union_labelled(
        "column_name", {key: dim_keys[key].toDF("key") for key in keys}
    )
    orphans = (
        union_labelled("side", {"fact": fact_keys, "dimension": members})
        .groupBy("column_name", "key")
        .agg(*named(is_member="bool_or(side = 'dimension')"))
        .filter("NOT is_member")
    )
    if orphans.isEmpty():
        return fact
    orphans = materialise(orphans)
    for key in keys:
        orphan_keys = broadcast_if_small(
            orphans.filter(col("column_name") == key).select("key")
        )
        resolved_key = expr(f"IF(key IS NULL, {key}, {UNKNOWN_KEY})")
        joined = fact.join(orphan_keys, expr(f"{key} = key"), "left")
        fact = joined.withColumn(key, resolved_key).drop("key")
    return fact


def build_role_bridge(respondents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one bridge row per respondent and distinct role. Weights sum to 1 per respondent."""
    return (
        respondents.select(
            "vintage", "response_id", *keep, *named(roles=items("_all_roles"))
        )
        .selectExpr("*", "size(array_distinct(roles)) AS role_count")
        .selectExpr("*", "explode(array_distinct(roles)) AS dev_role")
        .selectExpr(
            "vintage",
            "response_id",
            "dev_role",
            "int(array_position(roles, dev_role)) AS item_no",
            "1 / role_count AS weight",
            *keep,
        )
    )
