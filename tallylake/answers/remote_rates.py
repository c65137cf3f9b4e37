"""Remote work shares by role, experience and country.

Pooled shares are always computed from pooled counts, never by averaging percentages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tallylake.answers.populations import (
    IS_COMPARABLE,
    IS_HYBRID,
    HAS_ARRANGEMENT,
    COUNTRY_GROUP,
    IS_RECENT,
    IS_REMOTE,
)
from tallylake.codebook import (
    EXPERIENCE_BANDS,
    MIN_PUBLISHABLE_SAMPLE_SIZE,
    NOT_INFORMED,
    RECENT_VINTAGES,
)
from tallylake.functions.formulas import percent, wilson_high, wilson_low
from tallylake.functions.numbers import ordinal
from tallylake.gold.facts import build_role_bridge
from tallylake.operators.order_statistics import with_rank
from tallylake.operators.reshape import named
from tallylake.runtime import materialise

IS_PUBLISHABLE = f"n_comparable >= {MIN_PUBLISHABLE_SAMPLE_SIZE}"
_REMOTE_SHARE_EXPRS = {
    "pct_remote": percent("remote", "n_comparable"),
    "ci_low": wilson_low("remote", "n_comparable"),
    "ci_high": wilson_high("remote", "n_comparable"),
}
_PUBLISHABLE_SHARE_EXPRS = {
    name: f"IF({IS_PUBLISHABLE}, {expr}, NULL)"
    for name, expr in _REMOTE_SHARE_EXPRS.items()
}


def count_remote_workers(respondents: DataFrame, *by: Column | str) -> DataFrame:
    """Count workers with a comparable arrangement (`n_comparable`) and `remote` ones per group."""
    count_exprs = named(n_comparable="count(*)", remote=f"count_if({IS_REMOTE})")
    return respondents.filter("working AND comparable").groupBy(*by).agg(*count_exprs)


def by_profile_sql(respondents: str) -> str:
    """Build SQL for remote and hybrid shares per vintage, role and experience band.

    Small samples are not suppressed.
    """
    return f"""
        WITH counts AS (
            SELECT vintage, dev_role,
                   coalesce(experience_band, '{NOT_INFORMED}') AS experience_band,
                   count(*) AS n_informed, count_if({IS_COMPARABLE}) AS n_comparable,
                   count_if({IS_REMOTE}) AS remote, count_if({IS_HYBRID}) AS hybrid
            FROM {respondents}
            WHERE working AND {HAS_ARRANGEMENT} AND dev_role IS NOT NULL
            GROUP BY ALL
        )
        SELECT *, {_REMOTE_SHARE_EXPRS["pct_remote"]} AS pct_remote,
               {percent("hybrid", "n_comparable")} AS pct_hybrid,
               {percent("remote + hybrid", "n_comparable")} AS pct_non_onsite,
               {_REMOTE_SHARE_EXPRS["ci_low"]} AS ci_low,
               {_REMOTE_SHARE_EXPRS["ci_high"]} AS ci_high
        FROM counts"""


def pooled_remote_share_by_country_group(respondents: DataFrame) -> DataFrame:
    """Compute remote shares for the home country and all others, pooling the last two vintages."""
    eligible = respondents.filter(f"{IS_RECENT} AND country IS NOT NULL")
    return count_remote_workers(eligible, *named(place=COUNTRY_GROUP)).select(
        "*", *named(**_REMOTE_SHARE_EXPRS)
    )


def rank_roles(respondents: DataFrame) -> DataFrame:
    """Rank roles by remote share for the latest vintage and for the last two pooled.

    Shares are null for roles below the minimum sample size.
    """
    first, last = RECENT_VINTAGES
    spans = (
        f"array_compact(array('{first}-{last}', IF(vintage = {last}, '{last}', NULL)))"
    )
    recent = respondents.filter(f"{IS_RECENT} AND dev_role IS NOT NULL")
    counts = count_remote_workers(
        recent.withColumn("span", explode(F.expr(spans))), "span", "dev_role"
    )
    shares = counts.select(
        "*", *named(publishable=IS_PUBLISHABLE, **_PUBLISHABLE_SHARE_EXPRS)
    )
    return with_rank(materialise(shares), ["span"], "pct_remote", "share_rank")


def remote_share_by_all_roles(respondents: DataFrame) -> DataFrame:
    """Compute remote shares per vintage and role, by first-listed role and by all listed roles.

    The all-roles share splits a respondent's weight evenly across roles to avoid double counting.
    """
    bridge = build_role_bridge(
        respondents.filter("working AND comparable"), keep=["arrangement"]
    )
    is_first = "item_no = 1"
    agg_exprs = named(
        n_first=f"count_if({is_first})",
        n_any="count(*)",
        n_weighted="sum(weight)",
        pct_remote_first=percent(f"count_if({is_first} AND {IS_REMOTE})", "n_first"),
        pct_remote_weighted=percent(f"sum(IF({IS_REMOTE}, weight, 0))", "n_weighted"),
    )
    return bridge.groupBy("vintage", "dev_role").agg(*agg_exprs)


def remote_share_by_experience(respondents: DataFrame) -> DataFrame:
    """Compute the remote share per vintage and experience band, among respondents with a role."""
    eligible = respondents.filter(
        "dev_role IS NOT NULL AND experience_band IS NOT NULL"
    )
    return count_remote_workers(eligible, "vintage", "experience_band").select(
        "vintage",
        "experience_band",
        *named(band_order=ordinal("experience_band", EXPERIENCE_BANDS)),
        "n_comparable",
        "remote",
        *named(
            publishable=IS_PUBLISHABLE,
            pct_remote=_PUBLISHABLE_SHARE_EXPRS["pct_remote"],
        ),
    )
