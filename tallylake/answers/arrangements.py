"""Work arrangement shares over time and across groups.

Every query first reduces respondents to counts with a map-side aggregate, so each window
partition has at most one row per arrangement or employment type (`tie`).
"""

from pyspark.sql import DataFrame

from tallylake.answers.populations import (
    IS_COMPARABLE,
    IS_HYBRID,
    HAS_ARRANGEMENT,
    IS_NON_ONSITE,
    COUNTRY_GROUP,
    IS_REMOTE,
)
from tallylake.codebook import SOLO_BAND, STANDARD_VINTAGE
from tallylake.functions.formulas import percent, wilson_high, wilson_low
from tallylake.operators.reshape import named, run_sql


def arrangement_shares_sql(counts: str, by: str) -> str:
    """Build SQL for shares per `by` group from a relation with `arrangement` and `respondents`.

    The comparable share and its interval exclude Flexible, which earlier vintages didn't offer.
    """
    return f"""
        SELECT {by}, arrangement, respondents, n_informed, n_comparable,
               {percent("respondents", "n_informed")} AS pct_informed,
               {percent("in_series", "n_comparable")} AS pct_comparable,
               {wilson_low("in_series", "n_comparable")} AS ci_low,
               {wilson_high("in_series", "n_comparable")} AS ci_high
        FROM (
            SELECT *, IF({IS_COMPARABLE}, respondents, NULL) AS in_series,
                   sum(respondents) OVER (PARTITION BY {by}) AS n_informed,
                   sum(IF({IS_COMPARABLE}, respondents, 0)) OVER (PARTITION BY {by}) AS n_comparable
            FROM {counts}
            WHERE respondents > 0
        )"""


def _counts_by_base_sql(respondents: str) -> str:
    return f"""
        SELECT vintage, arrangement,
               stack(2, 'working', workers, 'all_informed', everyone) AS (base, respondents)
        FROM (
            SELECT vintage, arrangement, count(*) AS everyone, count_if(working) AS workers
            FROM {respondents}
            WHERE {HAS_ARRANGEMENT}
            GROUP BY vintage, arrangement
        )"""


def trend_sql(respondents: str) -> str:
    """Build SQL for arrangement shares per vintage, among workers and among all who answered."""
    return arrangement_shares_sql(
        f"({_counts_by_base_sql(respondents)})", "vintage, base"
    )


def compute_flexible_share_bounds(respondents: DataFrame) -> DataFrame:
    """Bound the remote, hybrid and non-onsite shares by excluding and including Flexible."""
    targets = {"Remote": IS_REMOTE, "Hybrid": IS_HYBRID, "Non-onsite": IS_NON_ONSITE}
    totals = (
        f"'{name}', sum(IF({cond}, respondents, 0))" for name, cond in targets.items()
    )
    agg_exprs = named(
        in_target=f"map({', '.join(totals)})",
        flexible="sum(IF(arrangement = 'Flexible', respondents, 0))",
        n_informed="sum(respondents)",
    )
    explode_targets = "explode(in_target) AS (target, respondents)"
    return (
        run_sql(_counts_by_base_sql, respondents=respondents)
        .filter("respondents > 0")
        .groupBy("vintage", "base")
        .agg(*agg_exprs)
        .selectExpr("vintage", "base", explode_targets, "flexible", "n_informed")
        .select(
            "*",
            *named(
                pct_comparable=percent("respondents", "n_informed - flexible"),
                bound_low=percent("respondents", "n_informed"),
                bound_high=percent("respondents + flexible", "n_informed"),
            ),
        )
    )


def by_employment_tie_sql(respondents: str) -> str:
    """Build SQL for the remote share of employees and the self-employed, with sensitivity checks.

    Respondents who are both are assigned to each type in separate scenarios. The overall share is
    also standardised to the standard vintage's employment mix, and bounded by treating all
    non-responses as non-remote and as remote.
    """
    standard_weight = f"""max(IF(vintage = {STANDARD_VINTAGE}, tie_weight, NULL))
                             OVER (PARTITION BY scenario, tie)"""
    total_comparable = "max(n_comparable) OVER (PARTITION BY vintage, scenario)"
    n_incl_missing = "n_comparable + not_informed"
    return f"""
        WITH counts AS (
            SELECT vintage, employee, self_employed, count(*) AS workers,
                   count_if(NOT {HAS_ARRANGEMENT}) AS not_informed,
                   count_if({IS_COMPARABLE}) AS n_comparable,
                   count_if({IS_REMOTE}) AS remote
            FROM {respondents}
            WHERE working
            GROUP BY vintage, employee, self_employed
        ),
        classified AS (
            SELECT *, stack(2,
                'doubles_as_employee', IF(employee, 'Employee', 'Self-employed'),
                'doubles_as_self_employed', IF(self_employed, 'Self-employed', 'Employee')
            ) AS (scenario, tie)
            FROM counts
        ),
        totals AS (
            SELECT vintage, scenario, coalesce(tie, 'All') AS tie, sum(workers) AS workers,
                   sum(IF(employee AND self_employed, workers, 0)) AS doubles,
                   sum(not_informed) AS not_informed, sum(n_comparable) AS n_comparable,
                   sum(remote) AS remote
            FROM classified
            GROUP BY vintage, scenario, ROLLUP(tie)
        ),
        rates AS (
            SELECT *, {percent("remote", "n_comparable")} AS pct_remote,
                   IF(tie = 'All', NULL, {percent("n_comparable", total_comparable)}) AS tie_weight
            FROM totals
        ),
        terms AS (SELECT *, pct_remote * {standard_weight} / 100 AS term FROM rates)
        SELECT vintage, scenario, tie, workers, doubles, not_informed, n_comparable, remote,
               {percent("not_informed", "workers")} AS pct_not_informed,
               pct_remote,
               {wilson_low("remote", "n_comparable")} AS ci_low,
               {wilson_high("remote", "n_comparable")} AS ci_high,
               tie_weight,
               IF(tie = 'All', sum(term) OVER (PARTITION BY vintage, scenario), NULL)
                   AS pct_standardised,
               IF(tie = 'All', {percent("remote", n_incl_missing)}, NULL) AS bound_low,
               IF(tie = 'All', {percent("remote + not_informed", n_incl_missing)}, NULL) AS bound_high
        FROM terms"""


def by_company_size_sql(respondents: str) -> str:
    """Build SQL for workers' arrangement shares per vintage and company-size band."""
    return f"""
        WITH counts AS (
            SELECT vintage, size_band, arrangement, count(*) AS respondents
            FROM {respondents}
            WHERE working AND {HAS_ARRANGEMENT} AND size_band IS NOT NULL
            GROUP BY vintage, size_band, arrangement
        ),
        bands AS (
            SELECT *, sum(respondents) OVER band AS n_band,
                   sum(IF({IS_NON_ONSITE}, respondents, 0)) OVER band AS non_onsite
            FROM counts
            WINDOW band AS (PARTITION BY vintage, size_band)
        )
        SELECT vintage, size_band, arrangement, size_band = {SOLO_BAND} AS is_solo,
               respondents, n_band,
               {percent("respondents", "n_band")} AS pct_in_band,
               {percent("non_onsite", "n_band")} AS pct_non_onsite
        FROM bands"""


def home_vs_rest_sql(respondents: str) -> str:
    """Build SQL for workers' arrangement shares per vintage, home country versus all others."""
    counts = f"""(
        SELECT vintage, {COUNTRY_GROUP} AS place, arrangement, count(*) AS respondents
        FROM {respondents}
        WHERE working AND {HAS_ARRANGEMENT} AND country IS NOT NULL
        GROUP BY ALL
    )"""
    return f"SELECT * EXCEPT (pct_informed) FROM ({arrangement_shares_sql(counts, 'vintage, place')})"
