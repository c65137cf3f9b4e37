"""Addressable market estimates: technology employment times a remote-work rate.

Scenario A applies the official telework rate, B the broader official remote-work rate, and C the
survey's non-onsite share. The number of remote workers across all sectors is an upper bound, so
an estimate above it indicates that its rate can't be extrapolated to the whole sector.
"""

from tallylake import codebook
from tallylake.answers.populations import (
    IS_HOME_COUNTRY,
    HAS_ARRANGEMENT,
    IS_NON_ONSITE,
)
from tallylake.functions.formulas import cv_high, cv_low, percent

_NATION = f"'{codebook.NATION_CODE}'"


def scenarios_sql(respondents: str, telework: str, occupation: str) -> str:
    """Build SQL for per-territory market estimates and national estimates by three methods.

    The sources have different grains, so each is aggregated to one row per place before joining.
    Summing the confidence limits assumes fully correlated errors across territories, which gives
    the most conservative interval.
    """
    estimate = "base_k * rate_pct / 100"
    telework_filter = f"FILTER (WHERE mode_code = '{codebook.MODE_TELEWORK}')"
    remote_work_filter = f"FILTER (WHERE mode_code = '{codebook.MODE_REMOTE_WORK}')"
    return f"""
        WITH bases AS (
            SELECT place, sum(persons_k) AS base_k
            FROM {occupation} LATERAL VIEW explode(array(territory_code, {_NATION})) AS place
            WHERE activity_code = '{codebook.TECH_PROXY}'
              AND period_code = '{codebook.TELEWORK_QUARTER}'
            GROUP BY place
        ),
        official AS (
            SELECT territory_code AS place,
                   count(*) {telework_filter} > 0 AS has_telework,
                   max(share_pct) {telework_filter} AS telework_pct,
                   max(share_cv) {telework_filter} AS telework_cv,
                   max(share_pct) {remote_work_filter} AS remote_pct,
                   max(share_cv) {remote_work_filter} AS remote_cv,
                   max(persons_k) {remote_work_filter} AS ceiling_k
            FROM {telework}
            WHERE mode_code IN ('{codebook.MODE_TELEWORK}', '{codebook.MODE_REMOTE_WORK}')
            GROUP BY territory_code
            HAVING count(*) {remote_work_filter} > 0
        ),
        survey AS (
            SELECT {percent(f"count_if({IS_NON_ONSITE})", "count(*)")} AS share_pct
            FROM {respondents}
            WHERE working AND {HAS_ARRANGEMENT} AND {IS_HOME_COUNTRY}
              AND vintage = {codebook.TELEWORK_YEAR}
        ),
        places AS (
            SELECT official.*, base_k, official.place = {_NATION} AS is_nation,
                   (SELECT share_pct FROM survey) AS survey_pct
            FROM official LEFT JOIN bases ON bases.place = official.place
            WHERE bases.place IS NOT NULL OR official.place = {_NATION}
        ),
        rates AS (
            SELECT place, is_nation, base_k, ceiling_k, stack(3,
                'A', has_telework, telework_pct, telework_cv,
                'B', true, remote_pct, remote_cv,
                'C', is_nation, survey_pct, NULL
            ) AS (scenario, has_rate, rate_pct, cv)
            FROM places
        ),
        estimates AS (
            SELECT *, {estimate} AS estimate_k,
                   {cv_low(estimate, "cv")} AS low_k, {cv_high(estimate, "cv")} AS high_k
            FROM rates
        ),
        united AS (
            SELECT scenario,
                   CASE WHEN NOT is_nation THEN 'territory'
                        WHEN scenario = 'C' THEN 'survey_rate'
                        ELSE 'national_rate' END AS method,
                   place AS territory_code, base_k, rate_pct, estimate_k, low_k, high_k, ceiling_k
            FROM estimates
            WHERE has_rate
            UNION ALL
            SELECT scenario, 'sum_of_territories', {_NATION},
                   sum(base_k) FILTER (WHERE NOT is_nation), NULL,
                   sum(estimate_k) FILTER (WHERE NOT is_nation),
                   sum(low_k) FILTER (WHERE NOT is_nation),
                   sum(high_k) FILTER (WHERE NOT is_nation),
                   max(ceiling_k) FILTER (WHERE is_nation)
            FROM estimates
            WHERE has_rate OR is_nation
            GROUP BY scenario
            HAVING bool_or(is_nation) AND NOT bool_and(is_nation)
        )
        SELECT *, estimate_k > ceiling_k AS exceeds FROM united"""
