"""Job satisfaction by work arrangement, raw and standardised for experience."""

from pyspark.sql import DataFrame

from tallylake.answers.populations import HAS_ARRANGEMENT, IS_NON_ONSITE
from tallylake.codebook import FIRST_SATISFACTION_VINTAGE
from tallylake.functions.formulas import percent
from tallylake.operators.order_statistics import quantiles_sql
from tallylake.operators.reshape import named

# Inclusive upper bounds of the low and mid score buckets; scores above MID_SCORE are high.
LOW_SCORE, MID_SCORE = 4, 7
BASELINE_ARRANGEMENT = "Onsite"
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def by_arrangement_sql(respondents: str) -> str:
    """Build SQL for workers' satisfaction score distribution per vintage and arrangement.

    The standardised mean weights each experience band's mean by the vintage's overall mix to
    control for seniority. Respondents are scanned once into a score frequency table, from which
    all statistics are derived.
    """
    return f"""
        WITH scores AS (
            SELECT vintage, arrangement, experience_band, satisfaction AS value,
                   count(*) AS frequency
            FROM {respondents}
            WHERE working AND {HAS_ARRANGEMENT} AND satisfaction IS NOT NULL
              AND vintage >= {FIRST_SATISFACTION_VINTAGE}
            GROUP BY ALL
        ),
        bands AS (
            SELECT vintage, arrangement, sum(frequency) AS n,
                   sum(value * frequency) AS total,
                   sum(value * value * frequency) AS squares,
                   min(value) AS lowest, max(value) AS highest,
                   sum(IF(value <= {LOW_SCORE}, frequency, 0)) AS low,
                   sum(IF(value > {MID_SCORE}, frequency, 0)) AS high,
                   sum(sum(frequency)) OVER (PARTITION BY vintage, experience_band) AS weight
            FROM scores
            GROUP BY vintage, arrangement, experience_band
        ),
        summary AS (
            SELECT vintage, arrangement, sum(n) AS n, sum(total) / sum(n) AS mean_score,
                   IF(min(lowest) = max(highest), 0D,
                      greatest(sum(squares) - sum(total) * sum(total) / sum(n), 0D)) AS scatter,
                   sum(low) AS low, sum(high) AS high,
                   sum(weight * total / n) / sum(weight) AS mean_standardised
            FROM bands
            GROUP BY vintage, arrangement
        ),
        quartiles AS ({quantiles_sql("scores", ["vintage", "arrangement"], _QUARTILES)})
        SELECT vintage, arrangement, n, mean_score,
               sqrt(try_divide(scatter, n - 1)) AS std_dev,
               sqrt(try_divide(scatter, n - 1) / n) AS std_error,
               p25, p50, p75,
               {percent("low", "n")} AS pct_low,
               {percent("n - low - high", "n")} AS pct_mid,
               {percent("high", "n")} AS pct_high,
               mean_standardised
        FROM summary JOIN quartiles USING (vintage, arrangement)"""


def compute_effect_sizes(summary: DataFrame) -> DataFrame:
    """Compute score differences and Cohen's d per vintage for remote and hybrid versus onsite."""
    stats_struct = "struct(n, mean_score, mean_standardised, pct_high, std_dev)"
    baseline = f"""max(IF(arrangement = '{BASELINE_ARRANGEMENT}', {stats_struct}, NULL))
                   OVER (PARTITION BY vintage)"""
    sum_of_squares = "(n - 1) * pow(std_dev, 2) + (base.n - 1) * pow(base.std_dev, 2)"
    return (
        summary.selectExpr("*", f"{baseline} AS base")
        .filter(f"{IS_NON_ONSITE} AND base IS NOT NULL")
        .select(
            "vintage",
            "arrangement",
            *named(
                diff_mean="mean_score - base.mean_score",
                diff_standardised="mean_standardised - base.mean_standardised",
                diff_pct_high="pct_high - base.pct_high",
                pooled_sd=f"sqrt(try_divide({sum_of_squares}, n + base.n - 2))",
            ),
        )
        .selectExpr(
            "*",
            "try_divide(diff_mean, pooled_sd) AS cohens_d",
            "try_divide(diff_standardised, pooled_sd) AS cohens_d_standardised",
        )
    )
