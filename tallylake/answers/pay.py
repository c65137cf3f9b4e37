"""Annual pay distribution. Outliers are counted, never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallylake.codebook import NOT_INFORMED, PLAUSIBLE_PAY
from tallylake.operators.order_statistics import (
    approximate_quantiles,
    exact_quantiles,
    value_counts,
)
from tallylake.operators.reshape import named
from tallylake.runtime import materialise

PAY_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def describe_pay(
    respondents: DataFrame, by: Sequence[str] = ("vintage",), count: str = "count(*)"
) -> DataFrame:
    """Compute outlier counts, min, max, mean and exact quantiles of pay per group.

    For pre-aggregated input, set `count` to the aggregate expression that counts respondents.
    """
    low, high = PLAUSIBLE_PAY
    counts = materialise(
        value_counts(respondents.filter("pay IS NOT NULL"), by, "pay", count)
    )
    summary = counts.groupBy(*by).agg(
        *named(
            n="sum(frequency)",
            below=f"sum(IF(value < {low}, frequency, 0))",
            above=f"sum(IF(value > {high}, frequency, 0))",
            flagged=f"sum(IF(value BETWEEN {low} AND {high}, 0, frequency))",
            min_pay="min(value)",
            max_pay="max(value)",
            mean_pay="sum(value * frequency) / sum(frequency)",
        )
    )
    return summary.join(exact_quantiles(counts, by, PAY_QUANTILES), list(by))


def approx_pay_quantiles_by_country(respondents: DataFrame) -> DataFrame:
    """Compute approximate pay quantiles per vintage and country using mergeable sketches."""
    count_exprs = named(n="count(*)", flagged="count_if(pay_outlier)")
    return (
        respondents.filter("pay IS NOT NULL")
        .groupBy("vintage", *named(country=f"coalesce(country, '{NOT_INFORMED}')"))
        .agg(*count_exprs, *approximate_quantiles("pay", PAY_QUANTILES))
    )
