"""Tests that approximate profiling statistics stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallylake.answers.queries import approx_pay_quantiles
from tallylake.profiling import queries
from tests.support import run_reference_sql


def is_near_quantile(value: float, sorted_values: list[float], p: float) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = len(sorted_values) / 10_000 + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= p * len(sorted_values) <= max_rank + tolerance
    )


def assert_outliers(row, values: list[float]) -> None:
    sorted_values = sorted(values)
    assert row.n == len(sorted_values)
    assert is_near_quantile(row.q1, sorted_values, 0.25) and is_near_quantile(
        row.q3, sorted_values, 0.75
    )
    fence_offset = 1.5 * (row.q3 - row.q1)
    assert (row.fence_low, row.fence_high) == (
        row.q1 - fence_offset,
        row.q3 + fence_offset,
    )
    assert row.outliers == sum(
        not row.fence_low <= value <= row.fence_high for value in sorted_values
    )


def test_approx_pay_quantiles_are_within_rank_tolerance(spark, sample):
    pay_by_group = defaultdict(list)
    for row in run_reference_sql("silver_respondents", sample):
        if row["pay"] is not None:
            pay_by_group[row["vintage"], row["country"] or "Not informed"].append(
                row["pay"]
            )
    actual = approx_pay_quantiles(spark, sample).collect()
    assert len(actual) == len(pay_by_group)
    for vintage, country, n, flagged_count, *quantiles in actual:
        sorted_pay = sorted(pay_by_group[vintage, country])
        assert (n, flagged_count) == (
            len(sorted_pay),
            sum(not 1e3 <= value <= 1e6 for value in sorted_pay),
        )
        for value, p in zip(quantiles, (0.01, 0.25, 0.5, 0.75, 0.99), strict=True):
            assert is_near_quantile(value, sorted_pay, p)
