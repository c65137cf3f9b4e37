"""Tests for analytics queries on realistic counts, against values known to one or two decimal places."""

import pytest
from pyspark.sql import DataFrame

from tallylake.answers import arrangements, market, remote_rates, satisfaction
from tallylake.operators.reshape import run_sql
from tallylake.quality.statistics import check_mode_hierarchy
from tallylake.runtime import create_literal_df


def near(*values: float, within: float = 0.05):
    return pytest.approx(values, abs=within)


@pytest.fixture
def workers(spark):
    """Build working home-country respondents from counts by vintage, employment type and arrangement."""

    def build_respondents(counts: dict[tuple[int, str], dict[str, int]]) -> DataFrame:
        rows = [
            (*group, *count)
            for group, by_arrangement in counts.items()
            for count in by_arrangement.items()
        ]
        return create_literal_df(
            spark, rows, "vintage int, tie string, arrangement string, n int"
        ).selectExpr(
            "vintage",
            "arrangement",
            "true AS working",
            "tie <> 'self' AS employee",
            "tie <> 'employee' AS self_employed",
            "arrangement IN ('Remote', 'Hybrid', 'Onsite') AS comparable",
            "'Valdora' AS country",
            "2 AS size_band",
            "explode(sequence(1, n))",
        )

    return build_respondents


def test_shares_confidence_intervals_and_flexible_share_bounds(workers):
    respondents_df = workers(
        {
            (2025, "employee"): dict(
                Remote=10575, Hybrid=12196, Onsite=5685, Flexible=3997
            )
        }
    )
    trend_df = run_sql(arrangements.trend_sql, respondents=respondents_df).filter(
        "base = 'working'"
    )
    shares = {row.arrangement: row[4:] for row in trend_df.collect()}
    assert shares["Remote"] == near(32453, 28456, 32.6, 37.2, 36.6, 37.7)
    assert shares["Flexible"][2:] == near(12.3, None, None, None)
    bounds = {
        row.target: row[-2:]
        for row in arrangements.compute_flexible_share_bounds(respondents_df).collect()
    }
    assert bounds["Remote"] + bounds["Non-onsite"] == near(32.6, 44.9, 70.2, 82.5)


def test_non_response_bounds_and_standardised_totals(workers):
    respondents_df = workers(
        {
            (2024, "employee"): {"Remote": 14498, "Onsite": 29605},
            (2024, "both"): {"Remote": 2349, "Onsite": 2328},
            (2024, "self"): {"Remote": 3984, "Onsite": 2042},
            (2025, "employee"): {"Remote": 9185, "Onsite": 17305, "Not informed": 8005},
            (2025, "self"): {"Remote": 1390, "Onsite": 576},
        }
    )
    result_df = run_sql(arrangements.by_employment_tie_sql, respondents=respondents_df)
    totals = {
        row.scenario: row[-3:]
        for row in result_df.filter("vintage = 2025 AND tie = 'All'").collect()
    }
    assert totals["doubles_as_employee"] == near(38.6, 29.0, 51.0)
    assert totals["doubles_as_self_employed"] == near(41.7, 29.0, 51.0)


def test_shares_within_a_size_band(workers):
    respondents_df = workers(
        {(2025, "employee"): dict(Remote=1971, Hybrid=1513, Onsite=1193, Flexible=569)}
    )
    rows = (
        run_sql(arrangements.by_company_size_sql, respondents=respondents_df)
        .orderBy("respondents")
        .collect()
    )
    assert tuple(row.pct_in_band for row in rows) == near(10.8, 22.7, 28.8, 37.6)


def test_pooled_share_sums_counts_across_vintages(workers):
    counts = {
        (2024, "self"): dict(Remote=714, Onsite=502),
        (2025, "self"): dict(Remote=342, Onsite=244),
    }
    assert remote_rates.pooled_remote_share_by_country_group(workers(counts)).first()[
        1:
    ] == near(1802, 1056, 58.6, 56.3, 60.9)


def test_effect_size(spark):
    rows = [
        (2024, "Remote", 11103, 7.07, 2.08, 7.05, 0.0),
        (2024, "Onsite", 5392, 6.63, 2.24, 6.73, 0.0),
    ]
    schema = """vintage int, arrangement string, n bigint, mean_score double, std_dev double,
                mean_standardised double, pct_high double"""
    effect = satisfaction.compute_effect_sizes(
        create_literal_df(spark, rows, schema)
    ).first()
    actual = (effect.diff_mean, effect.diff_standardised, effect.cohens_d_standardised)
    assert actual == near(0.44, 0.32, 0.15, within=0.005)


def test_overlapping_modes_reconcile_with_telework_total(spark):
    persons_by_mode = {
        "59803": 96695,
        "59804": 9462,
        "59805": 7399,
        "59806": 7015,
        "59807": 904,
        "59808": 520,
    }
    rows = [("1", "country", *item) for item in persons_by_mode.items()]
    schema = (
        "territory_code string, geo_level string, mode_code string, persons_k double"
    )
    assert check_mode_hierarchy(create_literal_df(spark, rows, schema)).first()[
        -3:
    ] == (True, 0, True)


def test_only_survey_rate_scenario_exceeds_upper_bound(spark, workers):
    occupation_rows = [("35", "56624", "202204", 3825), ("41", "56624", "202204", 7780)]
    telework_rows = [
        ("1", "59804", 9462, 9.8, 1.7),
        ("1", "59805", 7399, 7.7, 1.9),
        ("35", "59804", 3000, 13.0, 3.7),
        ("35", "59805", 2700, 11.6, 4.1),
    ]
    occupation_schema = "territory_code string, activity_code string, period_code string, persons_k double"
    telework_schema = "territory_code string, mode_code string, persons_k double, share_pct double, share_cv double"
    scenarios_df = run_sql(
        market.scenarios_sql,
        respondents=workers(
            {(2022, "employee"): dict(Remote=60, Hybrid=29, Onsite=11)}
        ),
        telework=create_literal_df(spark, telework_rows, telework_schema),
        occupation=create_literal_df(spark, occupation_rows, occupation_schema),
    )
    rows = {row[:3]: row for row in scenarios_df.collect()}
    assert rows["A", "national_rate", "1"][3:9] == near(
        11605, 7.7, 893.6, 860.3, 926.9, 9462
    )
    assert rows["A", "territory", "35"][5:8] == near(443.7, 408.0, 479.4)
    assert [key for key, row in rows.items() if row.exceeds] == [
        ("C", "survey_rate", "1")
    ]
