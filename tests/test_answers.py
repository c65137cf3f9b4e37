"""Tests for the analytical queries against hand-computed results, and for the published views."""

import math

import pytest

from tallylake.answers import arrangements, queries, territories, views
from tallylake.answers.reports import REPORT_SORT_ORDERS
from tallylake.gold.store import store_star_schema
from tallylake.load import Load
from tallylake.operators.reshape import run_sql
from tallylake.runtime import create_literal_df
from tests.support import (
    assert_same_rows,
    build_occupation_extract,
    build_identity_crosswalk,
    sheet,
    run_reference_sql,
    write_raw_tables,
)


def test_standardisation_removes_employment_mix_effect(spark):
    groups = [
        (2024, True, 20, 60),
        (2024, False, 15, 5),
        (2025, True, 5, 15),
        (2025, False, 60, 20),
    ]
    rows = [
        (vintage, True, is_employee, not is_employee, arrangement)
        for vintage, is_employee, n_remote, n_onsite in groups
        for arrangement in ["Remote"] * n_remote + ["Onsite"] * n_onsite
    ]
    schema = "vintage int, working boolean, employee boolean, self_employed boolean, arrangement string"
    by_employment_df = run_sql(
        arrangements.by_employment_tie_sql,
        respondents=create_literal_df(spark, rows, schema),
    )
    totals_df = by_employment_df.filter(
        "tie = 'All' AND scenario = 'doubles_as_employee'"
    )
    actual = totals_df.select("vintage", "pct_remote", "pct_standardised").collect()
    assert_same_rows(actual, [(2024, 35.0, 35.0), (2025, 65.0, 35.0)])


def test_year_over_year_growth_handles_missing_quarters(spark):
    quarters = [
        (2021, 1),
        (2021, 2),
        (2021, 3),
        (2021, 4),
        (2022, 1),
        (2022, 4),
        (2023, 2),
    ]
    rows = [
        ("11", "56624", year, quarter, 10.0 * n)
        for n, (year, quarter) in enumerate(quarters, 1)
    ]
    schema = "territory_code string, activity_code string, ref_year int, ref_quarter int, persons_k double"
    growth_df = run_sql(
        territories.tech_growth_sql, occupation=create_literal_df(spark, rows, schema)
    )
    actual_df = growth_df.orderBy("ref_year", "ref_quarter").select(
        "moving_avg", "previous_avg", "growth_pct"
    )
    assert actual_df.collect()[2:] == [
        (None, None, None),
        (25.0, None, None),
        (35.0, None, None),
        (45.0, 25.0, 80.0),
        (55.0, None, None),
    ]


def test_effect_size_is_null_when_scores_have_no_variance(spark, tmp_path):
    answers = [("Remote", "7.3")] * 3 + [("Onsite", "0.1")] * 7 + [("Hybrid", "5")]
    responses = [
        sheet(n, remote_work=arrangement, job_sat=score)
        for n, (arrangement, score) in enumerate(answers)
    ]
    data_dir = write_raw_tables(
        tmp_path,
        survey_responses=responses,
        arrangement_crosswalk=build_identity_crosswalk(),
    )
    effects_df = queries.satisfaction_effect_size(spark, data_dir)
    actual = effects_df.select(
        "arrangement", "diff_mean", "pooled_sd", "cohens_d"
    ).collect()
    assert_same_rows(actual, [("Remote", 7.2, 0.0, None), ("Hybrid", 4.9, None, None)])


@pytest.fixture(scope="module")
def published(spark, awkward):
    load = Load.scratch(spark, awkward)
    store_star_schema(load)
    views.create_views(load.lake)
    views.create_views(load.lake)
    views.export_views(load.lake)
    return load.lake


def test_each_view_has_column_comments_and_exports_all_rows(spark, sample):
    report = queries.answer_views_publish(spark, sample).collect()
    assert len(report) == 9
    for view in report:
        assert view.commented_columns == view.column_count
        assert view.exported_rows == view.row_count > 0


def test_reports_are_written_in_display_order(spark, awkward):
    def arrangement_key(row: dict) -> int:
        return ["Remote", "Hybrid", "Onsite", "Flexible"].index(row["arrangement"])

    def desc_nulls_last(value: float | None) -> float:
        return math.inf if value is None else -round(value, 6)

    sort_keys = {
        "arrangement_trend": lambda r: (
            r["base"] != "working",
            r["vintage"],
            arrangement_key(r),
        ),
        "remote_by_employment_tie": lambda r: (),
        "arrangement_by_company_size": lambda r: (
            r["vintage"],
            r["size_band"],
            arrangement_key(r),
        ),
        "home_vs_rest": lambda r: (r["vintage"], r["place"], arrangement_key(r)),
        "remote_role_ranking": lambda r: (
            r["span"] != "2025",
            r["share_rank"] or math.inf,
        ),
        "remote_by_experience": lambda r: (r["vintage"], r["band_order"]),
        "satisfaction_by_arrangement": lambda r: (r["vintage"], arrangement_key(r)),
        "telework_by_territory": lambda r: (
            r["mode_code"],
            r["geo_level"],
            desc_nulls_last(r["share_pct"]),
        ),
        "tech_employment_latest": lambda r: desc_nulls_last(r["persons_k"]),
        "market_scenarios": lambda r: (
            r["method"] == "territory",
            r["scenario"],
            desc_nulls_last(r["estimate_k"]),
        ),
    }
    expected = []
    for name, sort_key in sort_keys.items():
        sorted_rows = sorted(
            (sort_key(row), [row[c] for c in REPORT_SORT_ORDERS[name].key])
            for row in run_reference_sql(name, awkward)
        )
        expected += [
            (name, position, "|".join(map(str, key)))
            for position, (_, key) in enumerate(sorted_rows, 1)
        ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(
            queries.ordered_result_tables(spark, awkward).collect(), expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tied_roles_share_a_rank_and_small_samples_are_unranked(spark, tmp_path):
    roles = {
        "Lead": (100, 80),
        "Data": (100, 50),
        "Web": (200, 100),
        "Games": (100, 10),
        "Rare": (99, 99),
    }
    answers = [
        (role, "Remote" if n < n_remote else "Onsite")
        for role, (sample_size, n_remote) in roles.items()
        for n in range(sample_size)
    ]
    responses = [
        sheet(n, dev_type=role, remote_work=arrangement)
        for n, (role, arrangement) in enumerate(answers)
    ]
    data_dir = write_raw_tables(
        tmp_path,
        survey_responses=responses,
        arrangement_crosswalk=build_identity_crosswalk(),
    )
    ranks = dict(
        queries.remote_role_ranking(spark, data_dir)
        .select("dev_role", "share_rank")
        .collect()
    )
    assert ranks == {"Lead": 1, "Data": 2, "Web": 2, "Games": 4, "Rare": None}


def test_ranks_only_the_latest_quarter(spark, tmp_path):
    cells = [
        ("11", "202304", "900"),
        ("12", "202401", "5"),
        ("13", "202401", "7,5"),
        ("14", "202401", "x"),
    ]
    records = build_occupation_extract(
        (territory, period, "56624", value) for territory, period, value in cells
    )
    latest_df = queries.tech_employment_latest(
        spark, write_raw_tables(tmp_path, occupation_records=records)
    )
    actual = latest_df.select("territory_code", "persons_k", "size_rank").collect()
    assert_same_rows(actual, [("13", 7.5, 1), ("12", 5.0, 2), ("14", None, None)])
