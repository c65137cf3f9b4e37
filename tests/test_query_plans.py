"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from tallylake.directory import discover_queries
from tallylake.load import Load
from tallylake.quality.checks import CHECKS, CheckInputs
from tallylake.quality.sheets import select_checked_columns
from tallylake.silver.store import store_silver
from tests.support import get_physical_plan, sheet

# Fully lazy jobs: all of their work is in the plan of the returned DataFrame.
LAZY_JOBS = """
    landing_file_guard batch_count_guard column_question_match stat_header_roles stat_cell_parse
    dim_period dim_geography dim_ordered_categories dim_profile dim_mode dim_activity
    fact_response fact_telework fact_occupation bridge_respondent_role arrangement_trend
    flexible_sensitivity_bounds remote_by_employment_tie arrangement_by_company_size home_vs_rest
    remote_by_profile satisfaction_effect_size tech_employment_growth
    market_scenarios column_presence_by_vintage currency_format_check
    response_id_uniqueness nonresponse_structure stat_extract_audit national_totals_check
    universe_gap source_timeliness multiselect_columns null_census check_gate_verdicts
""".split()


@pytest.fixture
def plan_of(spark, sample):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda name: get_physical_plan(discover_queries()[name](spark, sample))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_arrangement_trend_prunes_unused_columns(plan_of):
    scans = re.findall(
        r"survey_responses.*ReadSchema: struct<(.*)>", plan_of("arrangement_trend")
    )
    assert [re.findall(r"(\w+):string", scan) for scan in scans] == [
        ["response_id", "employment", "remote_work", "converted_comp_yearly"]
    ]


def test_fact_response_shuffles_responses_once(plan_of):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#", plan_of("fact_response")
    )
    assert [key for key in shuffle_keys if "response_id" in key] == [
        ("response_id", "vintage")
    ]
    assert len(shuffle_keys) == 2


def count_table_scans(plans: list[str], table: str) -> int:
    return len(re.findall(rf"FileScan.*/{table}\.parquet", "".join(plans)))


def test_quarantine_filters_raw_rows_before_shuffle(spark, sample, written_plans):
    discover_queries()["silver_respondents"](spark, sample)
    assert count_table_scans(written_plans, "survey_responses") == 2
    (quarantine_plan,) = (
        plan for plan in written_plans if "open_remarks:string" in plan
    )
    assert re.findall("Exchange|LeftSemi|FileScan", quarantine_plan)[:3] == [
        "Exchange",
        "LeftSemi",
        "FileScan",
    ]


def test_cells_are_parsed_once_per_load(spark, sample, written_plans):
    discover_queries()["silver_occupation"](spark, sample)
    assert sum("occupation_records" in plan for plan in written_plans) == 1


def test_all_checks_share_one_response_scan_and_one_join(spark, sample, written_plans):
    load = Load.scratch(spark, sample)
    store_silver(load)
    written_plans.clear()
    inputs = CheckInputs(load.raw, load.lake)
    inputs.share()
    plans = [
        *(get_physical_plan(check.evidence(inputs)) for check in CHECKS.values()),
        *written_plans,
    ]
    assert (
        count_table_scans(plans, "survey_responses"),
        count_table_scans(plans, "occupation_records"),
    ) == (1, 2)
    assert len(re.findall(r"Join \[_record_id", "".join(plans))) == 1


def test_skew_prone_joins_are_broadcast_or_salted(plan_of, written_plans):
    assert "BroadcastHashJoin [mode_key" in plan_of("telework_by_territory")
    assert re.search(r"Join \[span#.*pct_remote.*_salt", plan_of("remote_role_ranking"))


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("home_vs_rest_pooled", "survey_responses", "In(vintage, [2024,2025])"),
        ("market_scenarios", "occupation_records", "EqualTo(d3c,202204)"),
        ("tech_employment_growth", "occupation_records", "EqualTo(d4c,56624)"),
    ],
)
def test_predicates_are_pushed_down_through_deduplication(plan_of, name, table, pushed):
    assert any(table in line and pushed in line for line in plan_of(name).splitlines())


def test_answer_flag_codegen_stays_within_jit_method_size_limit(load_of, capsys):
    answers = [None, "", " NA ", "na", " x"]
    raw = load_of(
        survey_responses=[sheet(n, age=answer) for n, answer in enumerate(answers)]
    ).raw
    flagged_df = select_checked_columns(raw.survey_responses)
    assert [row.has_age for row in flagged_df.orderBy("record_id").collect()] == [
        False,
        False,
        False,
        True,
        True,
    ]
    flagged_df.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
