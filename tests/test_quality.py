"""Tests for the data quality suite and the checks that have no reference SQL."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallylake import plain_sql
from tallylake.quality import queries
from tallylake.quality.checks import CHECKS, CheckInputs
from tallylake.quality.respondents import check_nonresponse, join_raw_responses
from tallylake.quality.sheets import select_checked_columns
from tallylake.quality.suite import declared_checks, evaluate_check
from tallylake.runtime import materialise, create_literal_df
from tallylake.silver.tables import Silver
from tests.support import (
    assert_same_rows,
    day,
    copy_first_extraction,
    build_occupation_extract,
    build_identity_crosswalk,
    sheet,
    run_reference_sql,
    write_raw_tables,
)


def get_key_figures(data_dir: str) -> dict[tuple[int, str], float | None]:
    respondents = run_reference_sql("silver_respondents", data_dir)
    pay_stats = {
        row["vintage"]: row for row in run_reference_sql("pay_distribution", data_dir)
    }
    tab_pcts = {
        row["vintage"]: row["pct_tab"]
        for row in run_reference_sql("currency_format_check", data_dir)
    }
    metrics = {}
    for vintage in range(2022, 2026):
        vintage_rows = [row for row in respondents if row["vintage"] == vintage]
        metrics[vintage, "informed"] = float(
            sum(r["arrangement"] != "Not informed" for r in vintage_rows)
        )
        metrics[vintage, "home_respondents"] = float(
            sum(r["country"] == "Valdora" for r in vintage_rows)
        )
        metrics[vintage, "pct_tab"] = tab_pcts.get(vintage)
        for metric in ("min_pay", "max_pay", "p50", "mean_pay"):
            metrics[vintage, metric] = pay_stats.get(vintage, {}).get(metric)
    return metrics


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_snapshot_check_matches_metrics_computed_per_snapshot(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    baseline = get_key_figures(copy_first_extraction(data_dir, tmp_path))
    current = get_key_figures(data_dir)

    def is_within_tolerance(key: tuple[int, str]) -> bool:
        if None in (baseline[key], current[key]):
            return baseline[key] == current[key]
        delta = abs(baseline[key] - current[key])
        return {"mean_pay": delta < 1, "pct_tab": delta <= 0.05}.get(key[1], delta == 0)

    expected = [
        (*key, baseline[key], current[key], is_within_tolerance(key)) for key in current
    ]
    assert_same_rows(
        queries.snapshot_regression_check(spark, data_dir).collect(), expected
    )


def test_shared_aggregates_give_same_evidence_without_scanning_source_tables(load_of):
    # Synthetic edge-case responses.
    variants = [
        dict(
            currency="EUR\tEuro",
            years_code="7",
            dev_type="A;B;C",
            country="Valdora",
            converted_comp_yearly="10",
        ),
        dict(
            currency="EUR\tEuro",
            years_code="99",
            dev_type="A",
            ingested_at=day(200),
            converted_comp_yearly="50",
        ),
        dict(currency="euro", years_code="many", dev_type="NA", remote_work=None),
        dict(currency=" ", remote_work="On the moon", response_id=None, vintage=2025),
        dict(currency="USD Dollar", response_id="1", ingested_at=None),
        dict(currency="?", vintage=None),
    ]
    responses = [
        sheet(n, **variant) for n, variant in enumerate(variants * 10 + variants[:2])
    ]
    inputs = CheckInputs(
        load_of(
            survey_responses=responses, arrangement_crosswalk=build_identity_crosswalk()
        ).raw
    )
    inputs.respondents = materialise(inputs.respondents)
    count_checks = """arrangement_option_drift years_censoring_report role_multivalue_loss currency_format_check
        arrangement_completeness country_sample_sizes source_timeliness""".split()
    unshared = {
        name: CHECKS[name].evidence(inputs).collect()
        for name in [*count_checks, "snapshot_regression_check"]
    }

    inputs.share()
    inputs.share_traits()
    shared = {name: CHECKS[name].evidence(inputs) for name in unshared}
    for name, evidence_df in shared.items():
        assert_same_rows(evidence_df.collect(), unshared[name])
    source_files = {*inputs.sheets.inputFiles(), *inputs.respondents.inputFiles()}
    assert [
        name for name in count_checks if source_files & set(shared[name].inputFiles())
    ] == []
    assert max(
        agg_df.count() for agg_df in (inputs.traits, *inputs.answers.values())
    ) <= len(variants)


def test_declared_checks_match_implemented_checks():
    assert set(declared_checks()) == set(CHECKS)


def test_suite_summarises_each_check(spark, awkward):
    results = {
        row.check_name: row
        for row in queries.quality_suite_run(spark, awkward).collect()
    }
    assert len(results) == 22
    outcome_overrides = {
        "years_censoring_report": "review",
        "source_timeliness": "recorded",
    }
    for name in results.keys() & plain_sql.names():
        evidence = run_reference_sql(name, awkward)
        failed_count = (
            sum(not row["passed"] for row in evidence)
            if "passed" in evidence[0]
            else None
        )
        outcome = outcome_overrides.get(
            name,
            (
                "measured"
                if failed_count is None
                else "failed" if failed_count else "passed"
            ),
        )
        assert results[name][1:4] == (len(evidence), failed_count, outcome), name
        assert (
            "found: " in results[name].measured
            and "expected: " in results[name].measured
        )


def test_activity_total_check_tolerates_only_rounding_error(spark, tmp_path):
    values = {
        "11": ("100", "40", "65.5", "40"),
        "12": ("100", "40", "66", "x"),
        "13": ("100", "40", "60", "41"),
    }
    codes = ("47946", "47948", "56624", "60031")
    cells = [
        (territory, "202401", *cell)
        for territory in values
        for cell in zip(codes, values[territory], strict=True)
    ]
    result_df = queries.activity_total_check(
        spark,
        write_raw_tables(tmp_path, occupation_records=build_occupation_extract(cells)),
    )
    expected = [
        ("11", 5.5, False, True),
        ("12", 6.0, None, False),
        ("13", 0.0, True, False),
    ]
    assert_same_rows(
        result_df.select(
            "territory_code", "deviation", "subgroup_exceeds", "passed"
        ).collect(),
        expected,
    )


def test_cvs_that_look_like_fractions_are_flagged_for_review(spark, empty):
    silver = Silver.derive(spark, empty)
    schema = """available boolean, geo_level string, mode_code string,
                persons_cv double, persons_cv_band string, share_cv double, share_cv_band string"""
    estimate = (True, "territory", "59805", 12.0, "Good", 0.12, "Excellent")
    silver.telework = create_literal_df(spark, [estimate], schema)
    assert evaluate_check(silver, "precision_distribution").outcome == "review"


@pytest.mark.parametrize("copies", [0, 2])
def test_worker_must_join_to_exactly_one_raw_row(load_of, copies):
    raw = load_of(
        survey_responses=[sheet(1), sheet(2)],
        arrangement_crosswalk=build_identity_crosswalk(),
    ).raw
    modified_raw = load_of(survey_responses=[sheet(1), *[sheet(2)] * copies]).raw
    with pytest.raises(SparkRuntimeException, match="lost or doubled a worker"):
        check_nonresponse(
            join_raw_responses(
                Silver(raw).respondents,
                select_checked_columns(modified_raw.survey_responses),
            )
        ).collect()
