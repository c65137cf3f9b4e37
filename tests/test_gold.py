"""Tests for the star schema and its integrity checks, using an independent XXH64 for expected keys."""

from dataclasses import replace

import pytest
import xxhash

from tallylake.errors import QualityCheckError, RuleViolationError
from tallylake.gold import queries, tables
from tallylake.gold.integrity import audit_dimensions, audit_fact
from tallylake.gold.store import (
    check_facts,
    store_dimensions,
    store_facts,
    store_star_schema,
)
from tallylake.monitoring.store import CHECK_STATE
from tallylake.runtime import create_literal_df
from tallylake.silver.store import store_tables
from tallylake.silver.tables import CROSSWALK, RESPONDENTS
from tallylake.storage.registry import read_annotations
from tallylake.storage.table import Table
from tests.support import (
    assert_same_rows,
    build_identity_crosswalk,
    sheet,
    run_reference_sql,
)


def compute_surrogate_key(*key_parts: str) -> int:
    seed = 42
    for part in key_parts:
        seed = xxhash.xxh64_intdigest(part.encode(), seed)
    return int.from_bytes(seed.to_bytes(8), signed=True) % (2**63 - 1)


def profile_of(respondent: dict) -> tuple[str, ...]:
    natural_key = respondent["dev_role"], respondent["experience_band"]
    return tuple("Not informed" if part is None else part for part in natural_key)


def test_dim_geography_matches_reference(spark, awkward):
    members = run_reference_sql("geography_members", awkward)
    expected = [
        (compute_surrogate_key(m["geo_level"], m["geo_code"]), *m.values())
        for m in members
    ]
    expected.append((-1, *["Unknown"] * 4, None, None))
    expected.append((-2, "country", *["Not informed"] * 3, None, None))
    assert_same_rows(queries.dim_geography(spark, awkward).collect(), expected)


def test_dim_profile_matches_reference(spark, awkward):
    profiles = set(map(profile_of, run_reference_sql("silver_respondents", awkward)))
    expected = [(compute_surrogate_key(*profile), *profile) for profile in profiles] + [
        (-1, "Unknown", "Unknown")
    ]
    assert_same_rows(queries.dim_profile(spark, awkward).collect(), expected)


def test_dim_mode_matches_reference(spark, awkward):
    expected = [
        (compute_surrogate_key(m["mode_code"]), *m.values())
        for m in run_reference_sql("mode_members", awkward)
    ]
    expected.append((-1, "Unknown", "Unknown", False, None))
    assert_same_rows(queries.dim_mode(spark, awkward).collect(), expected)


def test_dim_activity_matches_reference(spark, awkward):
    rows = run_reference_sql("silver_occupation", awkward)
    expected = [(-1, "Unknown", "Unknown", False, False, False)]
    for code in {row["activity_code"] for row in rows}:
        name = min(
            r["activity_name"]
            for r in rows
            if r["activity_code"] == code and r["activity_name"]
        )
        expected.append(
            (
                compute_surrogate_key(code),
                code,
                name,
                code == "56624",
                code == "47946",
                code == "60031",
            )
        )
    assert_same_rows(queries.dim_activity(spark, awkward).collect(), expected)


def response_keys(row: dict) -> dict:
    arrangements = ["Remote", "Hybrid", "Onsite", "Flexible", "Not informed"]
    return dict(
        period_key=row["vintage"] * 10,
        geo_key=(
            -2
            if row["country"] is None
            else compute_surrogate_key("country", row["country"])
        ),
        arrangement_key=arrangements.index(row["arrangement"]) + 1,
        size_key=row["size_band"] or (-2 if row["size_source"] is None else -1),
        profile_key=compute_surrogate_key(*profile_of(row)),
        respondents=1,
    )


def telework_keys(row: dict) -> dict:
    geo_code = "Valdora" if row["geo_level"] == "country" else row["territory_code"]
    return dict(
        period_key=20220,
        geo_key=compute_surrogate_key(row["geo_level"], geo_code),
        mode_key=compute_surrogate_key(row["mode_code"]),
    )


def occupation_keys(row: dict) -> dict:
    return dict(
        period_key=row["ref_year"] * 10 + row["ref_quarter"],
        geo_key=compute_surrogate_key("territory", row["territory_code"]),
        activity_key=compute_surrogate_key(row["activity_code"]),
    )


@pytest.mark.parametrize(
    ("job", "source", "keys"),
    [
        (queries.fact_response, "silver_respondents", response_keys),
        (queries.fact_telework, "silver_telework", telework_keys),
        (queries.fact_occupation, "silver_occupation", occupation_keys),
    ],
)
def test_fact_table_matches_silver_rows_with_foreign_keys(
    spark, awkward, job, source, keys
):
    fact_df = job(spark, awkward)
    expected_rows = (row | keys(row) for row in run_reference_sql(source, awkward))
    assert_same_rows(
        fact_df.collect(),
        ([row[name] for name in fact_df.columns] for row in expected_rows),
    )


def test_gold_loads_report_valid_dimensions_and_unmapped_sizes(spark, awkward):
    dimension_audits = {
        row.dimension: row[1:]
        for row in queries.gold_dimensions_load(spark, awkward).collect()
    }
    assert len(dimension_audits) == 7
    assert dimension_audits["dim_company_size"] == (11, 1, 1, 0, 0)
    assert dimension_audits["dim_period"] == (
        len(run_reference_sql("dim_period", awkward)),
        1,
        0,
        0,
        0,
    )

    respondents = run_reference_sql("silver_respondents", awkward)
    unmapped_count = sum(response_keys(row)["size_key"] == -1 for row in respondents)
    fact_audits = sorted(queries.gold_facts_load(spark, awkward).collect())
    assert fact_audits[0] == (
        "C15.1",
        "fact_response",
        *[len(respondents)] * 2,
        unmapped_count,
        0,
        0,
        "failed",
    )
    assert [audit.outcome for audit in fact_audits[1:]] == ["passed", "passed"]


@pytest.mark.parametrize(
    "members",
    [
        [(5, "a")],
        [(-1, "Unknown"), (5, "a"), (5, "b")],
        [(-1, "Unknown"), (5, "a"), (6, "a")],
        [(-1, "Unknown"), (None, "a")],
    ],
    ids=["no unknown member", "collision", "repeated member", "null key"],
)
def test_invalid_dimension_fails_audit(spark, members):
    dim_df = create_literal_df(spark, members, "mode_key bigint, mode_code string")
    assert not audit_dimensions({tables.DIM_MODE: dim_df}).first().sound


def test_fact_audit_counts_each_violation_type(spark):
    keys = [(1, 1, 1), (1, 1, 1), (1, -2, 1), (1, -1, -1), (1, None, 1), (1, None, 1)]
    fact_df = create_literal_df(
        spark, keys, "period_key int, geo_key bigint, mode_key bigint"
    )
    assert audit_fact(tables.FACT_TELEWORK, fact_df, spark.range(4)).first() == (
        4,
        6,
        1,
        2,
        2,
    )


def test_detects_integrity_violations_in_stored_star_schema(spark, lake, load_of):
    crosswalk = build_identity_crosswalk()
    store_star_schema(
        load_of(
            survey_responses=[sheet(1, country="Here")], arrangement_crosswalk=crosswalk
        )
    )
    constraints = read_annotations(
        spark, lake.qualified(tables.FACT_RESPONSE)
    ).properties
    assert (
        constraints["constraint.foreign_key.geo_key"] == "gold.dim_geography(geo_key)"
    )

    # Facts loaded against stale dimensions get the Unknown member; the check raises after the write.
    next_load = load_of(
        survey_responses=[sheet(1, country="There")], arrangement_crosswalk=crosswalk
    )
    store_tables(next_load, [RESPONDENTS])
    store_facts(next_load)
    assert lake.read(tables.FACT_RESPONSE).first().geo_key == -1
    with pytest.raises(QualityCheckError, match="C15.1"):
        check_facts(replace(next_load, strict=True))
    assert (
        dict(lake.read(CHECK_STATE).select("check_id", "outcome").collect())["C15.1"]
        == "failed"
    )

    # If an arrangement has no defined sort order, none of the dimensions are overwritten.
    invalid_crosswalk_df = create_literal_df(
        spark, [("At sea", True)], "arrangement string, in_series boolean"
    )
    lake.replace(Table(CROSSWALK.layer, CROSSWALK.name), invalid_crosswalk_df)
    with pytest.raises(RuleViolationError, match="dim_arrangement"):
        store_dimensions(next_load)
    assert lake.read(tables.DIM_GEOGRAPHY).filter("country = 'There'").isEmpty()
