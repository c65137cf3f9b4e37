"""Tests for silver loads: stored output, reported findings and failure conditions."""

import pytest

from tallylake.errors import DataError, QualityCheckError
from tallylake.load import FINDINGS
from tallylake.silver import queries, store, tables
from tallylake.silver.deliveries import delivery_table, overwrite_if_valid
from tallylake.storage.registry import read_annotations
from tests.support import (
    assert_same_rows,
    day,
    copy_first_extraction,
    build_identity_crosswalk,
    sheet,
    run_reference_sql,
)


def build_telework_extract(*values: str) -> list[dict]:
    """Build a national telework extract with one version of the same cell per value."""
    header = dict(d1n="Nation", d2n="Variable", d3n="Year", d4n="Mode")
    cells = [
        dict(nc="1", d1c="1", d2c="4090", d3c="2022", d4c="59803", v=v) for v in values
    ]
    metadata = dict(extract_id=1, fetched_at=day(0))
    return [
        metadata | record | {"record_no": n}
        for n, record in enumerate([header, *cells])
    ]


def test_rejected_correction_does_not_restore_superseded_response(load_of):
    responses = [
        sheet(1, response_id="007", open_remarks="kept as it came"),
        sheet(2, response_id=" 7", ingested_at=day(1), converted_comp_yearly="-5"),
        sheet(3, response_id="8", ingested_at=day(2)),
        sheet(4, response_id="8", remote_work="Onsite"),
    ]
    load = load_of(
        survey_responses=responses, arrangement_crosswalk=build_identity_crosswalk()
    )
    respondents_df = store.store_respondents(load).select(
        "response_id", "arrangement", "_ingested_at"
    )
    assert_same_rows(respondents_df.collect(), [(8, "Remote", day(2))])
    quarantine_df = load.lake.read(tables.QUARANTINE).select(
        "record_id", "reason", "open_remarks"
    )
    expected = [
        (1, "superseded", "kept as it came"),
        (2, "negative_pay", None),
        (4, "superseded", None),
    ]
    assert_same_rows(quarantine_df.collect(), expected)


def test_unmapped_label_is_logged_and_fails_only_in_strict_mode(load_of, caplog):
    crosswalk = build_identity_crosswalk()
    responses = [
        sheet(1),
        sheet(2, remote_work="At sea"),
        sheet(3, remote_work="At sea"),
    ]
    store.store_respondents(
        load_of(survey_responses=responses, arrangement_crosswalk=crosswalk)
    )
    assert '{"vintage":2024,"label":"At sea"} × 2' in caplog.text
    strict_load = load_of(
        strict=True,
        survey_responses=[*responses, sheet(4)],
        arrangement_crosswalk=crosswalk,
    )
    with pytest.raises(QualityCheckError, match="At sea"):
        store.store_respondents(strict_load)
    assert strict_load.lake.read(tables.RESPONDENTS).count() == 1


def test_every_unmapped_label_is_stored_with_its_count(lake, load_of, caplog):
    labels = [f"Label {n}" for n in range(1, 21) for _ in range(n)]
    responses = [
        sheet(record_id, remote_work=label) for record_id, label in enumerate(labels)
    ]
    store.store_respondents(
        load_of(
            survey_responses=responses, arrangement_crosswalk=build_identity_crosswalk()
        )
    )
    assert "210 rows of 20 kinds, all in gold.findings" in caplog.text
    stored_counts = dict(
        lake.by_name(FINDINGS).select("offending", "row_count").collect()
    )
    assert stored_counts == {
        f'{{"vintage":2024,"label":"Label {n}"}}': n for n in range(1, 21)
    }


def test_detects_conflict_between_global_and_vintage_specific_rules(load_of):
    conflicting_rule = dict(
        vintage_text="2023", source_label="", arrangement="Onsite", in_series="true"
    )
    with pytest.raises(
        QualityCheckError,
        match='"conflicting","vintage_text":"2023","source_label":null',
    ):
        store.store_crosswalk(
            load_of(
                strict=True,
                arrangement_crosswalk=[*build_identity_crosswalk(), conflicting_rule],
            )
        )


@pytest.mark.parametrize(
    ("figures", "published", "finding"),
    [
        (["100", "n/d"], 100.0, "value n/d"),
        (["100"], 100.6, "differ from the published"),
    ],
)
def test_strict_load_fails_on_invalid_statistics(load_of, figures, published, finding):
    totals = [dict(category_code="59803", persons_k=published)]
    load = load_of(
        strict=True,
        telework_records=build_telework_extract(*figures),
        published_totals=totals,
    )
    with pytest.raises(QualityCheckError, match=finding):
        store.store_telework(load)
    assert not load.lake.exists(tables.TELEWORK)


def test_unknown_codes_are_logged(load_of, caplog):
    header, *cells = build_telework_extract("1", "1", "1", "1")
    bad_codes = [{"nc": "6"}, {"d2c": "77"}, {"d3c": "2023"}, {"d4c": None}]
    invalid_cells = [
        cell | bad_code for cell, bad_code in zip(cells, bad_codes, strict=True)
    ]
    assert store.store_telework(
        load_of(telework_records=[header, *invalid_cells])
    ).isEmpty()
    for cause in ("level 6", "variable 77", "period 2023", "code missing"):
        assert f'"bad_code","cause":"{cause}"}} × 1' in caplog.text


def test_revised_value_does_not_fail_strict_load(load_of):
    totals = [dict(category_code="59803", persons_k=100.5)]
    load = load_of(
        strict=True,
        telework_records=build_telework_extract("90", "100"),
        published_totals=totals,
    )
    assert store.store_telework(load).first().persons_k == 100
    assert load.lake.read(tables.TELEWORK_EXCLUDED).first().status == "superseded"


def test_output_row_counts_must_reconcile_with_input(spark):
    store.reconcile_row_counts(tables.TELEWORK, 3, a=spark.range(3), b=spark.range(0))
    with pytest.raises(DataError, match="don't add up"):
        store.reconcile_row_counts(
            tables.TELEWORK, 3, a=spark.range(1), b=spark.range(1)
        )


def test_only_valid_delivery_overwrites_table(spark, lake, load_of):
    def load_delivery(*responses: dict) -> list[int]:
        overwrite_if_valid(
            lake, load_of(survey_responses=responses).raw.survey_responses
        )
        return sorted(
            row.respondent_id for row in lake.read(delivery_table(2024)).collect()
        )

    assert load_delivery(sheet(1), sheet(2)) == [1, 2]
    assert load_delivery(sheet(3), sheet(4, batch_id=2, job_sat="11")) == [3]
    assert load_delivery(sheet(5), sheet(6, response_id="05")) == [3]
    properties = read_annotations(
        spark, lake.qualified(delivery_table(2024))
    ).properties
    assert properties["constraint.bad_pay"] == "pay >= 0"


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_version_diff_matches_diff_of_two_full_builds(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    old_rows = run_reference_sql(
        "silver_respondents", copy_first_extraction(data_dir, tmp_path)
    )
    new_rows = run_reference_sql("silver_respondents", data_dir)
    diff_df = queries.respondent_version_diff(spark, data_dir)
    expected = [
        (change_type, *(row[name] for name in diff_df.columns[1:]))
        for change_type, rows, other_rows in (
            ("removed", old_rows, new_rows),
            ("added", new_rows, old_rows),
        )
        for row in rows
        if row not in other_rows
    ]
    assert {row[0] for row in expected} == {"removed", "added"}
    assert_same_rows(diff_df.collect(), expected)
