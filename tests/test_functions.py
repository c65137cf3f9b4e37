"""Unit tests for column functions and SQL formulas, using literal inputs."""

import pytest
from pyspark.sql.functions import col

from tallylake.functions import figures, formulas, numbers, text
from tallylake.functions.sqltext import identifier, literal
from tallylake.runtime import create_literal_df


@pytest.fixture
def maps(spark):
    """Return a helper that checks a column function against an {input: expected} dict."""

    def assert_mapping(column_fn, cases, data_type="string"):
        input_df = create_literal_df(
            spark, [[value] for value in cases], f"given {data_type}"
        )
        assert (
            dict(input_df.select("given", column_fn(col("given"))).collect()) == cases
        )

    return assert_mapping


def test_null_if_blank_nulls_blanks_without_trimming_other_values(maps):
    maps(
        text.null_if_blank,
        {"NA": None, "": None, "  NA ": None, None: None, " a": " a", "na": "na"},
    )


def test_is_blank_trims_only_spaces(maps):
    maps(text.is_blank, {" ": True, "\t": False, "\u00a0": False, "NA\n": False})


def test_typographic_single_quotes_become_apostrophes(maps):
    maps(text.straighten_quotes, {"Can’t": "Can't", "‘x’": "'x'", "“x”": "“x”"})


def test_has_item_matches_whole_items_only(maps):
    cases = {
        "Employed": True,
        "Employed, mornings": True,
        "Student; Employed ;Retired": True,
        "Student;Employed, mornings": True,
        "Not employed, searching": False,
        "Employed sometimes": False,
        "Self-Employed": False,
        "Employed\n": False,
        None: False,
    }
    maps(lambda answer: text.has_item(answer, "Employed", qualified=True), cases)
    maps(
        lambda answer: text.has_item(answer, "C++"),
        {"C;C++": True, "C++, old": False, "CC": False},
    )


def test_items_trims_values_and_drops_empty_strings(maps):
    maps(text.items, {" a ;;b; ": ["a", "b"], ";": [], None: None})


def test_plain_wording_strips_html_tags_and_preserves_entities(maps):
    maps(text.plain_wording, {"<p>A\n <b>b</b>&amp; <> c</p>": "A b &amp; <> c"})


def test_whole_number_parses_only_valid_bigints(maps):
    valid = {"007": 7, " +7 ": 7, "-3": -3, "9223372036854775807": 2**63 - 1}
    invalid = dict.fromkeys(
        ["9223372036854775808", "7.0", "7\n", "1e3", "٣", "", "+", None]
    )
    maps(numbers.whole_number, valid | invalid)


def test_number_parses_only_finite_decimal_values(maps):
    valid = {"1e6": 1e6, " .5": 0.5, "5.": 5.0, "-2.5E-1": -0.25, "1.7e308": 1.7e308}
    invalid = dict.fromkeys(
        ["NaN", "inf", "1e999", "-1e999", "48,500", "1d", "0x1p3", ".", "1e"]
    )
    maps(numbers.number, valid | invalid)


def test_parse_censored_count_maps_labels_and_caps_values(maps):
    cases = {
        "none": 0,
        "many": 50,
        "7": 7,
        "63": 50,
        "99999999999": 50,
        "-1": None,
        "1.2": None,
    }
    maps(lambda years: numbers.parse_censored_count(years, "none", "many", 50), cases)


def test_cell_parsing_distinguishes_true_zero_from_published_zero(maps):
    amounts = {
        "-": 0.0,
        "0": 0.0,
        "12,5": 12.5,
        "..": None,
        " X ": None,
        "1.204,5": None,
        None: None,
    }
    symbols = {
        "-": "-",
        "0": None,
        "12,5": None,
        "..": "..",
        " X ": "x",
        "1.204,5": "other",
        None: "other",
    }
    maps(figures.cell_amount, amounts)
    maps(lambda cell: figures.cell_sign(cell, figures.cell_amount(cell)), symbols)


def test_precision_band_upper_bounds_are_inclusive(maps):
    cases = {
        0.0: "Exact",
        5.0: "Excellent",
        5.1: "Good",
        15.0: "Good",
        30.0: "Fair",
        50.0: "Poor",
    }
    maps(figures.precision_band, cases | {50.1: "Imprecise", None: None}, "double")


@pytest.mark.parametrize(
    ("hits", "trials", "low", "high"),
    [
        (81, 263, 25.53, 36.62),
        (15, 148, 6.24, 16.05),
        (1, 29, 0.61, 17.18),
        (10**12, 2 * 10**12, 50, 50),
    ],
)
def test_wilson_interval_matches_known_values(spark, hits, trials, low, high):
    bound_exprs = [
        formula(f"{hits}L", f"{trials}L")
        for formula in (formulas.wilson_low, formulas.wilson_high)
    ]
    assert tuple(spark.range(1).selectExpr(*bound_exprs).first()) == pytest.approx(
        (low, high), abs=0.005
    )


def test_wilson_interval_edge_cases(spark):
    bound_exprs = [
        formulas.wilson_low("0", "7"),
        formulas.wilson_high("7", "7"),
        formulas.wilson_low("0", "0"),
    ]
    assert tuple(spark.range(1).selectExpr(*bound_exprs).first()) == (0.0, 100.0, None)


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME}", "two\nlines", "a`b.c d"]
)
def test_string_literal_round_trips_through_sql(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_quoted_identifier_round_trips_through_sql(spark):
    assert spark.sql(f"SELECT 1 AS {identifier('a`b.c d')}").columns == ["a`b.c d"]
