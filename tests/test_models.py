"""Tests that validate logistic regression against Spark ML and raking against its definition."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Row

from tallylake.errors import ModelError
from tallylake.models import queries
from tallylake.models.logit import fit_logit
from tallylake.models.raking import rake
from tallylake.models.remote_work import BASELINES
from tallylake.runtime import materialise
from tests.support import run_reference_sql


def build_cell_rows(*counts: tuple[str, str, int, int]) -> list[Row]:
    return [Row(a=a, b=b, n=n, k=k) for a, b, n, k in counts]


def test_logit_terms_match_spark_ml(spark, sample):
    terms = queries.remote_logit_model(spark, sample).collect()
    indicators = {
        f"x{i}": f"string({t.factor}) = '{t.category}'" for i, t in enumerate(terms)
    }
    cells_df = materialise(queries.remote_model_cells(spark, sample)).selectExpr(
        "n",
        "remote / n AS label",
        *(f"double({condition}) AS {name}" for name, condition in indicators.items()),
    )
    features_df = VectorAssembler(
        inputCols=list(indicators), outputCol="features"
    ).transform(cells_df)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="n", tol=1e-11
    ).fit(features_df)
    residuals = [row[0] for row in model.summary.residuals("pearson").collect()]
    dispersion = sum(r * r for r in residuals) / (len(residuals) - len(terms) - 1)
    std_errors = np.array(model.summary.coefficientStandardErrors[:-1]) * math.sqrt(
        max(1, dispersion)
    )
    assert [t.coefficient for t in terms] == pytest.approx(
        model.coefficients.toArray(), abs=1e-8
    )
    assert [t.std_error for t in terms] == pytest.approx(std_errors, rel=1e-6)
    assert terms[0].dispersion == pytest.approx(dispersion)


def test_contrast_matches_model_refitted_with_same_baseline(spark, sample):
    cells = [Row(**cell) for cell in run_reference_sql("remote_model_cells", sample)]
    contrasts = queries.remote_logit_contrasts(spark, sample).collect()
    assert [row[:2] for row in contrasts] == [
        (2023, 2022),
        (2024, 2023),
        (2025, 2024),
        (2024, 2022),
    ]
    for vintage, baseline, *effect in contrasts:
        refitted_model = fit_logit(
            cells, BASELINES | {"vintage": baseline}, "n", "remote"
        )
        assert effect == pytest.approx(
            list(refitted_model.contrast("vintage", vintage, baseline))
        )


def test_contrasts_skip_vintages_without_cells(spark, awkward):
    contrasts = queries.remote_logit_contrasts(spark, awkward).collect()
    assert [row[:2] for row in contrasts] == [(2025, 2024), (2024, 2022)]


def test_fitted_counts_match_observed_counts_per_factor_level(spark, sample):
    cells = queries.remote_logit_cell_fit(spark, sample).collect()
    for factor in BASELINES:
        for level in {cell[factor] for cell in cells}:
            level_cells = [cell for cell in cells if cell[factor] == level]
            assert sum(c.expected for c in level_cells) == pytest.approx(
                sum(c.remote for c in level_cells)
            )


def test_two_by_two_table_matches_closed_form_odds_ratio():
    cells = build_cell_rows(("x", "p", 50, 10), ("x", "q", 50, 10), ("y", "p", 100, 50))
    effect = fit_logit(cells, {"a": "x"}, "n", "k").contrast("a", "y", "x")
    assert effect.odds_ratio == pytest.approx(4)
    assert effect.std_error == pytest.approx(
        math.sqrt(1 / 20 + 1 / 80 + 1 / 50 + 1 / 50)
    )
    assert effect.p_value == pytest.approx(1.49e-5, rel=0.01)


def test_fit_logit_converges_on_trillions_of_respondents():
    n = 10**13
    cells = build_cell_rows(
        ("x", "p", n, n // 100), ("x", "q", n, n // 100), ("y", "p", n, n // 2)
    )
    effect = fit_logit(cells, {"a": "x"}, "n", "k").contrast("a", "y", "x")
    assert (effect.odds_ratio, effect.p_value) == (pytest.approx(99), 0)


@pytest.mark.parametrize(
    ("counts", "message"),
    [
        ([("y", "p", 9, 3), ("y", "q", 9, 4)], "baseline 'x'"),
        ([("x", "p", 9, 3), ("y", "p", 9, 4), ("x", "q", 9, 5)], "degree of freedom"),
        ([("x", "p", 9, 3), ("y", "q", 9, 4)] * 2, "isn't unique"),
        (
            [("x", "p", 9, 3), ("x", "q", 9, 4), ("y", "p", 9, 0), ("y", "q", 9, 0)],
            "isn't finite",
        ),
        (
            [("x", "p", 9, 3), ("x", "q", 9, 4), ("y", "p", 9, 9), ("y", "q", 9, 9)],
            "isn't finite",
        ),
    ],
)
def test_fit_logit_raises_on_degenerate_input(counts, message):
    with pytest.raises(ModelError, match=message):
        fit_logit(build_cell_rows(*counts), {"a": "x", "b": "p"}, "n", "k")


def test_raking_matches_margins_and_preserves_odds_ratio():
    margins = list(zip(*product("ab", "xy"), strict=True))
    raked = rake(np.array([10, 20, 30, 40]), np.array([4, 1, 3, 2]), margins)
    assert (raked[0] + raked[1], raked[0] + raked[2], raked.sum()) == pytest.approx(
        (50, 70, 100)
    )
    assert raked[0] * raked[3] / (raked[1] * raked[2]) == pytest.approx(
        10 * 40 / (20 * 30)
    )


@pytest.mark.parametrize("size", [10_000, 10**9])
def test_raking_converges_where_iterative_proportional_fitting_is_slow(size):
    margins = list(zip(*product("ab", "xy"), strict=True))
    raked = rake(np.array([size, 1, 1, size]), np.array([size, 2, 1, size]), margins)
    shares = np.array([raked[0] + raked[1], raked[0] + raked[2]]) / raked.sum()
    assert (raked > 0).all() and shares == pytest.approx(
        np.array([size + 2, size + 1]) / (2 * size + 3), abs=1e-11
    )


def test_raking_converges_when_counts_and_target_share_sparsity_pattern():
    margins = list(zip(*product("ab", "vwxyz", "pq"), strict=True))
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts, target = (10 ** rng.uniform(0, 6, (2, 20))).astype(int) * (
            rng.random(20) < 0.5
        )
        raked = rake(counts, target, margins)
        for margin in margins:
            level_indices = np.unique(margin, return_inverse=True)[1]
            actual, expected = (
                np.bincount(level_indices, weights) / weights.sum()
                for weights in (raked, target)
            )
            assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("counts", "standard"),
    [
        ([1, 1, 0, 0], [1, 1, 1, 1]),
        ([1, 1, 1, 1], [1, 1, 0, 0]),
        ([1, 0, 0, 1], [1, 3, 0, 1]),
        ([1, 1, 0, 1], [1, 0, 0, 1]),
        ([1, 1, 1, 1], [0, 0, 0, 0]),
    ],
    ids=[
        "level missing",
        "level unwanted",
        "margins tied",
        "weight must vanish",
        "no standard",
    ],
)
def test_raking_returns_none_when_no_positive_weights_exist(counts, standard):
    margins = list(zip(*product("ab", "xy"), strict=True))
    assert rake(np.array(counts), np.array(standard), margins) is None


def test_raked_shares_match_respondent_level_raking(spark, sample):
    respondents = [
        (
            c["vintage"],
            i < c["remote"],
            c["place"],
            c["experience_band"],
            c["tie"] == "Self-employed",
        )
        for c in run_reference_sql("remote_model_cells", sample)
        for i in range(c["n"])
    ]
    vintage, remote, *margins = map(np.array, zip(*respondents, strict=True))
    for row in queries.raked_remote_share(spark, sample).collect():
        mask = vintage == row.vintage
        weights = np.ones(mask.sum())
        for margin in margins * 100:
            for level in set(margin):
                target_total = np.mean(margin[vintage == 2024] == level) * mask.sum()
                weights[margin[mask] == level] *= (
                    target_total / weights[margin[mask] == level].sum()
                )
        raked_pct = 100 * np.average(remote[mask], weights=weights)
        effective_n = mask.sum() ** 2 / (weights @ weights)
        assert row[1:] == pytest.approx(
            (mask.sum(), 100 * remote[mask].mean(), raked_pct, effective_n)
        )
