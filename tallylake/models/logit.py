"""Quasi-binomial logistic regression on grouped data with categorical factors."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Row

from tallylake.codebook import Z_95
from tallylake.errors import ModelError

MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-9
# Log odds beyond this give a probability within 1e-13 of 0 or 1, which indicates separation.
MAX_LOG_ODDS = 30
MIN_P_VALUE = 1e-300


class Effect(NamedTuple):
    """A log-odds difference with its odds ratio, 95% confidence interval and two-sided Wald test."""

    coefficient: float
    std_error: float
    odds_ratio: float
    or_low: float
    or_high: float
    p_value: float


@dataclass(frozen=True)
class LogitFit:
    """A fitted model. Parameter 0 is the intercept; parameter i is `terms[i - 1]`."""

    cells: Sequence[Row]
    baselines: Mapping[str, Any]
    terms: Sequence[tuple[str, Any]]
    coefficients: np.ndarray
    covariance: np.ndarray
    fitted: np.ndarray
    residuals: np.ndarray
    dispersion: float

    def has_level(self, factor: str, level: Any) -> bool:
        return level == self.baselines[factor] or (factor, level) in self.terms

    def contrast(self, factor: str, level: Any, reference: Any) -> Effect:
        """Estimate the effect of `level` relative to `reference`. Either may be the baseline."""
        signs = [
            (term == (factor, level)) - (term == (factor, reference))
            for term in self.terms
        ]
        weights = np.array([0, *signs])
        estimate = float(weights @ self.coefficients)
        std_error = math.sqrt(weights @ self.covariance @ weights)
        p_value = math.erfc(abs(estimate) / std_error / math.sqrt(2))
        odds_ratios = np.exp(
            [estimate, estimate - Z_95 * std_error, estimate + Z_95 * std_error]
        ).tolist()
        return Effect(
            estimate,
            std_error,
            *odds_ratios,
            p_value if p_value >= MIN_P_VALUE else 0.0,
        )


def fit_logit(
    cells: Sequence[Row], baselines: Mapping[str, Any], trials: str, hits: str
) -> LogitFit:
    """Fit by maximum likelihood, with one indicator variable per observed non-baseline level.

    If the cells are overdispersed, the covariance is scaled up by the Pearson dispersion. It is
    never scaled down.
    """
    terms = []
    for factor, baseline in baselines.items():
        levels = {cell[factor] for cell in cells}
        if baseline not in levels:
            raise ModelError(f"the baseline {baseline!r} of {factor} doesn't occur")
        terms += [(factor, level) for level in sorted(levels - {baseline})]
    design = np.array(
        [[1.0, *(cell[f] == level for f, level in terms)] for cell in cells]
    )
    residual_dof = len(cells) - design.shape[1]
    if residual_dof < 1:
        raise ModelError(f"{len(cells)} cells leave no spare degree of freedom")
    if np.linalg.matrix_rank(design) < design.shape[1]:
        raise ModelError(
            "some factor levels always occur together, so the fit isn't unique"
        )

    n, k = (
        np.array([cell[name] for cell in cells], dtype=float) for name in (trials, hits)
    )
    coefficients = _maximise_likelihood(design, n, k)
    fitted, variance, information = _compute_moments(design, n, coefficients)
    residuals = (k - n * fitted) / np.sqrt(variance)
    dispersion = float(residuals @ residuals / residual_dof)
    covariance = np.linalg.inv(information) * max(1.0, dispersion)
    return LogitFit(
        cells, baselines, terms, coefficients, covariance, fitted, residuals, dispersion
    )


def _compute_moments(
    design: np.ndarray, n: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    fitted = 1 / (1 + np.exp(-design @ coefficients))
    variance = n * fitted * (1 - fitted)
    return fitted, variance, design.T @ (design * variance[:, None])


def _maximise_likelihood(
    design: np.ndarray, n: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Run Newton's method, capping each step's change in log odds at 1 to avoid overshooting."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        fitted, _, information = _compute_moments(design, n, coefficients)
        try:
            step = np.linalg.solve(information, design.T @ (k - n * fitted))
        except np.linalg.LinAlgError:
            break
        max_change = np.abs(design @ step).max()
        coefficients += step / max(1.0, max_change)
        if np.abs(design @ coefficients).max() > MAX_LOG_ODDS:
            break
        if max_change < STEP_TOLERANCE:
            return coefficients
    raise ModelError(
        "the fit isn't finite: some factor levels predict the outcome perfectly"
    )
