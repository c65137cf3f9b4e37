"""Raking: reweighting a sample to match several marginal distributions of a standard population."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from tallylake.codebook import STANDARD_VINTAGE
from tallylake.errors import ModelError
from tallylake.runtime import create_literal_df

MARGIN_TOLERANCE = 1e-12
# Newton's method takes a few dozen steps even for extreme counts, so hitting this limit is a bug.
_MAX_ITERATIONS = 500


def _has_nonnegative_solution(matrix: np.ndarray, wanted: np.ndarray) -> bool:
    """Check whether `matrix @ x = wanted` for some x >= 0, using simplex in exact arithmetic."""
    tableau = np.column_stack([matrix, wanted]) * np.where(wanted < 0, -1, 1)[:, None]
    tableau = tableau.astype(object) * Fraction(1)
    n_vars = matrix.shape[1]
    basis, objective = list(range(n_vars, n_vars + len(tableau))), tableau.sum(axis=0)
    while (
        entering := next((c for c in range(n_vars) if objective[c] > 0), None)
    ) is not None:
        candidate_rows = (
            row for row in range(len(tableau)) if tableau[row, entering] > 0
        )
        leaving = min(
            candidate_rows,
            key=lambda row: (tableau[row, -1] / tableau[row, entering], basis[row]),
        )
        pivot_row = tableau[leaving] / tableau[leaving, entering]
        tableau = tableau - np.outer(tableau[:, entering], pivot_row)
        objective = objective - objective[entering] * pivot_row
        tableau[leaving], basis[leaving] = pivot_row, entering
    return objective[-1] == 0


def _match_margins(
    shares: np.ndarray, indicators: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Scale `shares` to the target margins using damped Newton steps on per-level log weights."""
    for _ in range(_MAX_ITERATIONS):
        residuals = targets - indicators @ shares
        if np.abs(residuals).max() < MARGIN_TOLERANCE:
            return shares
        step = (
            indicators.T
            @ np.linalg.lstsq(indicators * shares @ indicators.T, residuals)[0]
        )
        shares = shares * np.exp(step / max(np.abs(step).max(), 1))
    raise ModelError("raking weights exist, but the search for them didn't converge")


def rake(
    counts: np.ndarray, standard_counts: np.ndarray, margins: Sequence[Sequence]
) -> np.ndarray | None:
    """Scale cell `counts` to the iterative proportional fitting solution, preserving the total.

    Each margin lists the cells' levels. In the result, every level has the same share as in
    `standard_counts`. Returns None if no positive weights can achieve that. Feasibility is checked
    exactly up front: weights exist if some table with at least 1 in each non-empty cell has
    margins proportional to the standard population's.
    """
    indicators = (
        np.vstack(
            [np.unique(margin)[:, None] == np.array(margin) for margin in margins]
        )
        * 1
    )
    targets = indicators @ standard_counts
    non_empty = counts > 0
    indicators = indicators[:, non_empty]
    feasible = _has_nonnegative_solution(
        np.column_stack([-indicators, targets]), indicators.sum(axis=1)
    )
    if not (non_empty.any() and feasible):
        return None
    raked = np.zeros(len(counts))
    raked[non_empty] = _match_margins(
        counts[non_empty] / counts.sum(), indicators, targets / standard_counts.sum()
    )
    return raked * counts.sum()


def raked_remote_shares(spark: SparkSession, cells: Sequence[Row]) -> DataFrame:
    """Return each vintage's remote share raked to the standard vintage, and effective sample size."""
    vintage, n, remote = (
        np.array([c[name] for c in cells]) for name in ("vintage", "n", "remote")
    )
    margins = (
        [cell.place for cell in cells],
        [cell.experience_band for cell in cells],
        [cell.tie == "Self-employed" for cell in cells],
    )
    rows = []
    for year in np.unique(vintage).tolist():
        in_vintage = vintage == year
        total = int(n[in_vintage].sum())
        raked_counts = rake(n * in_vintage, n * (vintage == STANDARD_VINTAGE), margins)
        raked_pct = effective_n = None
        if raked_counts is not None:
            weights = raked_counts / n
            raked_pct = float(100 * weights @ remote / total)
            effective_n = float(total / (weights @ raked_counts) * total)
        rows.append(
            (
                year,
                total,
                float(100 * remote[in_vintage].sum() / total),
                raked_pct,
                effective_n,
            )
        )
    schema = "vintage int, n bigint, pct_remote double, pct_remote_raked double, effective_n double"
    return create_literal_df(spark, rows, schema)
