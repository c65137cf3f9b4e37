"""Statistical formulas as SQL strings, so that DataFrames and stored views share one definition.

Arguments are SQL expressions. Results are unrounded doubles, null where they are undefined.
"""

from tallylake.codebook import RELIABLE_CV, USABLE_CV, Z_95
from tallylake.functions.sqltext import literal

_Z = literal(Z_95)
_Z_SQUARED = literal(Z_95 * Z_95)


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def _wilson_bound(hits: str, trials: str, sign: str) -> str:
    sqrt_term = f"sqrt(try_divide(double({hits}) * ({trials} - {hits}), {trials}) + {_Z_SQUARED} / 4)"
    return percent(
        f"{hits} + {_Z_SQUARED} / 2 {sign} {_Z} * {sqrt_term}",
        f"{trials} + {_Z_SQUARED}",
    )


def wilson_low(hits: str, trials: str) -> str:
    """Return the lower 95% Wilson score bound in percent; exactly 0 if all trials fail."""
    return f"IF({hits} = 0 AND {trials} > 0, 0D, {_wilson_bound(hits, trials, '-')})"


def wilson_high(hits: str, trials: str) -> str:
    """Return the upper 95% Wilson score bound in percent; exactly 100 if all trials succeed."""
    return f"IF({hits} = {trials} AND {trials} > 0, 100D, {_wilson_bound(hits, trials, '+')})"


def cv_low(estimate: str, cv: str) -> str:
    """Return the lower 95% confidence bound, given a coefficient of variation in percent."""
    return f"({estimate}) * (1 - {_Z} * {cv} / 100)"


def cv_high(estimate: str, cv: str) -> str:
    """Return the upper 95% confidence bound, given a coefficient of variation in percent."""
    return f"({estimate}) * (1 + {_Z} * {cv} / 100)"


def cv_reliability_label(cv: str) -> str:
    """Return an estimate's reliability label based on its coefficient of variation."""
    return f"""CASE WHEN {cv} IS NULL THEN 'CV not published'
                    WHEN {cv} <= {RELIABLE_CV} THEN 'Supports conclusion'
                    WHEN {cv} <= {USABLE_CV} THEN 'Use with caution'
                    ELSE 'Transparency only' END"""
