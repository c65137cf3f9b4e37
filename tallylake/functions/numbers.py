"""Strict parsing of numbers in raw text, and bucketing of the parsed values.

A plain cast is too lenient for raw text: it accepts `NaN`, `1d`, hexadecimal floats and
control characters around the digits. Each parser therefore validates the format first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    least,
    lit,
    nanvl,
    regexp_like,
    trim,
    try_element_at,
    when,
)

from tallylake.functions.sqltext import literals

INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def _parse(text: Column | str, pattern: str, data_type: str) -> Column:
    return when(regexp_like(text, lit(pattern)), trim(text).try_cast(data_type))


def whole_number(text: Column | str) -> Column:
    """Parse an optionally signed integer as a bigint; return null if invalid."""
    return _parse(text, INTEGER_PATTERN, "bigint")


def number(text: Column | str) -> Column:
    """Parse decimal notation as a finite double, or null if invalid. Normalises '-0' to zero."""
    # Modulo infinity keeps finite values and turns an overflow into NaN, parsing the text once.
    return nanvl(
        _parse(text, DECIMAL_PATTERN, "double") % float("inf") + 0.0, lit(None)
    )


def parse_censored_count(
    text: Column, low_label: str, high_label: str, cap: int
) -> Column:
    """Parse a count capped at `cap`, mapping the labels to 0 and `cap`; negatives become null."""
    value = whole_number(text)
    return (
        when(value >= 0, least(value, lit(cap)))
        .when(text == low_label, 0)
        .when(text == high_label, cap)
        .cast("int")
    )


def null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return when(value.between(*bounds), value)


def is_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Return whether the value is outside the inclusive bounds; false for null."""
    return coalesce(~value.between(*bounds), lit(False))


def assign_band(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bucket the value by inclusive upper bounds and return the label of its band.

    Values above the last bound get the last label. Nulls are preserved.
    """
    result = when(value > upper_bounds[-1], labels[-1])
    for upper_bound, label in zip(upper_bounds, labels[:-1], strict=True):
        result = result.when(value <= upper_bound, label)
    return result


def recode(value: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up the value in a small mapping; return null if it is unmapped."""
    map_args = literals(part for pair in mapping.items() for part in pair)
    return try_element_at(expr(f"map({map_args})"), value)


def ordinal(value: Column | str, order: Sequence[str]) -> Column:
    """Return the 1-based position of the value in `order`, or null if it isn't listed."""
    return recode(value, {label: position for position, label in enumerate(order, 1)})
