"""Parse official statistics cells, which may contain a symbol instead of a number."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, trim, when

from tallylake.codebook import CV_BANDS, CV_LIMITS, SYMBOL_MEANINGS
from tallylake.functions.numbers import assign_band, number, recode

TRUE_ZERO_SYMBOL = "-"
UNKNOWN_SYMBOL = "other"


def figure(cell: Column | str) -> Column:
    """Parse a cell as a number with a decimal comma or point; return null if it isn't numeric."""
    return number(replace(cell, lit(","), lit(".")))


def parse_conventional_symbol(cell: Column | str) -> Column:
    """Return the cell's conventional symbol, if any, normalising 'X' to 'x'."""
    return recode(
        trim(cell), {symbol: symbol for symbol in SYMBOL_MEANINGS} | {"X": "x"}
    )


def cell_amount(cell: Column | str) -> Column:
    """Return the cell's numeric value: 0 for the true-zero symbol and null for any other symbol."""
    return coalesce(figure(cell), when(trim(cell) == TRUE_ZERO_SYMBOL, 0.0))


def cell_sign(cell: Column | str, amount: Column) -> Column:
    """Return the cell's conventional symbol, else 'other' if `amount` is null, else null."""
    return coalesce(
        parse_conventional_symbol(cell), when(amount.isNull(), UNKNOWN_SYMBOL)
    )


def precision_band(cv: Column) -> Column:
    """Return the precision band for a coefficient of variation given in percent."""
    return assign_band(cv, CV_LIMITS, CV_BANDS)
