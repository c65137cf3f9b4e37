"""Parsing and cleaning of raw answer text: blanks, quotes, multi-select items and HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_like,
    regexp_replace,
    replace,
    split,
    startswith,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tallylake.functions.sqltext import literals

# The source's placeholder values for an unanswered question.
BLANK_MARKERS = ("", "NA")
ITEM_SEPARATOR = ";"
LEFT_QUOTE, RIGHT_QUOTE = "‘", "’"


def is_blank(answer: Column | str) -> Column:
    """Return whether the answer is null, or is '' or 'NA' after trimming. Never returns null."""
    return coalesce(trim(answer), lit("")).isin(*BLANK_MARKERS)


def is_not_blank(answer: Column | str) -> Column:
    """Return the negation of `is_blank`."""
    return ~is_blank(answer)


def is_not_blank_sql(answer: str) -> str:
    """Return a SQL expression like `is_not_blank`, except that null input evaluates to null.

    It is much faster to plan when applied to many columns.
    """
    return f"trim({answer}) NOT IN ({literals(BLANK_MARKERS)})"


def null_if_blank(answer: Column | str) -> Column:
    """Return null if the answer is blank, otherwise the original untrimmed value."""
    value = col(answer) if isinstance(answer, str) else answer
    return when(is_not_blank(value), value)


def straighten_quotes(text: Column | str) -> Column:
    """Replace typographic single quotes with apostrophes, so that labels compare equal."""
    apostrophe = lit("'")
    return replace(
        replace(text, lit(LEFT_QUOTE), apostrophe), lit(RIGHT_QUOTE), apostrophe
    )


def fold_case(text: Column | str) -> Column:
    """Lowercase the text. An ASCII fast path avoids Unicode tables, which take seconds to load."""
    is_ascii = octet_length(text) == length(text)
    lowered_ascii = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lowered_ascii).otherwise(lower(text))


def items(answer: Column | str) -> Column:
    """Split a multi-select answer into an array of trimmed, non-empty items."""
    return array_remove(transform(split(answer, ITEM_SEPARATOR), lambda x: trim(x)), "")


def first_item(answer: Column | str) -> Column:
    """Return the trimmed text before the first separator."""
    return trim(substring_index(answer, ITEM_SEPARATOR, 1))


def has_item(answer: Column | str, label: str, qualified: bool = False) -> Column:
    """Return whether a multi-select answer contains the item `label`; false for null.

    If `qualified`, the item may have a suffix after a comma, as in 'Employed, whole week'.
    """
    terminator = rf" *+(?:{ITEM_SEPARATOR}|\z)" + ("|," if qualified else "")
    pattern = rf"(?:^|{ITEM_SEPARATOR}) *+\Q{label}\E(?:{terminator})"
    # Cheap string comparisons short-circuit the regex for most answers.
    is_match = contains(answer, lit(label)) & regexp_like(answer, lit(pattern))
    if qualified:
        is_match = startswith(answer, lit(f"{label},")) | is_match
    return coalesce(is_match, lit(False))


def strip_tags(html: Column | str) -> Column:
    """Replace each HTML tag with a space, leaving entities unchanged."""
    return regexp_replace(html, "<[^>]++>", " ")


def plain_wording(html: Column | str) -> Column:
    """Strip HTML tags, collapse whitespace to single spaces and trim the result."""
    return trim(regexp_replace(strip_tags(html), r"\s+", " "))
