"""Spark expressions for arrays and long texts that run in near-linear time in the row size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallylake.operators.reshape import unique_column_name

_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return let(numbers, scan)


def indices_where(
    values: Column, condition: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices of the elements that satisfy `condition(element, index)`."""
    return array_compact(transform(values, lambda x, i: when(condition(x, i), i)))


def split_into_runs(
    values: Column, starts_run: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays, starting a new one wherever `starts_run(prev, curr)` holds."""

    def split_at(array: Column, starts: Column) -> Column:
        def slice_run(start: Column, run_idx: Column) -> Column:
            end = coalesce(get(starts, run_idx + 1), size(array))
            return F.slice(array, start + 1, end - start)

        return transform(starts, slice_run)

    def build_runs(array: Column) -> Column:
        def is_start(element: Column, idx: Column) -> Column:
            return (idx == 0) | starts_run(get(array, idx - 1), element)

        return let(
            indices_where(array, is_start), lambda starts: split_at(array, starts)
        )

    return let(values, build_runs)


def group_overlapping_spans(spans: Column) -> Column:
    """Sort spans and group those that overlap. The first struct fields must be `start` and `end`.

    A span starts a new group if all earlier spans have ended. Sorting the end offsets separately
    reduces this check to a single comparison.
    """

    def build_groups(sorted_spans: Column) -> Column:
        paired = zip_with(
            sorted_spans,
            sort_array(sorted_spans["end"]),
            lambda span, end: F.struct(span.alias("span"), end.alias("nth_end")),
        )
        groups = split_into_runs(
            paired, lambda prev, curr: curr["span"]["start"] >= prev["nth_end"]
        )
        return transform(groups, lambda group: group["span"])

    return let(sort_array(spans), build_groups)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of `start`, `end` and `value`.

    Offsets are in code points and `end` is exclusive. The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        strides = zip_with(
            gaps.otherwise(matches), matches, lambda a, b: length(a) + length(b)
        )
        return zip_with(matches, prefix_sums(strides), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the n + 1 text segments before, between and after n sorted, disjoint spans.

    `substring` scans from the start of the string, so segments are extracted from short chunks to
    avoid rescanning the full text.
    """

    def extract_segment(chunks: Column, start: Column, end: Column) -> Column:
        first, last = (
            floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
        )
        joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)

    def build_segments(chunks: Column) -> Column:
        def get_segment_before(span_idx: Column) -> Column:
            start = zeroifnull(get(spans, span_idx - 1)["end"])
            end = coalesce(get(spans, span_idx)["start"], size(chunks) * _CHUNK_CHARS)
            return extract_segment(chunks, start, end)

        return transform(sequence(lit(0), size(spans)), get_segment_before)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return when(size(spans) == 0, F.array(text)).otherwise(let(chunks, build_segments))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, explode(F.array(struct)))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )
