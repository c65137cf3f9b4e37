"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Uses only native Spark expressions. Duplicates are detected on hashes, so a document's text is
shuffled only if it has lines to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallylake.llm.expressions import let, split_into_runs, with_struct_fields
from tallylake.operators.reshape import named, unique_column_name
from tallylake.operators.sparse_join import sparse_join
from tallylake.operators.versions import with_group_totals
from tallylake.runtime import materialise, scratch_scope


def _document() -> Column:
    """Build the document key, whose sort order decides which document keeps a duplicate window."""
    return struct(
        *named(unnamed="doc_id IS NULL", id="doc_id", digest="xxhash64(text)")
    )


def _hash_line_windows(width: int) -> Column:
    """Return a 128-bit hash and the first and last line numbers for each window in `text`."""

    def hash_line(line: Column, index: Column) -> Column:
        trimmed = btrim(line, lit(" \t\r\v\f"))
        return when(
            trimmed != "", struct(*named(number=index, digest=xxhash64(trimmed)))
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            digests = [lines[start + offset]["digest"] for offset in range(width)]
            hashes = named(high=xxhash64(*digests), low=xxhash64(lit(width), *digests))
            bounds = named(
                first=lines[start]["number"], last=lines[start + width - 1]["number"]
            )
            return struct(*hashes, *bounds)

        starts = sequence(lit(0), size(lines) - width)
        return when(size(lines) >= width, transform(starts, hash_window))

    return let(array_compact(transform(split("text", "\n"), hash_line)), build_windows)


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into ranges. Expects sorted, equal-width windows."""
    runs = split_into_runs(windows, lambda prev, curr: curr["first"] > prev["last"] + 1)
    return transform(
        runs,
        lambda run: struct(*named(first=run[0]["first"], last=array_max(run["last"]))),
    )


def _find_duplicate_ranges(docs: DataFrame, width: int) -> DataFrame:
    """Return merged duplicate line ranges per affected `document`, excluding first occurrences."""
    with scratch_scope(docs.sparkSession) as persist_result:
        keyed = docs.select(_document().alias("document"), "text")
        windows = materialise(
            keyed.select("document", inline(_hash_line_windows(width)))
        )
        repeated_windows = with_group_totals(
            windows,
            key=["high", "low"],
            totals=named(
                earliest="min(struct(document, first))", occurrences="count(*)"
            ),
            spread_by=["document", "first"],
            having="occurrences > 1",
        )
        duplicates = repeated_windows.filter("struct(document, first) > earliest")
        covered = sort_array(collect_set(struct("first", "last"))).alias("covered")
        per_document = duplicates.groupBy("document").agg(covered)
        return persist_result(
            per_document.select(
                "document", _merge_windows(col("covered")).alias("ranges")
            )
        )


def _remove_line_ranges(ranges: Column) -> Column:
    def drop_lines(lines: Column) -> Column:
        drop_indices = flatten(
            transform(ranges, lambda r: sequence(r["first"], r["last"]))
        )
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda index: lines[index]), "\n")

    return when(ranges.isNull(), col("text")).otherwise(
        let(split("text", "\n"), drop_lines)
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from `text` every window of lines that already occurred earlier in the corpus.

    A window is `window` consecutive non-blank lines, compared after trimming whitespace. Blank
    lines inside a duplicate window are removed too. Occurrences are ordered by `doc_id` (nulls
    last), then by text hash for different texts that share an id, then by line number.

    All rows and other columns are preserved. Adds `n_lines` (before removal), `n_lines_removed` and
    `removed_lines` (zero-based inclusive ranges), overwriting existing columns with those names.
    Texts that are null, empty or shorter than a window are unchanged; a fully duplicated text
    becomes empty. Rows with the same id and text count as one document and get the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    join_key = unique_column_name(docs, "_document")
    ranges_col = unique_column_name(docs, "_ranges")
    duplicates = _find_duplicate_ranges(docs, window).toDF(join_key, ranges_col)
    joined = sparse_join(
        docs.withColumn(join_key, _document()), duplicates, join_key, "left"
    )
    ranges = coalesce(
        col(ranges_col), array().cast(duplicates.schema[ranges_col].dataType)
    )
    zero = lit(0).cast("long")
    output_cols = named(
        text=_remove_line_ranges(col(ranges_col)),
        n_lines=when(col("text") != "", size(split("text", "\n"))).otherwise(zero),
        n_lines_removed=aggregate(
            ranges, zero, lambda acc, r: acc + r["last"] - r["first"] + 1
        ),
        removed_lines=ranges,
    )
    return with_struct_fields(joined, struct(*output_cols)).drop(join_key, ranges_col)
