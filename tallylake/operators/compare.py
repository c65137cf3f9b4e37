"""Row-level and fingerprint comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import AtomicType

from tallylake.functions.sqltext import identifier
from tallylake.operators.reshape import named, union_labelled


def count_row_occurrences(
    old_df: DataFrame, new_df: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count the occurrences of each distinct row in both versions, as `_in_old` and `_in_new`.

    The comparison is null-safe. One pre-aggregated shuffle covers both directions, whereas two
    `exceptAll` calls would read and shuffle each side twice. If `by` is given, rows are grouped
    by those expressions instead, and no other input columns are shuffled or returned.
    """
    combined_df = union_labelled("_side", {"old": old_df, "new": new_df})
    count_aggs = named(
        _in_old="count_if(_side = 'old')", _in_new="count_if(_side = 'new')"
    )
    return combined_df.groupBy(*(by or map(identifier, new_df.columns))).agg(
        *count_aggs
    )


def _null_safe_hash_inputs(columns: Sequence[str]) -> str:
    """Add null flags so ('a', null) and (null, 'a') hash differently; Spark's hash skips nulls."""
    return ", ".join(f"isnull({name}), {name}" for name in map(identifier, columns))


def _row_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({_null_safe_hash_inputs(sorted(columns))})"


def _row_digest(df: DataFrame) -> list[Column | str]:
    """Build a 128-bit row digest: `_hash` plus a hash with a different seed and column order.

    Arrays and structs are also included as is, because the hash ignores nulls and element
    boundaries inside them.
    """
    second_hash = f"xxhash64('second', {_null_safe_hash_inputs(sorted(df.columns, reverse=True))})"
    nested_cols = (
        identifier(f.name) for f in df.schema if not isinstance(f.dataType, AtomicType)
    )
    return [*named(_hash=_row_hash(df.columns), _second_hash=second_hash), *nested_cols]


def fingerprint(
    columns: Sequence[str], frequency: str = "1", hash_col: str | None = None
) -> str:
    """Build a SQL aggregate for a content digest that is independent of row order and file layout.

    Row hashes are summed exactly, so duplicate rows affect the result. `hash_col` optionally names
    a column with the precomputed row hash of `columns`.
    """
    hash_sum = (
        f"sum(CAST({hash_col or _row_hash(columns)} AS DECIMAL(19, 0)) * {frequency})"
    )
    return f"sha2(concat(coalesce(sum({frequency}), 0), ':', coalesce({hash_sum}, 0)), 256)"


def compare_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row with each version's total and unmatched row counts, and the new fingerprint.

    All rows are compared in both directions by their 128-bit digest, to avoid shuffling full
    rows. Only half of the digest's bits contribute to the fingerprint.
    """
    old_fingerprint, new_fingerprint = (
        fingerprint(new_df.columns, n, "_hash") for n in ("_in_old", "_in_new")
    )
    count_exprs = {
        "rows_first": "_in_old",
        "rows_second": "_in_new",
        "only_first": "greatest(_in_old - _in_new, 0)",
        "only_second": "greatest(_in_new - _in_old, 0)",
    }
    return count_row_occurrences(old_df, new_df, by=_row_digest(new_df)).agg(
        *named(
            **{name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()}
        ),
        *named(
            same_fingerprint=f"{old_fingerprint} = {new_fingerprint}",
            fingerprint=new_fingerprint,
        ),
    )
