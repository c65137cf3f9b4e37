"""Declarative table constraints, validated by query because Parquet tables don't enforce them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from tallylake.operators.reshape import named, union_all


@dataclass(frozen=True)
class Rules:
    """Constraints that every version of a table must satisfy.

    `checks` maps a name to a SQL predicate. As with a SQL CHECK constraint, a predicate that
    evaluates to null passes. The `unique` constraint treats nulls as equal unless `nulls_repeat`
    is False, in which case keys containing a null never count as duplicates.
    """

    not_null: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: Sequence[str] = ()
    nulls_repeat: bool = True

    def __bool__(self) -> bool:
        return bool(self.not_null or self.checks or self.unique)

    @property
    def predicates(self) -> dict[str, str]:
        """All row-level rules as SQL predicates, keyed by name."""
        not_null_checks = {
            f"{name}_not_null": f"{name} IS NOT NULL" for name in self.not_null
        }
        return not_null_checks | dict(self.checks)

    def violation_counts(self) -> list[Column]:
        """Build one aggregate per row-level rule that counts the rows violating it."""
        return named(
            **{
                name: f"count_if(NOT ({rule}))"
                for name, rule in self.predicates.items()
            }
        )


def count_violations(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Return `row_count`, each rule's violation count and `repeated_keys` for each group.

    All row-level rules are evaluated in one map-side aggregate. To find duplicate keys, only the
    key columns are shuffled, after pre-aggregation.
    """
    counts_df = df.groupBy(*by).agg(
        *named(row_count="count(*)"), *rules.violation_counts()
    )
    if not rules.unique:
        return counts_df
    keyed_df = df if rules.nulls_repeat else df.dropna(subset=list(rules.unique))
    duplicate_counts_df = (
        keyed_df.groupBy(*by, *rules.unique)
        .agg(*named(_copies="count(*)"))
        .groupBy(*by)
        .agg(*named(repeated_keys="count_if(_copies > 1)"))
    )
    count_cols = ("row_count", *rules.predicates, "repeated_keys")
    totals = {name: f"coalesce(sum({name}), 0)" for name in count_cols}
    return (
        union_all([counts_df, duplicate_counts_df]).groupBy(*by).agg(*named(**totals))
    )
