"""Integrity checks for dimension keys and for missing, duplicate or orphaned fact rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallylake.codebook import NOT_INFORMED_KEY, UNKNOWN_KEY
from tallylake.gold.tables import NATURAL_KEYS
from tallylake.operators.reshape import named, union_all, union_labelled
from tallylake.storage.table import Table


def audit_dimensions(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows, special members and duplicate keys per dimension; flag valid ones as `sound`.

    A duplicate surrogate key without a duplicate natural key indicates a hash collision.
    """
    members = {
        table.name: df.selectExpr(
            f"bigint({table.primary_key[0]}) AS key",
            f"to_json(struct({', '.join(NATURAL_KEYS[table])})) AS natural_key",
        )
        for table, df in dimensions.items()
    }
    regular_only = "FILTER (WHERE key >= 0)"
    counts = named(
        row_count="count(*)",
        unknown_members=f"count_if(key = {UNKNOWN_KEY})",
        not_informed_members=f"count_if(key = {NOT_INFORMED_KEY})",
        repeated_natural_keys=f"count(*) {regular_only} - count(DISTINCT natural_key) {regular_only}",
        # count(DISTINCT) ignores nulls, so null keys are also reported as duplicates.
        repeated_surrogate_keys="count(*) - count(DISTINCT key)",
    )
    is_valid = (
        "unknown_members = 1 AND repeated_natural_keys + repeated_surrogate_keys = 0"
    )
    audit = union_labelled("dimension", members).groupBy("dimension").agg(*counts)
    return audit.selectExpr("*", f"{is_valid} AS sound")


def audit_fact(table: Table, fact: DataFrame, source: DataFrame) -> DataFrame:
    """Return one row with the fact and Silver source row counts and the key violation counts."""
    has_unknown_key = " OR ".join(
        f"{key} = {UNKNOWN_KEY}" for key in table.foreign_keys
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in table.foreign_keys)
    fact_counts = fact.selectExpr(
        "count(*) AS fact_rows",
        f"count_if({has_unknown_key}) AS unknown_key_rows",
        f"count_if({has_null_key}) AS null_key_rows",
        f"count(*) - count(DISTINCT struct({', '.join(table.primary_key)})) AS repeated_key_rows",
    )
    counts = union_all([source.selectExpr("count(*) AS silver_rows"), fact_counts])
    return counts.selectExpr(*(f"max({name}) AS {name}" for name in counts.columns))
