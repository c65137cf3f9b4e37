"""Deduplication of versioned records with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, explode, expr, row_number

from tallylake.operators.reshape import named

# One salt per bit of a bigint, so a group's salts can be aggregated into a single bitmask.
NUM_SALTS = 64


def get_salt_count(spark: SparkSession) -> int:
    """Return a salt count large enough to spread the hottest key evenly across shuffle tasks."""
    return max(NUM_SALTS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to `order_by`.

    Spark plans `row_number() = 1` as a group limit that also runs before the shuffle, so each
    input partition emits one row per key, even for hot keys. Unlike an aggregate over a struct,
    the window allows column pruning at the scan. List the most selective key column first,
    because the sort uses it for prefix comparison.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_recency", row_number().over(window))
    return ranked_df.filter("_recency = 1").drop("_recency")


def latest_per_key_sql(
    relation: str, key: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build the SQL equivalent of `latest_per_key` over `relation`, for use in view definitions."""
    window_sql = (
        f"PARTITION BY {', '.join(key)} ORDER BY {' DESC, '.join(order_by)} DESC"
    )
    ranked_sql = (
        f"SELECT *, row_number() OVER ({window_sql}) AS _recency FROM {relation}"
    )
    return f"SELECT * EXCEPT (_recency) FROM ({ranked_sql}) WHERE _recency = 1"


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    totals: Sequence[Column],
    spread_by: Sequence[str],
    where: str = "true",
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, without shuffling a whole group to one task.

    Rows are salted by a hash of the `spread_by` expressions. The totals are pre-aggregated,
    replicated only to the salts their group uses, and joined back on key and salt. Rows with a
    null key, and rows in groups that fail `having`, get null totals. Only rows matching `where`
    are aggregated; they must include at least one row for each `spread_by` value in the group.
    """
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(hash({', '.join(spread_by)}), {NUM_SALTS})")
    )
    salts_used = (
        f"filter(sequence(0, {NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    totals_df = (
        salted_df.filter(where)
        .groupBy(*key)
        .agg(*totals, *named(_salts="bit_or(shiftleft(1L, _salt))"))
        .filter(having)
        .withColumn("_salt", explode(expr(salts_used)))
    )
    return salted_df.join(totals_df, [*key, "_salt"], "left").drop("_salt", "_salts")


def flag_superseded(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], competing: str = "true"
) -> DataFrame:
    """Add a `superseded` flag marking rows whose key has a later version by `order_by`.

    Only rows matching `competing` are compared. Only keys with multiple versions take part in
    the join, and these are typically a small fraction of all keys.
    """
    version = f"IF({competing}, struct({', '.join(order_by)}), NULL)"
    totals = named(_newest=f"max({version})", _versions=f"count_if({competing})")
    versions_df = with_group_totals(
        df, key, totals, spread_by=order_by, having="_versions > 1"
    )
    is_superseded = expr(f"coalesce({version} < _newest, false)")
    return versions_df.withColumn("superseded", is_superseded).drop(
        "_newest", "_versions"
    )
