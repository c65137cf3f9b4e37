"""Exact quantiles, ranks and outlier fences, computed without sorting a whole group in one task.

Spark's `percentile` holds all of a group's values in one task's memory, and `rank` sorts them in
one task. These operators instead count the values and assign them to narrow, order-preserving
buckets. Running totals of the bucket sizes give each bucket's offset, so only the distinct values
within a bucket, which differ by at most 0.025%, are sorted together. The number of buckets is
bounded by the range of a double, not by the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, pmod

from tallylake.functions.sqltext import literal, literals
from tallylake.operators.reshape import named, run_sql
from tallylake.operators.versions import NUM_SALTS
from tallylake.runtime import broadcast_if_small, materialise

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# The rank error of an approximate quantile is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000

_BUCKETS_PER_LOG_UNIT = 4096
# Shifts the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 746


def _bucket_sql(value_col: str) -> str:
    magnitude = (
        f"floor((ln(abs({value_col})) + {_LOG_OFFSET}) * {_BUCKETS_PER_LOG_UNIT})"
    )
    return f"coalesce(bigint(signum({value_col})) * {magnitude}, 0)"


def quantiles_sql(
    relation: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> str:
    """Build SQL for exact quantiles, linearly interpolated at position p * (n - 1).

    `relation` must have the `by` columns, a finite non-null `value` and its `frequency`.
    The result has one row per group, with one column per entry in `probabilities`.
    """
    group_by = ", ".join(by)
    positions = {
        name: f"{literal(p)} * (total - 1)" for name, p in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"(start <= ceil({pos}) AND floor({pos}) < start + size)"
        for pos in positions.values()
    )

    def interpolate(pos: str) -> str:
        lower = f"min(value) FILTER (WHERE through > floor({pos}))"
        upper = f"min(value) FILTER (WHERE through > ceil({pos}))"
        return f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))"

    quantiles = ", ".join(
        f"{interpolate(pos)} AS {name}" for name, pos in positions.items()
    )
    return f"""
        WITH bucketed AS (
            SELECT {group_by}, value, frequency, {_bucket_sql("value")} AS bucket FROM {relation}
        ),
        buckets AS (
            SELECT {group_by}, bucket, size,
                   sum(size) OVER (PARTITION BY {group_by} ORDER BY bucket) - size AS start,
                   sum(size) OVER (PARTITION BY {group_by}) AS total
            FROM (SELECT {group_by}, bucket, sum(frequency) AS size FROM bucketed GROUP BY ALL)
        ),
        candidates AS (
            SELECT v.*, start, total
            FROM bucketed v
            JOIN buckets b ON {" AND ".join(f"v.{c} <=> b.{c}" for c in (*by, "bucket"))}
            WHERE {contains_quantile}
        ),
        placed AS (
            SELECT {group_by}, value, total,
                   start + sum(frequency) OVER (PARTITION BY {group_by}, bucket ORDER BY value)
                       AS through
            FROM candidates
        )
        SELECT {group_by}, {quantiles}
        FROM placed
        GROUP BY {group_by}"""


def value_counts(
    df: DataFrame, by: Sequence[str], value_expr: str = "value", count: str = "count(*)"
) -> DataFrame:
    """Return each group's distinct values as `value`, with the `count` aggregate as `frequency`."""
    return df.groupBy(*by, *named(value=value_expr)).agg(*named(frequency=count))


def smallest_values(
    df: DataFrame, by: Sequence[str], count: int, output_col: str
) -> DataFrame:
    """Collect the `count` smallest non-null values of each group into a sorted array.

    `value` must be distinct within each group. Spark also applies the limit before the shuffle,
    so no task receives all of a group's values.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(asc_nulls_last("value"))
    )
    smallest_df = df.withColumn("_place", row_number).filter(f"_place <= {count}")
    return smallest_df.groupBy(*by).agg(
        *named(**{output_col: "sort_array(collect_list(value))"})
    )


def exact_quantiles(
    counts_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact interpolated quantiles per group from `value_counts` with no null values."""
    return run_sql(
        lambda counts: quantiles_sql(counts, by, probabilities), counts=counts_df
    )


def approximate_quantiles(
    value_expr: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build approximate quantile aggregates that share one sketch and return observed values."""
    sketch = f"percentile_approx({value_expr}, array({literals(probabilities.values())}), {SKETCH_ACCURACY})"
    return named(
        **{name: f"{sketch}[{index}]" for index, name in enumerate(probabilities)}
    )


def count_outliers(
    counts_df: DataFrame, quartiles_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return `n`, the quartiles, Tukey's fences and the outlier count for each group.

    The quartiles are materialised first so that their size is known and their values are stable:
    a sketch recomputed after an executor failure may give slightly different results.
    """
    fences_df = materialise(quartiles_df).selectExpr(
        *by,
        "q1",
        "q3",
        f"q1 - {literal(IQR_MULTIPLIER)} * (q3 - q1) AS fence_low",
        f"q3 + {literal(IQR_MULTIPLIER)} * (q3 - q1) AS fence_high",
    )
    outlier_count = "sum(IF(value < fence_low OR value > fence_high, frequency, 0))"
    return (
        counts_df.join(broadcast_if_small(fences_df), list(by))
        .groupBy(*fences_df.columns)
        .agg(*named(n="sum(frequency)", outliers=outlier_count))
        .select(*by, "n", "q1", "q3", "fence_low", "fence_high", "outliers")
    )


def with_rank(
    df: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a larger `value_col`.

    Null values get a null rank. Rows are salted so that ties and nulls don't cause skew when the
    ranks are joined back. `df` is read three times, so materialise it first if it is expensive.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(NUM_SALTS)))
    counts_df = value_counts(
        salted_df.filter(f"{value_col} IS NOT NULL"), [*by, "_salt"], value_col
    )
    counts_df = counts_df.withColumn("bucket", expr(_bucket_sql("value")))
    group_window = Window.partitionBy(*by).orderBy(desc("bucket"))
    bucket_window = Window.partitionBy(*by, "bucket").orderBy(desc("value"))
    offsets_df = (
        counts_df.groupBy(*by, "bucket")
        .agg(*named(size="sum(frequency)"))
        .withColumn("start", F.sum("size").over(group_window) - col("size"))
    )
    tie_count = F.sum("frequency").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    rank_expr = col("start") + F.sum("frequency").over(bucket_window) - tie_count + 1
    ranks_df = counts_df.join(offsets_df, [*by, "bucket"]).select(
        *by, "_salt", *named(**{value_col: "value", rank_col: rank_expr.cast("int")})
    )
    return salted_df.join(ranks_df, [*by, value_col, "_salt"], "left").select(
        *df.columns, rank_col
    )
