"""Frequency tables: DataFrames in which each row represents `frequency` identical rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallylake.operators.reshape import named


def with_unit_frequency(df: DataFrame) -> DataFrame:
    """Convert `df` to a frequency table, without a shuffle, by adding a `frequency` of 1."""
    return df.selectExpr("*", "1L AS frequency")


def sum_frequencies(df: DataFrame) -> DataFrame:
    """Sum `frequency` for each distinct combination of the other columns."""
    return df.groupBy(*df.drop("frequency").columns).agg(
        *named(frequency="sum(frequency)")
    )


def conditional_frequency_sums(**conditions: Column | str) -> list[Column]:
    """Build one aggregate per keyword that sums `frequency` over rows matching its condition."""

    def sum_frequency_if(condition: Column | str) -> Column:
        predicate = expr(condition) if isinstance(condition, str) else condition
        return F.sum(when(predicate, col("frequency")).otherwise(0))

    return [
        sum_frequency_if(condition).alias(name)
        for name, condition in conditions.items()
    ]
