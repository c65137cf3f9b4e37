"""Helpers for building columns and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tallylake.functions.sqltext import identifier, literal, literals


def named(**expressions: Column | str) -> list[Column]:
    """Alias each expression with its keyword. Strings are parsed as SQL expressions."""
    return [
        (
            F.expr(f"{expr} AS {identifier(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in expressions.items()
    ]


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name that doesn't collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while wanted.lower() in existing_names:
        wanted += "_"
    return wanted


def conditional_counts(**conditions: Column | str) -> list[Column]:
    """Build one aggregate per keyword that counts the rows matching its condition."""
    return [
        count_if(F.expr(condition) if isinstance(condition, str) else condition).alias(
            name
        )
        for name, condition in conditions.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    labelled_dfs = (
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )
    return union_all(labelled_dfs)


def explode_literals(values: Iterable[str | int]) -> Column:
    """Explode a list of literals into one row per value, without a join."""
    return F.expr(f"explode(array({literals(values)}))")


def melt(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `column_name` and `value_col`."""
    pairs = ", ".join(f"{literal(name)}, {identifier(name)}" for name in columns)
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {pairs}) AS (column_name, {value_col})"
    )


def column_name_at(index_expr: str, columns: Iterable[str]) -> Column:
    """Look up a name in `columns` by zero-based index, aliased as `column_name`."""
    return F.expr(f"array({literals(columns)})[{index_expr}] AS column_name")


def run_sql(build_query: Callable[..., str], **inputs: DataFrame) -> DataFrame:
    """Run SQL on DataFrames. `build_query` takes their relation names and returns the query."""
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(build_query(**{name: f"{{{name}}}" for name in inputs}), **inputs)
