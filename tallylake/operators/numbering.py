"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tallylake.operators.reshape import named
from tallylake.runtime import materialise


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add `before`, the sum of `weight` over preceding rows in the group, and the group's `total`.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    evenly regardless of key skew, and each partition's offset comes from one subtotal per group
    and partition. The `by` columns must be non-null, and `order_by` must be unique within each
    group. `df` is read twice.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialise(partitioned_df)
    row_weight = expr(weight)
    group_window = Window.partitionBy(*by)
    range_window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    offset_cols = named(
        _start=F.sum("_size").over(group_window.orderBy("_range")) - col("_size"),
        total=F.sum("_size").over(group_window),
    )
    subtotals_df = partitioned_df.groupBy(*by, "_range").agg(
        F.sum(row_weight).alias("_size")
    )
    prefix_sum = named(
        before=col("_start") + F.sum(row_weight).over(range_window) - row_weight
    )
    joined_df = partitioned_df.join(
        subtotals_df.select(*by, "_range", *offset_cols), [*by, "_range"]
    )
    return joined_df.select(*df.columns, *prefix_sum, "total")
