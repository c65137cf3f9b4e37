"""Export the answers as CSV reports sorted for presentation."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tallylake.codebook import ARRANGEMENTS, NATION_CODE, VINTAGES
from tallylake.functions.sqltext import literals
from tallylake.operators.reshape import named, union_labelled
from tallylake.runtime import materialise, run_concurrently
from tallylake.storage.exports import export_csv, read_csv_export
from tallylake.storage.lakehouse import Lakehouse


class SortOrder(NamedTuple):
    """SQL sort expressions (ascending, nulls last) and the key columns used as a tie-breaker."""

    first_by: Sequence[str]
    key: Sequence[str]


_ARRANGEMENT_ORDER = f"array_position(array({literals(ARRANGEMENTS)}), arrangement)"
_NATION_FIRST = f"territory_code <> '{NATION_CODE}'"

REPORT_SORT_ORDERS = {
    "arrangement_trend": SortOrder(
        ("base <> 'working'", "vintage", _ARRANGEMENT_ORDER),
        ("vintage", "base", "arrangement"),
    ),
    "remote_by_employment_tie": SortOrder((), ("vintage", "scenario", "tie")),
    "arrangement_by_company_size": SortOrder(
        ("vintage", "size_band", _ARRANGEMENT_ORDER),
        ("vintage", "size_band", "arrangement"),
    ),
    "home_vs_rest": SortOrder(
        ("vintage", "place", _ARRANGEMENT_ORDER), ("vintage", "place", "arrangement")
    ),
    "remote_by_profile": SortOrder((), ("vintage", "dev_role", "experience_band")),
    "remote_role_ranking": SortOrder(
        (f"span <> '{VINTAGES[-1]}'", "share_rank"), ("span", "dev_role")
    ),
    "remote_by_experience": SortOrder(
        ("vintage", "band_order"), ("vintage", "experience_band")
    ),
    "satisfaction_by_arrangement": SortOrder(
        ("vintage", _ARRANGEMENT_ORDER), ("vintage", "arrangement")
    ),
    "telework_by_territory": SortOrder(
        ("mode_code", _NATION_FIRST, "-share_pct"), ("territory_code", "mode_code")
    ),
    "tech_employment_growth": SortOrder(
        (), ("territory_code", "ref_year", "ref_quarter")
    ),
    "tech_employment_latest": SortOrder(("-persons_k",), ("territory_code",)),
    "market_scenarios": SortOrder(
        (_NATION_FIRST, "scenario", "-round(estimate_k, 6)"),
        ("scenario", "method", "territory_code"),
    ),
}


def export_reports(lake: Lakehouse, reports: dict[str, DataFrame]) -> None:
    """Export each report as CSV. Reading its files in name order yields the rows in sort order."""

    def export_report(name: str) -> None:
        sort_exprs, key_cols = REPORT_SORT_ORDERS[name]
        sort_cols = (F.expr(expr).asc_nulls_last() for expr in (*sort_exprs, *key_cols))
        export_csv(lake, name, reports[name].orderBy(*sort_cols))

    run_concurrently(lake.spark, [partial(export_report, name) for name in reports])


def read_exported_row_numbers(
    lake: Lakehouse, reports: dict[str, DataFrame]
) -> DataFrame:
    """Read the CSV exports and return each record's `report`, `row_no` and `row_key`.

    Records are numbered within each file, then offset by the row count of the preceding files.
    """

    def read_records(name: str) -> DataFrame:
        key_exprs = (
            f"coalesce(string({column}), '')" for column in REPORT_SORT_ORDERS[name].key
        )
        return read_csv_export(lake, name, reports[name]).selectExpr(
            "_metadata.file_name AS file",
            "monotonically_increasing_id() AS as_read",
            f"concat_ws('|', {', '.join(key_exprs)}) AS row_key",
        )

    records = materialise(
        union_labelled("report", {name: read_records(name) for name in reports})
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("report").orderBy("file"))
    rows_per_file = records.groupBy("report", "file").count()
    file_offsets = rows_per_file.withColumn("before", cumulative_count - col("count"))
    file_row_no = row_number().over(
        Window.partitionBy("report", "file").orderBy("as_read")
    )
    with_offsets = records.join(file_offsets, ["report", "file"])
    return with_offsets.select(
        "report", *named(row_no=col("before") + file_row_no), "row_key"
    )
