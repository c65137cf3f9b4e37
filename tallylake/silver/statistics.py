"""Build the two Silver tables of official statistics from the latest valid parsed cells."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from tallylake import codebook
from tallylake.functions.figures import precision_band
from tallylake.functions.sqltext import literals
from tallylake.operators.reshape import named
from tallylake.operators.versions import latest_per_key
from tallylake.silver.cells import CELL_ORDER


@cache
def _telework_columns() -> list[Column]:
    cell_cols = {
        measure: f"{measure}_cell" for measure in codebook.TELEWORK_MEASURES.values()
    }
    is_national = f"territory_code = '{codebook.NATION_CODE}'"
    measure_exprs = {}
    for measure, cell_col in cell_cols.items():
        measure_exprs[measure] = f"{cell_col}.amount"
        measure_exprs[f"{measure}_sign"] = f"{cell_col}.cell_sign"
        if measure.endswith("_cv"):
            measure_exprs[f"{measure}_band"] = precision_band(col(f"{cell_col}.amount"))
    return named(
        territory_code="territory_code",
        mode_code="category_code",
        geo_level=f"IF({is_national}, 'country', 'territory')",
        territory_name=least(
            *(f"{cell_col}.territory_name" for cell_col in cell_cols.values())
        ),
        mode_name=least(
            *(f"{cell_col}.category_name" for cell_col in cell_cols.values())
        ),
        ref_year=lit(codebook.TELEWORK_YEAR),
        **measure_exprs,
        reliable=f"{cell_cols['share_cv']}.amount <= {codebook.RELIABLE_CV}",
        available=f"{is_national} OR category_code NOT IN ({literals(codebook.NATION_ONLY_MODES)})",
    )


def build_telework(cells: DataFrame) -> DataFrame:
    """Build one row per area and mode, with the four measures, their symbols and precision bands.

    Deduplicating cells and pivoting the variables share a single shuffle with partial aggregation.
    """
    version_struct = f"struct({', '.join(CELL_ORDER)}, amount, cell_sign, territory_name, category_name)"
    latest_cell_exprs = {
        f"{measure}_cell": f"max({version_struct}) FILTER (WHERE variable_code = '{variable}')"
        for variable, measure in codebook.TELEWORK_MEASURES.items()
    }
    return (
        cells.filter("fault IS NULL")
        .groupBy("territory_code", "category_code")
        .agg(*named(**latest_cell_exprs))
        .select(*_telework_columns())
    )


def telework_cells(telework: DataFrame) -> DataFrame:
    """Unpivot the telework table to one row per source cell."""
    measures = codebook.TELEWORK_MEASURES.values()
    presence_sql = ", ".join(
        f"{name} IS NOT NULL OR {name}_sign IS NOT NULL" for name in measures
    )
    return telework.selectExpr(f"explode(array({presence_sql})) AS present").filter(
        "present"
    )


def build_occupation(cells: DataFrame) -> DataFrame:
    """Build one row per territory, quarter and activity, with worker counts in thousands."""
    valid_cells = cells.filter("fault IS NULL")
    key_cols = ("territory_code", "period_code", "category_code")
    return latest_per_key(valid_cells, key_cols, CELL_ORDER).selectExpr(
        "territory_code",
        "period_code",
        "category_code AS activity_code",
        "territory_name",
        "category_name AS activity_name",
        "try_cast(left(period_code, 4) AS INT) AS ref_year",
        "try_cast(right(period_code, 2) AS INT) AS ref_quarter",
        f"category_code = '{codebook.TECH_PROXY}' AS tech_proxy",
        "amount AS persons_k",
        "cell_sign AS persons_k_sign",
    )
