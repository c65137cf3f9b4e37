"""Model input cells: respondent counts aggregated by factor combination."""

from pyspark.sql import DataFrame, Row

from tallylake.answers.populations import COUNTRY_GROUP
from tallylake.answers.remote_rates import count_remote_workers
from tallylake.codebook import EXPERIENCE_BANDS, VINTAGES
from tallylake.operators.reshape import named
from tallylake.runtime import collect_bounded

EMPLOYMENT_TYPES = ("Employee", "Self-employed", "Both")
COUNTRY_GROUPS = ("Rest", "Home")
MAX_CELLS = (
    len(VINTAGES) * len(EMPLOYMENT_TYPES) * len(COUNTRY_GROUPS) * len(EXPERIENCE_BANDS)
)

_EMPLOYMENT_TYPE_SQL = """CASE WHEN employee AND self_employed THEN 'Both'
               WHEN employee THEN 'Employee'
               ELSE 'Self-employed' END"""


def build_model_cells(respondents: DataFrame) -> DataFrame:
    """Count workers (`n`) and remote workers (`remote`) per observed factor combination.

    The factors are vintage, employment type (`tie`), country group (`place`) and experience band.
    """
    complete_cases = respondents.filter(
        "country IS NOT NULL AND experience_band IS NOT NULL"
    )
    cells = count_remote_workers(
        complete_cases,
        "vintage",
        *named(tie=_EMPLOYMENT_TYPE_SQL, place=COUNTRY_GROUP),
        "experience_band"
    )
    return cells.withColumnRenamed("n_comparable", "n")


def collect_cells(respondents: DataFrame) -> list[Row]:
    """Collect the cells to the driver in sorted order so that fits are exactly reproducible."""
    return sorted(
        collect_bounded(build_model_cells(respondents), MAX_CELLS, "model cells")
    )
