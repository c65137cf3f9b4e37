"""Silver table definitions and a single accessor for reading them."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallylake import codebook
from tallylake.functions.sqltext import literals
from tallylake.operators.rules import Rules
from tallylake.silver.cells import (
    OCCUPATION_DATA,
    TELEWORK_DATA,
    Dataset,
    parse_cells,
    filter_records_by_codes,
    find_excluded_cells,
)
from tallylake.silver.crosswalk import build_crosswalk
from tallylake.silver.questions import build_question_grid
from tallylake.silver.respondents import build_respondents
from tallylake.silver.statistics import build_occupation, build_telework
from tallylake.sources.raw import RawTables
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import Table

KNOWN_VINTAGE = f"vintage IN ({literals(codebook.VINTAGES)})"
KNOWN_ARRANGEMENT = f"arrangement IN ({literals(codebook.ARRANGEMENTS)})"

# Range checks, which also apply to the downstream fact tables.
RESPONDENT_RANGES = {
    "years_range": f"years_coding BETWEEN 0 AND {codebook.MAX_YEARS}",
    "pay_range": "pay >= 0",
    "satisfaction_range": "satisfaction BETWEEN {} AND {}".format(
        *codebook.SATISFACTION_SCALE
    ),
}
OCCUPATION_RANGES = {"persons_range": "persons_k >= 0"}
TELEWORK_RANGES = OCCUPATION_RANGES | {
    "share_range": "share_pct BETWEEN 0 AND 100",
    "cv_range": "persons_cv >= 0 AND share_cv >= 0",
}


def _silver_table(
    name: str, key: Sequence[str], required: Sequence[str], checks: Mapping[str, str]
) -> Table:
    return Table(
        "silver", name, key, Rules(not_null=required, checks=checks, unique=key)
    )


CROSSWALK = _silver_table(
    "crosswalk_load",
    key=("vintage", "source_label"),
    required=("vintage", "arrangement", "in_series"),
    checks={"known_vintage": KNOWN_VINTAGE, "known_arrangement": KNOWN_ARRANGEMENT},
)
RESPONDENTS = _silver_table(
    "silver_respondents",
    key=("vintage", "response_id"),
    required=(
        "vintage",
        "response_id",
        "working",
        "arrangement",
        "comparable",
        "pay_outlier",
    ),
    checks={"known_vintage": KNOWN_VINTAGE, "known_arrangement": KNOWN_ARRANGEMENT}
    | RESPONDENT_RANGES,
)
QUESTION_GRID = _silver_table(
    "silver_question_grid",
    key=("vintage", "qname"),
    required=("vintage", "qname", "asked"),
    checks={"known_vintage": KNOWN_VINTAGE},
)
TELEWORK = _silver_table(
    "silver_telework",
    key=("territory_code", "mode_code"),
    required=("territory_code", "mode_code", "geo_level", "ref_year", "available"),
    checks=TELEWORK_RANGES,
)
OCCUPATION = _silver_table(
    "silver_occupation",
    key=("territory_code", "period_code", "activity_code"),
    required=(
        "territory_code",
        "period_code",
        "activity_code",
        "ref_year",
        "ref_quarter",
    ),
    checks={"quarter_range": "ref_quarter BETWEEN 1 AND 4"} | OCCUPATION_RANGES,
)

STAR_SOURCES = (RESPONDENTS, OCCUPATION, TELEWORK, CROSSWALK)
SILVER_TABLES = (*STAR_SOURCES, QUESTION_GRID)

# Rows excluded from the tables above, with the reason for exclusion.
CROSSWALK_REJECTS = Table("silver", "crosswalk_rejects")
QUARANTINE = Table("silver", "survey_quarantine", primary_key=("record_id",))
TELEWORK_EXCLUDED = Table("silver", "telework_set_aside", ("extract_id", "record_no"))
OCCUPATION_EXCLUDED = Table(
    "silver", "occupation_set_aside", ("extract_id", "record_no")
)
EXCLUDED_CELL_TABLES = {
    TELEWORK_DATA: TELEWORK_EXCLUDED,
    OCCUPATION_DATA: OCCUPATION_EXCLUDED,
}


class Silver:
    """Accessor that reads Silver tables from `lake` if given, or derives them from raw tables.

    Derived tables are evaluated lazily, so queries benefit from column pruning on the raw data.
    """

    def __init__(self, raw: RawTables, lake: Lakehouse | None = None):
        self.raw = raw
        self._lake = lake

    @classmethod
    def derive(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(RawTables(spark, data_dir))

    def _table(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        return derive() if self._lake is None else self._lake.read(table)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._table(
            CROSSWALK, lambda: build_crosswalk(self.raw.arrangement_crosswalk)
        )

    @cached_property
    def respondents(self) -> DataFrame:
        responses = self.raw.survey_responses
        return self._table(
            RESPONDENTS, lambda: build_respondents(responses, self.crosswalk)
        )

    @cached_property
    def question_grid(self) -> DataFrame:
        return self._table(
            QUESTION_GRID, lambda: build_question_grid(self.raw.survey_questions)
        )

    @cached_property
    def telework(self) -> DataFrame:
        return self._table(TELEWORK, lambda: build_telework(self.cells(TELEWORK_DATA)))

    @cached_property
    def occupation(self) -> DataFrame:
        return self._table(
            OCCUPATION, lambda: build_occupation(self.cells(OCCUPATION_DATA))
        )

    def occupation_with(self, *codes: str) -> DataFrame:
        """Return a superset of the `occupation` rows matching all `codes`, without a full parse."""
        records = filter_records_by_codes(self.raw.occupation_records, codes)
        cells_df = parse_cells(records, OCCUPATION_DATA)
        return self._table(OCCUPATION, lambda: build_occupation(cells_df))

    def cells(self, dataset: Dataset) -> DataFrame:
        """Return the parsed cells of a raw statistics table."""
        return parse_cells(dataset.records(self.raw), dataset)

    def set_aside(self, dataset: Dataset) -> DataFrame:
        """Return the cells excluded from the dataset's table, with their `status`."""
        return self._table(
            EXCLUDED_CELL_TABLES[dataset],
            lambda: find_excluded_cells(self.cells(dataset)),
        )

    def rows(self, table: Table) -> DataFrame:
        """Return the DataFrame for a table in `SILVER_TABLES`."""
        attributes = {
            CROSSWALK: "crosswalk",
            RESPONDENTS: "respondents",
            QUESTION_GRID: "question_grid",
            TELEWORK: "telework",
            OCCUPATION: "occupation",
        }
        return getattr(self, attributes[table])
