"""Parse statistics extract records into cells with four dimension codes and a value.

The service returns its dimensions in four positional slots whose order varies. Only the labels
in an extract's header (record 0) identify the role of each slot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallylake import codebook
from tallylake.functions.figures import UNKNOWN_SYMBOL, cell_amount, cell_sign
from tallylake.functions.sqltext import literal, literals
from tallylake.operators.reshape import named
from tallylake.operators.versions import flag_superseded, with_group_totals
from tallylake.sources.raw import RawTables

SLOTS = (1, 2, 3, 4)
ROLES = ("territory", "variable", "period", "category")
CELL_KEY = tuple(f"{role}_code" for role in ROLES)
CELL_ORDER = ("fetched_at", "extract_id", "record_no")
CURRENT, SUPERSEDED = "current", "superseded"

_HAS_ALL_ROLES = " AND ".join(f"{role}_slot IS NOT NULL" for role in ROLES)
# Extracts with more records than this are split across multiple tasks.
_RECORDS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Dataset:
    """A source table from the statistics service and the codes that are valid for its cells."""

    name: str
    variables: Sequence[str]
    period_pattern: str
    has_nation: bool

    def records(self, raw: RawTables) -> DataFrame:
        return getattr(raw, f"{self.name}_records")

    @property
    def known_variable(self) -> str:
        return f"variable_code IN ({literals(self.variables)})"

    @property
    def known_period(self) -> str:
        return "period_code RLIKE " + literal(rf"^{self.period_pattern}\z")


TELEWORK_DATA = Dataset(
    "telework",
    tuple(codebook.TELEWORK_MEASURES),
    str(codebook.TELEWORK_YEAR),
    has_nation=True,
)
OCCUPATION_DATA = Dataset(
    "occupation", (codebook.PERSONS_VARIABLE,), "[0-9]{4}0[1-4]", has_nation=False
)
DATASETS = (TELEWORK_DATA, OCCUPATION_DATA)


def _with_label_roles(records: DataFrame) -> DataFrame:
    def build_role_sql(label_col: str) -> str:
        return f"""CASE WHEN record_no <> 0 THEN NULL
                        WHEN trim({label_col}) = 'Variable' THEN 'variable'
                        WHEN trim({label_col}) LIKE ANY ('Year%', 'Quarter%') THEN 'period'
                        WHEN trim({label_col}) LIKE ANY ('%Territory%', 'Nation%') THEN 'territory'
                        ELSE 'category' END"""

    return records.selectExpr(
        "*", *(f"{build_role_sql(f'd{slot}n')} AS role_{slot}" for slot in SLOTS)
    )


def _role_slot_aggregates() -> list[Column]:
    """Build aggregates that find each role's slot: first match for category, last for the rest."""

    def build_slot_sql(role: str) -> str:
        candidates = ", ".join(
            f"IF(role_{slot} = '{role}', {slot}, NULL)" for slot in SLOTS
        )
        return f"max({'least' if role == 'category' else 'greatest'}({candidates}))"

    return named(**{f"{role}_slot": build_slot_sql(role) for role in ROLES})


def extract_roles(records: DataFrame) -> DataFrame:
    """Map roles to slots for each extract, and flag it as `usable` if all roles were found."""
    slots = (
        _with_label_roles(records).groupBy("extract_id").agg(*_role_slot_aggregates())
    )
    return slots.withColumn("usable", expr(_HAS_ALL_ROLES))


def filter_records_by_codes(records: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep header records and records that contain all of `codes`, in any slots.

    A filter on a parsed code can only run after the header join. This predicate is pushed down to
    the scan and keeps every version of the cells that the downstream filter will select.
    """
    predicates = (
        " OR ".join(f"d{slot}c = {literal(code)}" for slot in SLOTS) for code in codes
    )
    return records.filter(
        f"record_no = 0 OR {' AND '.join(f'({pred})' for pred in predicates)}"
    )


@cache
def _parse_amount_and_sign() -> tuple[Column, Column]:
    return cell_amount("v"), cell_sign("v", col("amount"))


def _fault_sql(dataset: Dataset) -> str:
    is_national = f"{dataset.has_nation} AND nc = '{codebook.NATION_LEVEL}'"
    is_regional = f"nc = '{codebook.TERRITORY_LEVEL}'"
    has_valid_codes = f"""territory_code IS NOT NULL AND category_code IS NOT NULL
        AND {dataset.known_variable} AND {dataset.known_period}
        AND IF(territory_code = '{codebook.NATION_CODE}', {is_national}, {is_regional})"""
    return f"""CASE WHEN variable_slot IS NULL THEN 'no_header'
        WHEN NOT coalesce({has_valid_codes}, false) THEN 'bad_code'
        WHEN cell_sign = '{UNKNOWN_SYMBOL}' THEN 'unknown_sign'
        WHEN amount < 0 OR (variable_code = '{codebook.SHARE_VARIABLE}' AND amount > 100)
            THEN 'out_of_range' END"""


def parse_cells(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse data records into codes, names, `amount`, `cell_sign` and any validation `fault`.

    The slot mapping grows with the number of extracts, so it gets no broadcast hint. It is joined
    to blocks of records instead, so one very large extract can't skew the join into a single task.
    """

    def select_dimension(role: str, field: str) -> str:
        slot_cols = ", ".join(
            f"d{slot}{'c' if field == 'code' else 'n'}" for slot in SLOTS
        )
        return f"elt({role}_slot, {slot_cols}) AS {role}_{field}"

    amount, symbol = _parse_amount_and_sign()
    # The header record represents the first block, which is the only block in most extracts.
    records_with_slots = with_group_totals(
        _with_label_roles(records).withColumn("amount", amount),
        ["extract_id"],
        _role_slot_aggregates(),
        spread_by=[f"record_no DIV {_RECORDS_PER_BLOCK}"],
        where=f"record_no = 0 OR record_no >= {_RECORDS_PER_BLOCK}",
        having=_HAS_ALL_ROLES,
    )
    return (
        records_with_slots.filter("record_no > 0")
        .withColumn("cell_sign", symbol)
        .selectExpr(
            *CELL_ORDER,
            select_dimension("territory", "code"),
            select_dimension("territory", "name"),
            select_dimension("variable", "code"),
            select_dimension("period", "code"),
            select_dimension("category", "code"),
            select_dimension("category", "name"),
            "amount",
            "cell_sign",
            "nc AS _level",
            "v AS _raw_value",
            f"{_fault_sql(dataset)} AS fault",
        )
    )


def classify_cells(cells: DataFrame) -> DataFrame:
    """Assign each parsed cell a `status`: its `fault`, 'superseded' by a later fetch, or 'current'."""
    status = f"coalesce(fault, IF(superseded, '{SUPERSEDED}', '{CURRENT}')) AS status"
    flagged = flag_superseded(cells, CELL_KEY, CELL_ORDER, competing="fault IS NULL")
    return flagged.selectExpr(*cells.columns, status).drop("fetched_at", "fault")


def find_excluded_cells(cells: DataFrame) -> DataFrame:
    """Return the parsed cells that are invalid or superseded, with their `status`."""
    return classify_cells(cells).filter(col("status") != CURRENT)


def describe_faults(cells: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the `status` of each invalid classified cell, with the offending value in `cause`."""
    cause = f"""CASE WHEN status = 'no_header' THEN concat('extract ', extract_id)
        WHEN status <> 'bad_code' THEN concat('value ', coalesce(_raw_value, 'missing'))
        WHEN concat({", ".join(CELL_KEY)}, _level) IS NULL THEN 'code missing'
        WHEN NOT {dataset.known_variable} THEN concat('variable ', variable_code)
        WHEN NOT {dataset.known_period} THEN concat('period ', period_code)
        ELSE concat('level ', _level) END"""
    invalid_cells = cells.filter(f"status NOT IN ('{CURRENT}', '{SUPERSEDED}')")
    return invalid_cells.select("status", *named(cause=cause))
