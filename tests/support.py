"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallylake import plain_sql
from tallylake.sources.raw import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after 1 July 2024."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(days=offset)


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw schema, filling missing columns with nulls."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    rows = list(rows)
    assert {column for row in rows for column in row} <= set(schema.names)
    return pa.Table.from_pylist(rows, schema)


def write_raw_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `output_dir` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows as dicts keyed by column name."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(plain_sql.build_statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def read_raw_rows(name: str, data_dir: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def sheet(record_id: int, **answers) -> dict:
    """Build a valid survey response for a remote employee, with `answers` as column overrides."""
    metadata = dict(record_id=record_id, batch_id=1, vintage=2024, ingested_at=day(0))
    return (
        metadata
        | dict(response_id=str(record_id), employment="Employed", remote_work="Remote")
        | answers
    )


def build_identity_crosswalk() -> list[dict]:
    """Build crosswalk rules that map each arrangement label to itself and null to "Not informed"."""
    labels = {name: name for name in ("Remote", "Hybrid", "Onsite", "Flexible")} | {
        None: "Not informed"
    }
    return [
        dict(vintage_text="all", source_label=label, arrangement=name, in_series="true")
        for label, name in labels.items()
    ]


def build_occupation_extract(cells: Iterable[tuple[str, str, str, str]]) -> list[dict]:
    """Build a valid employment extract with a header and one record per (territory, quarter, activity, value)."""
    header = dict(d1n="Territory", d2n="Variable", d3n="Quarter", d4n="Activity")
    records = [
        dict(nc="3", d1c=territory, d2c="4090", d3c=period, d4c=code, v=v)
        for territory, period, code, v in cells
    ]
    return [
        dict(extract_id=1, record_no=n, fetched_at=day(0)) | record
        for n, record in enumerate([header, *records])
    ]


def copy_first_extraction(data_dir: str, output_dir: Path) -> str:
    """Copy the crosswalk and the survey responses ingested before October of their vintage year."""
    responses = read_raw_rows("survey_responses", data_dir)
    early_responses = [
        r
        for r in responses
        if r["ingested_at"] < datetime(r["vintage"], 10, 1, tzinfo=UTC)
    ]
    rules = read_raw_rows("arrangement_crosswalk", data_dir)
    return write_raw_tables(
        output_dir, survey_responses=early_responses, arrangement_crosswalk=rules
    )


def uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted((tuple(map(_to_comparable, row)) for row in rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(found) is type(expected) and found == expected


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a small tolerance."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    for row, expected_row in zip(found, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"
