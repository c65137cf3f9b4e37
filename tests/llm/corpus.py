"""Helpers for building small corpora. All text in these tests is synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallylake.llm.tables import SCHEMAS

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _to_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, _TYPES[type_name]) for name, type_name in map(str.split, ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, ddl)).repartition(3)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_df(spark, rows, "doc_id bigint, text string")


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), ddl), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: Random, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(rng, count, vocabulary))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
