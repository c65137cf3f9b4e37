"""Spark runtime helpers for scratch storage, small DataFrames and concurrent jobs."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallylake.errors import DataError
from tallylake.storage.folder import hadoop_path, total_bytes

MAX_CONCURRENT_JOBS = 8
MAX_LOOKUP_FILES, MAX_LOOKUP_BYTES = 64, 2**20
# Spark reads batches of thousands of rows, but a batch never spans row groups, so small row
# groups limit memory use.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2**21,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A fresh path under the shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallylake-{uuid.uuid4().hex}"


def materialise(
    df: DataFrame, by: Sequence[str] = (), large_rows: bool = False
) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so the result survives executor loss.

    The output is partitioned on the `by` columns to allow partition pruning. Set `large_rows` for
    rows of about a megabyte, so only a few are held in memory at a time. Inside a `scratch_scope`,
    the files are deleted when the scope exits.
    """
    return _write_and_read(df, by, _scope_folders.get(), large_rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the folders that `materialise` creates within the block and delete them on exit.

    Yields a function that materialises a DataFrame in the parent scope, so it outlives the block.
    """
    parent_folders = _scope_folders.get()
    current_folders = []
    token = _scope_folders.set(current_folders)
    try:
        yield lambda df: _write_and_read(df, (), parent_folders)
    finally:
        _scope_folders.reset(token)
        for folder in current_folders:
            path, file_system = hadoop_path(spark, folder)
            file_system.delete(path, True)


@contextmanager
def materialised(df: DataFrame, by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialise a large intermediate result for the block and delete its files on exit."""
    with scratch_scope(df.sparkSession):
        yield materialise(df, by)


def _write_and_read(
    df: DataFrame,
    by: Sequence[str],
    cleanup_paths: list[str] | None,
    large_rows: bool = False,
) -> DataFrame:
    path = create_scratch_folder(df.sparkSession)
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    df.write.options(**_SMALL_ROW_GROUPS if large_rows else {}).partitionBy(
        *by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is backed by a few small files.

    Lookup keys have low cardinality, so a shuffle join would skew the other side into a few tasks.
    A DataFrame without input files has no known size and gets no hint.
    """
    files = df.inputFiles()
    within_file_limit = 0 < len(files) <= MAX_LOOKUP_FILES
    is_small = (
        within_file_limit and total_bytes(df.sparkSession, files) <= MAX_LOOKUP_BYTES
    )
    return broadcast(df) if is_small else df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, starts no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    parsed = from_json(
        lit(json.dumps(records)), ArrayType(struct), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect up to `max_rows` rows, raising `DataError` instead of truncating a larger result."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DataError(f"expected at most {max_rows:,} {description}, found more")
    return rows


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all jobs before returning or raising, so no write is still running after a failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
