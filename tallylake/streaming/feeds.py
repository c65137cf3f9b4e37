"""Streaming ingestion of landing files and check results."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallylake.bronze.store import LANDING_VERDICTS, append_bronze, read_bronze
from tallylake.load import Load
from tallylake.monitoring.store import (
    create_history_view,
    report_unresolved,
    upsert_history,
)
from tallylake.operators.reshape import named, union_all
from tallylake.runtime import collect_bounded
from tallylake.sources.landing_folder import LandingFolder
from tallylake.storage.lakehouse import Lakehouse
from tallylake.streaming.inbox import (
    FILES_PER_BATCH,
    process_available_batches,
    watch_folder,
)


def follow_landing(load: Load, files: DataFrame) -> None:
    """Validate new files from the stream and append the accepted ones to Bronze."""
    process_available_batches(
        load.lake, "landing_files", files, partial(append_bronze, load)
    )


def ingest_folder(load: Load, folder: LandingFolder) -> None:
    """Ingest new files of any size from a folder, with the same validation as `follow_landing`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        uris = [
            row.path for row in collect_bounded(batch_df, FILES_PER_BATCH, "new files")
        ]
        append_bronze(load, replace(folder, only=uris), batch_id)

    process_available_batches(
        load.lake, "landing_files", watch_folder(load.spark, folder.root), process_batch
    )


def landing_ledger(lake: Lakehouse) -> DataFrame:
    """Return each processed file's validation result and Bronze row count."""
    bronze_dfs = read_bronze(lake).values()
    record_dfs = [
        df.selectExpr("_file_id AS file_id", "true AS loaded") for df in bronze_dfs
    ]
    files = lake.read(LANDING_VERDICTS).selectExpr(
        "file_id", "kind", "verdict", "false AS loaded"
    )
    agg_exprs = named(
        kind="max(kind)", verdict="max(verdict)", loaded_rows="count_if(loaded)"
    )
    return union_all([files, *record_dfs]).groupBy("file_id").agg(*agg_exprs)


def follow_checks(load: Load, log: DataFrame) -> None:
    """Upsert new check results from the stream into the run history.

    Entries with an unresolved run id are reported. A strict run fails before writing their batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_unresolved(load, batch_df, batch_id)
        upsert_history(load.lake, batch_df, batch_id)

    process_available_batches(load.lake, "check_log", log, process_batch)
    create_history_view(load.lake)
