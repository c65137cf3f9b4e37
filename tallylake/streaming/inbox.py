"""Streaming file sources for folders in the landing area."""

from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tallylake.errors import DataError
from tallylake.load import Load
from tallylake.runtime import run_concurrently, scratch_scope, create_literal_df
from tallylake.sources.raw import SCHEMAS
from tallylake.storage.lakehouse import LANDING_AREA, Lakehouse

FILES_PER_BATCH = 1000
BEFORE_FIRST_BATCH = -1
# By default, Spark's file source ignores files over a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"
# Delivery ids for each run of a replay: two for the first run and one for the restart.
REPLAY_LAUNCHES = ((0, 1), (2,))


def inbox_path(table: str) -> str:
    """Return the landing folder for a raw table's new Parquet files, relative to the lakehouse."""
    return f"{LANDING_AREA}/{table}"


def _file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def read_inbox(
    lake: Lakehouse, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a raw table's inbox as a stream, using the table's declared schema."""
    lake.folder.make(inbox_path(table))
    reader = _file_stream(lake.spark, SCHEMAS[table], files_per_batch)
    return reader.parquet(lake.folder.path(inbox_path(table)))


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` of each new file under a folder without reading file contents."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        _file_stream(spark, schema, FILES_PER_BATCH)
        .load(folder, "binaryFile")
        .select("path")
    )


def process_available_batches(
    lake: Lakehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all data received since stream `name` last ran, in micro-batches, then stop.

    The checkpoint is stored in the lakehouse because its batch ids must match the stored tables.
    If no batch has ever been committed, an empty batch is processed to create those tables.
    """
    data_errors = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(lake.spark):
                process_batch(batch_df, batch_id)
        except DataError as error:
            data_errors.append(error)
            raise

    lake.prepare()
    checkpoint = f"checkpoints/{name}"
    writer = stream.writeStream.foreachBatch(run_batch).trigger(availableNow=True)
    try:
        writer.start(checkpointLocation=lake.folder.path(checkpoint)).awaitTermination()
    except StreamingQueryException:
        # Spark propagates only the error text, so re-raise the DataError for callers to catch.
        if data_errors:
            raise data_errors[0] from None
        raise
    if not lake.folder.names(f"{checkpoint}/commits"):
        run_batch(create_literal_df(lake.spark, [], stream.schema), BEFORE_FIRST_BATCH)


def replay(load: Load, table: str, consume: Callable[[Load, DataFrame], None]) -> None:
    """Replay a raw table through a streaming job, stopping and restarting it partway through.

    Rows are hash-partitioned into deliveries by id, so versions arrive out of order. Each delivery
    uses a separate scan, because a partitioned write would sort full rows and spill to disk.
    """
    folder = load.lake.folder
    source_df = getattr(load.raw, table)
    staging_dir = f"replay/{table}"
    delivery_ids = list(chain(*REPLAY_LAUNCHES))
    hash_bucket = pmod(xxhash64(source_df.columns[0]), lit(len(delivery_ids)))

    def stage_delivery(delivery_id: int) -> None:
        delivery_df = source_df.filter(hash_bucket == delivery_id)
        if not delivery_df.isEmpty():
            delivery_df.write.parquet(
                folder.path(f"{staging_dir}/delivery={delivery_id}")
            )

    run_concurrently(load.spark, [partial(stage_delivery, i) for i in delivery_ids])
    for deliveries in REPLAY_LAUNCHES:
        files_per_batch = 1
        for name in (f"delivery={delivery_id}" for delivery_id in deliveries):
            if files := [
                n
                for n in folder.names(f"{staging_dir}/{name}")
                if n.endswith(".parquet")
            ]:
                files_per_batch = max(files_per_batch, len(files))
                folder.move(f"{staging_dir}/{name}", f"{inbox_path(table)}/{name}")
        consume(load, read_inbox(load.lake, table, files_per_batch))
