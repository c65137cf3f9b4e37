"""Run context shared by all jobs that write to the lakehouse."""

import logging
import zlib
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, now, struct, to_json

from tallylake.errors import QualityCheckError
from tallylake.operators.reshape import named
from tallylake.sources.raw import RawTables
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import Table

log = logging.getLogger(__name__)

DEFAULT_RUN_ID = "run-1"
FINDINGS = Table("gold", "findings", batched=True)
# Messages include the totals and up to this many examples. The full counts are in FINDINGS.
MAX_EXAMPLES_IN_MESSAGE = 5


@dataclass(frozen=True)
class Load:
    """Context for one run: its source tables, target lakehouse and data quality mode.

    A non-strict run logs findings and continues. A strict run raises on the first finding.
    """

    raw: RawTables
    lake: Lakehouse
    run_id: str = DEFAULT_RUN_ID
    strict: bool = False
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> "Load":
        """Create a non-strict initial run from `data_dir` into a new scratch lakehouse."""
        return cls(RawTables(spark, data_dir), Lakehouse.scratch(spark))

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def report(self, finding: str) -> None:
        if self.strict:
            raise QualityCheckError(finding)
        log.warning("%s: %s", self.run_id, finding)

    def report_rows(
        self, description: str, invalid_rows: DataFrame, batch: int | None = None
    ) -> None:
        """Append the count of each distinct invalid row to FINDINGS and report a summary.

        Does nothing if `invalid_rows` is empty. Streaming jobs pass `batch` to make replays
        idempotent.
        """
        if invalid_rows.isEmpty():
            return
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        counts = (
            invalid_rows.select(row_json.alias("offending"))
            .groupBy("offending")
            .count()
        )
        metadata_cols = named(
            run_id=lit(self.run_id), finding=lit(description), reported_at=now()
        )
        findings = counts.select(*metadata_cols, "offending", *named(row_count="count"))
        batch_label = (
            None if batch is None else f"{zlib.crc32(description.encode()):08x}_{batch}"
        )
        stored = self.lake.append(FINDINGS, findings, batch_label)
        n_distinct, n_rows = stored.agg(count("*"), F.sum("row_count")).first()
        top_rows = stored.orderBy(desc("row_count"), "offending").take(
            MAX_EXAMPLES_IN_MESSAGE
        )
        examples = ", ".join(f"{row.offending} × {row.row_count}" for row in top_rows)
        self.report(
            f"{description}: {n_rows} rows of {n_distinct} kinds, all in {FINDINGS}, such as {examples}"
        )
