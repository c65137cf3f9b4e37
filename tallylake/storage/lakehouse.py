"""Write-audit-publish for plain Parquet tables that can be queried by name in SQL.

Each table is backed by one folder. A full refresh is written to a new version folder and validated
against the table's rules before its schema is saved and the catalog location is updated. Appendable
tables are partitioned by batch, and each batch is committed with a single rename. A failed,
rejected or interrupted write therefore leaves the table unchanged. Data is never overwritten or
deleted; old versions are left to the storage retention policy.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallylake.errors import RuleViolationError
from tallylake.functions.sqltext import literal
from tallylake.operators.rules import count_violations
from tallylake.runtime import create_scratch_folder
from tallylake.storage import registry
from tallylake.storage.folder import Folder
from tallylake.storage.registry import Annotations, get_column_comments
from tallylake.storage.table import LAYERS, Table, require_safe_identifier

LANDING_AREA = "landing"
# Partition column of batched tables, and the partition value used for a full refresh.
BATCH, WHOLE_LOAD = "_batch", "load"

_BATCH_COMMENT = f"The write that added the row. Domain: a batch's name, or {WHOLE_LOAD}. Lineage: the load."
_BATCH_FIELD = StructField(BATCH, StringType(), metadata={"comment": _BATCH_COMMENT})
_DEFINITIONS = "_definitions"


@dataclass(frozen=True)
class StagedWrite:
    """A table version that has been written and validated but is not yet visible to readers."""

    table: Table
    version: str
    rows: DataFrame


class Lakehouse:
    """Bronze, Silver and Gold tables under `root`, registered in the `<name>_<layer>` schemas."""

    def __init__(self, spark: SparkSession, root: str, name: str = "tallylake"):
        self.spark = spark
        self.name = require_safe_identifier(name)
        self.folder = Folder(spark, root)
        self._adding_batch = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the cluster's shared scratch space."""
        return cls(
            spark, create_scratch_folder(spark), f"scratch_{uuid.uuid4().hex[:12]}"
        )

    def schema_name(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def qualified(self, table: Table) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema_name(table.layer)}.{table.name}"

    def is_listed(self, table: Table) -> bool:
        """Return whether the table or view is registered in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def by_name(self, table: Table) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.qualified(table))

    def prepare(self) -> None:
        """Create the layer schemas and landing area if missing, and register published tables."""
        self.folder.make(LANDING_AREA)
        for layer in LAYERS:
            self._create_schema(layer)
            for table in self.tables(layer):
                self.annotate(table, Annotations())

    def tables(self, layer: str) -> list[Table]:
        """List the published tables in a layer."""
        candidates = (Table(layer, name) for name in self.folder.names(layer))
        return [table for table in candidates if self.exists(table)]

    def views(self, layer: str) -> list[Table]:
        """List the permanent views registered in a layer's schema."""
        self._create_schema(layer)
        view_rows = self.spark.sql(f"SHOW VIEWS IN {self.schema_name(layer)}").collect()
        return [
            Table(layer, view.viewName) for view in view_rows if not view.isTemporary
        ]

    def exists(self, table: Table) -> bool:
        """Return whether the table has been published."""
        return self._current(_home(table)) is not None

    def outdated_folders(self) -> list[str]:
        """List the folders of superseded table versions, for retention cleanup."""
        outdated = []
        for table_dir in (
            _home(table) for layer in LAYERS for table in self.tables(layer)
        ):
            current = self._current(table_dir)
            outdated += [
                version for version in self._versions(table_dir) if version < current
            ]
        return list(map(self.folder.path, outdated))

    def schema(self, table: Table) -> StructType:
        """Return the table's schema, or an empty schema if it has not been published."""
        version = self._current(_home(table))
        return (
            StructType.fromJson(self._definition(version)["schema"])
            if version
            else StructType()
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        version = self._current(_home(table))
        if version is None:
            raise FileNotFoundError(
                f"{table} has not been written under {self.folder.root}"
            )
        return self._read_folder(version, self.schema(table))

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Write `df` as an unpublished version and validate it against the table's rules."""
        version = self._next_version(_home(table))
        path = f"{version}/{BATCH}={WHOLE_LOAD}" if table.batched else version
        return StagedWrite(table, version, self._write_checked(table, df, path))

    def publish(self, staged: StagedWrite) -> DataFrame:
        """Publish a staged write as the table's current version and return its rows."""
        fields = [*staged.rows.schema, *[_BATCH_FIELD] * staged.table.batched]
        self._define(staged.version, fields, staged.table.constraints)
        self.annotate(staged.table, Annotations())
        return staged.rows

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` if it passes validation."""
        return self.publish(self.stage(table, df))

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch: int | str | None = None,
        audit: Callable[[DataFrame], None] = lambda _: None,
    ) -> DataFrame:
        """Append a partition to a batched table, adding any new columns. Return the stored rows.

        Appends with a `batch` id are idempotent: a replay returns the rows from the first write.
        `audit` receives the written rows before they are visible and can raise to abort the append.
        """
        if not table.batched:
            raise ValueError(f"{table} isn't partitioned by batch")
        table_dir = _home(table)
        partition = f"{BATCH}={uuid.uuid4().hex if batch is None else batch}"
        version = self._current(table_dir)
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        is_new = not (version and self.folder.exists(f"{version}/{partition}"))
        if is_new:
            audit(self._write_checked(table, df, staging_dir))
        with self._adding_batch:
            version = self._current(table_dir) or self._next_version(table_dir)
            if is_new:
                schema = self.schema(table)
                if new_fields := [
                    field for field in df.schema if field.name not in schema.names
                ]:
                    fields = [*schema.fields[:-1], *new_fields, _BATCH_FIELD]
                    self._define(version, fields, table.constraints)
                self.folder.move(staging_dir, f"{version}/{partition}")
            self.annotate(table, Annotations())
        return self._read_folder(f"{version}/{partition}", df.schema)

    def comment(self, table: Table, comments: Mapping[str, str]) -> None:
        """Persist column comments in the table's metadata without rewriting data."""
        version = self._current(_home(table))
        schema = self.schema(table)
        if comments.items() <= get_column_comments(schema).items():
            return
        for name, comment in comments.items():
            schema[name].metadata["comment"] = comment
        self._define(version, schema.fields, self._definition(version)["constraints"])
        self.annotate(table, Annotations())

    def annotate(self, table: Table, annotations: Annotations) -> None:
        """Register the table's current version in the catalog, adding comments and properties."""
        version = self._current(_home(table))
        name = self.qualified(table)
        definition = self._definition(version)
        path = self.folder.path(version)
        schema = StructType.fromJson(definition["schema"])
        stored = Annotations(
            None, get_column_comments(schema), definition["constraints"]
        )
        merged = stored.updated(annotations)
        partition_column = BATCH if BATCH in schema.names else None
        self._create_schema(table.layer)
        registry.register(self.spark, name, path, schema, merged, partition_column)
        if partition_column:
            folders = {
                n for n in self.folder.names(version) if n.startswith(f"{BATCH}=")
            }
            registry.sync_partitions(
                self.spark, name, path, folders, {f"{BATCH}={WHOLE_LOAD}"}
            )

    def define_view(self, view: Table, query: str, annotations: Annotations) -> None:
        """Create or replace a view with its comments and properties."""
        self._create_schema(view.layer)
        registry.define_view(self.spark, self.qualified(view), query, annotations)

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Call `write` with a new version's path, then publish it as the current export."""
        version = self._next_version(_export_dir(name))
        write(self.folder.path(version))
        self._define(version, [], {})
        return self.folder.path(version)

    def current_export(self, name: str) -> str | None:
        """Return the path of the export's latest completed version, or None if there is none."""
        version = self._current(_export_dir(name))
        return version and self.folder.path(version)

    def _read_folder(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder.path(path))

    def _write_checked(self, table: Table, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(self.folder.path(path))
        written_df = self._read_folder(path, df.schema)
        if table.rules:
            counts = count_violations(written_df, table.rules).first().asDict()
            violations = {
                rule: n for rule, n in counts.items() if n and rule != "row_count"
            }
            if violations:
                raise RuleViolationError(
                    f"{table} stays as it was; the new rows break rules: {violations}"
                )
        return written_df

    def _create_schema(self, layer: str) -> None:
        location = literal(self.folder.path(layer))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)} LOCATION {location}"
        )

    def _versions(self, base_dir: str) -> list[str]:
        return [f"{base_dir}/{name}" for name in self.folder.names(base_dir)]

    def _next_version(self, base_dir: str) -> str:
        return f"{base_dir}/{max(map(int, self.folder.names(base_dir)), default=0) + 1:08d}"

    def _current(self, base_dir: str) -> str | None:
        published = (
            v
            for v in reversed(self._versions(base_dir))
            if self._versions(_definitions(v))
        )
        return next(published, None)

    def _definition(self, version: str) -> dict:
        return self.folder.read_json(self._versions(_definitions(version))[-1])

    def _define(
        self, version: str, fields: list[StructField], constraints: Mapping[str, str]
    ):
        """Save metadata for rebuilding the catalog entry. The first save publishes the version."""
        definition = {
            "schema": StructType(fields).jsonValue(),
            "constraints": constraints,
        }
        self.folder.write_json(self._next_version(_definitions(version)), definition)


def _home(table: Table) -> str:
    return f"{table.layer}/{table.name}"


def _export_dir(name: str) -> str:
    return f"exports/{require_safe_identifier(name)}"


def _definitions(version: str) -> str:
    return f"{version}/{_DEFINITIONS}"
