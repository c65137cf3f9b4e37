"""Keep the Spark catalog in sync with the current location of each table.

Tables are registered as external, so replacing a catalog entry never modifies data.
"""

from collections.abc import Iterable, Mapping, Set
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tallylake.functions.sqltext import identifier, literal


@dataclass(frozen=True)
class Annotations:
    """Catalog comments and properties for a table or view."""

    comment: str | None = None
    column_comments: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)

    def updated(self, overrides: "Annotations") -> "Annotations":
        return Annotations(
            overrides.comment or self.comment,
            {**self.column_comments, **overrides.column_comments},
            {**self.properties, **overrides.properties},
        )

    def column_clause(self, name: str) -> str:
        """Return a column's COMMENT clause, or an empty string if it has no comment."""
        comment = self.column_comments.get(name)
        return f"COMMENT {literal(comment)}" if comment else ""

    def object_clauses(self) -> str:
        """Return the COMMENT and TBLPROPERTIES clauses for a CREATE statement."""
        comment = f"COMMENT {literal(self.comment)}" if self.comment else ""
        pairs = ", ".join(
            f"{literal(k)} = {literal(v)}" for k, v in self.properties.items()
        )
        return f"{comment} TBLPROPERTIES ({pairs})" if pairs else comment


def get_column_comments(schema: StructType) -> dict[str, str]:
    return {f.name: f.metadata["comment"] for f in schema if "comment" in f.metadata}


def read_annotations(spark: SparkSession, name: str) -> Annotations:
    """Read the annotations of a table or view from the catalog."""
    return Annotations(
        spark.catalog.getTable(name).description,
        get_column_comments(spark.table(name).schema),
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()),
    )


def _definitions(fields: Iterable[StructField], annotations: Annotations) -> str:
    return ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()} {annotations.column_clause(f.name)}"
        for f in fields
    )


def register(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    annotations: Annotations,
    partition_column: str | None = None,
) -> None:
    """Register table `name` at `path`, preserving existing annotations unless overridden.

    An existing table is altered in place, so it stays available to readers and views. It is only
    recreated for changes that ALTER TABLE does not support on Parquet, such as dropping a column.
    """
    if spark.catalog.tableExists(name):
        previous = read_annotations(spark, name)
        old_schema = spark.table(name).schema
        annotations = previous.updated(annotations)
        old, new = (
            [f for f in s if f.name != partition_column] for s in (old_schema, schema)
        )
        if StructType(old).simpleString() == StructType(new[: len(old)]).simpleString():
            changes = [
                f"SET LOCATION {literal(path)}",
                *_annotation_clauses(previous, annotations, old_schema),
            ]
            if added := new[len(old) :]:
                changes.insert(0, f"ADD COLUMNS ({_definitions(added, annotations)})")
            for change in changes:
                spark.sql(f"ALTER TABLE {name} {change}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    partitioning = f"PARTITIONED BY ({partition_column})" if partition_column else ""
    spark.sql(
        f"CREATE TABLE {name} ({_definitions(schema, annotations)}) USING parquet {partitioning} "
        f"LOCATION {literal(path)} {annotations.object_clauses()}"
    )


def _annotation_clauses(
    old: Annotations, new: Annotations, schema: StructType
) -> Iterable[str]:
    """Yield the ALTER TABLE clauses that update the annotations from `old` to `new`."""
    for column in schema.names:
        if new.column_clause(column) != old.column_clause(column):
            yield f"ALTER COLUMN {identifier(column)} {new.column_clause(column)}"
    new_props, old_props = ({**a.properties, "comment": a.comment} for a in (new, old))
    if changed := new_props.items() - old_props.items():
        yield f"SET TBLPROPERTIES ({', '.join(f'{literal(k)} = {literal(v)}' for k, v in changed)})"


def sync_partitions(
    spark: SparkSession, name: str, path: str, folders: Set[str], rewritten: Set[str]
) -> None:
    """Sync the table's catalog partitions with the `column=value` folders under `path`.

    Partitions in `rewritten` may still point to the previous version, so their location is reset.
    """

    def partition_spec(folder: str) -> str:
        column, _, value = folder.partition("=")
        return f"PARTITION ({column} = {literal(value)})"

    registered = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if stale := registered - folders:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(map(partition_spec, stale))}")
    for folder in registered & folders & rewritten:
        location = literal(f"{path}/{folder}")
        spark.sql(
            f"ALTER TABLE {name} {partition_spec(folder)} SET LOCATION {location}"
        )
    if added := folders - registered:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(map(partition_spec, added))}")


def define_view(
    spark: SparkSession, name: str, query: str, annotations: Annotations
) -> None:
    """Create or replace a permanent view with its comments and properties."""
    columns = spark.sql(query).columns
    col_ddl = ", ".join(
        f"{identifier(c)} {annotations.column_clause(c)}" for c in columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({col_ddl}) {annotations.object_clauses()} AS {query}"
    )
