"""Tests for replacing and appending to stored tables."""

import pytest

from tallylake.errors import RuleViolationError
from tallylake.operators.rules import Rules
from tallylake.runtime import (
    broadcast_if_small,
    materialise,
    materialised,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    create_literal_df,
)
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.registry import Annotations, read_annotations
from tallylake.storage.table import Table
from tests.support import assert_same_rows, uri_to_path

NUMBERS_TABLE = Table(
    "silver", "numbers", ("id",), Rules(checks={"small": "id < 10"}, unique=["id"])
)
BATCHED_TABLE = Table("silver", "growing", rules=NUMBERS_TABLE.rules, batched=True)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark).startswith(checkpoint_dir)
    assert create_scratch_folder(spark) != create_scratch_folder(spark)


def test_materialised_result_is_deleted_on_exit(spark):
    with materialised(spark.range(3)) as materialised_df:
        assert ids(materialised_df) == [0, 1, 2]
        folder = uri_to_path(materialised_df.inputFiles()[0]).parent
    assert not folder.exists() and folder.parent.exists()


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    outer_df = materialise(spark.range(1))
    with scratch_scope(spark) as retain:
        (inner_df,) = run_concurrently(spark, [lambda: materialise(spark.range(2))])
        retained_df = retain(inner_df)
        folder = uri_to_path(inner_df.inputFiles()[0]).parent
    assert not folder.exists() and (ids(outer_df), ids(retained_df)) == ([0], [0, 1])


def test_only_small_lookup_gets_broadcast_hint(spark):
    small_df, large_df = (
        materialise(spark.range(n).selectExpr("xxhash64(id) AS id"))
        for n in (9, 200_000)
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
    unknown_size_df = spark.range(10**11)
    assert broadcast_if_small(unknown_size_df) is unknown_size_df


def test_replace_publishes_new_version_and_retains_old_version(spark, lake):
    old_version_df = lake.replace(NUMBERS_TABLE, spark.range(2))
    lake.replace(NUMBERS_TABLE, spark.range(3, 4))
    assert (
        ids(lake.read(NUMBERS_TABLE))
        == ids(spark.table(lake.qualified(NUMBERS_TABLE)))
        == [3]
    )
    assert ids(old_version_df) == [0, 1]
    assert ids(spark.read.parquet(*lake.outdated_folders())) == [0, 1]


@pytest.mark.parametrize(
    ("values", "broken"), [([1, 11], "small"), ([1, 1], "repeated_keys")]
)
def test_constraint_violation_leaves_table_unchanged(spark, lake, values, broken):
    lake.replace(NUMBERS_TABLE, spark.range(2))
    with pytest.raises(RuleViolationError, match=broken):
        lake.replace(
            NUMBERS_TABLE,
            create_literal_df(spark, [[value] for value in values], "id bigint"),
        )
    assert (
        ids(lake.read(NUMBERS_TABLE))
        == ids(spark.table(lake.qualified(NUMBERS_TABLE)))
        == [0, 1]
    )


def test_staged_write_is_not_visible_and_does_not_block_replace(spark, lake):
    lake.stage(NUMBERS_TABLE, spark.range(5))
    assert not lake.exists(NUMBERS_TABLE)
    with pytest.raises(FileNotFoundError):
        lake.read(NUMBERS_TABLE)
    assert ids(lake.replace(NUMBERS_TABLE, spark.range(1))) == [0]


def test_new_catalog_registers_existing_tables_with_constraints(spark, lake):
    lake.replace(NUMBERS_TABLE, spark.range(2))
    reopened_lake = Lakehouse(spark, lake.folder.root, f"{lake.name}_again")
    reopened_lake.prepare()
    assert ids(spark.table(reopened_lake.qualified(NUMBERS_TABLE))) == [0, 1]
    properties = read_annotations(
        spark, reopened_lake.qualified(NUMBERS_TABLE)
    ).properties
    assert properties == {"constraint.small": "id < 10", "constraint.primary_key": "id"}


def test_replace_preserves_annotations_across_schema_changes(spark, lake):
    lake.replace(NUMBERS_TABLE, spark.range(2))
    lake.annotate(
        NUMBERS_TABLE,
        Annotations("It's a table.", {"id": "A \\ number."}, {"tag.a": "b"}),
    )
    for replacement_df in (
        spark.range(3),
        spark.range(3).selectExpr("id", "1 AS more"),
    ):
        lake.replace(NUMBERS_TABLE, replacement_df)
        annotations = read_annotations(spark, lake.qualified(NUMBERS_TABLE))
        assert (annotations.comment, annotations.column_comments) == (
            "It's a table.",
            {"id": "A \\ number."},
        )
        assert annotations.properties["tag.a"] == "b"
        assert (
            spark.table(lake.qualified(NUMBERS_TABLE)).columns == replacement_df.columns
        )


def test_adding_comments_and_columns_does_not_drop_table(spark, lake, monkeypatch):
    lake.replace(NUMBERS_TABLE, spark.range(2))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    lake.annotate(NUMBERS_TABLE, Annotations("A table.", {"id": "A number."}))
    lake.replace(NUMBERS_TABLE, spark.range(3).selectExpr("id", "1 AS more"))
    assert statements and not any("DROP" in statement for statement in statements)


def test_append_is_idempotent_evolves_schema_and_updates_catalog(spark, lake):
    lake.append(BATCHED_TABLE, spark.range(1), batch=1)
    assert ids(lake.by_name(BATCHED_TABLE)) == [0]
    lake.append(
        BATCHED_TABLE, spark.range(1, 2).selectExpr("id", "'x' AS note"), batch=11
    )
    assert ids(lake.append(BATCHED_TABLE, spark.range(7, 9), batch=1)) == [0]
    with pytest.raises(RuleViolationError):
        lake.append(BATCHED_TABLE, spark.range(20), batch=12)
    reopened_lake = Lakehouse(spark, lake.folder.root, f"{lake.name}_again")
    reopened_lake.prepare()
    for df in (
        lake.read(BATCHED_TABLE),
        lake.by_name(BATCHED_TABLE),
        reopened_lake.by_name(BATCHED_TABLE),
    ):
        assert_same_rows(df.collect(), [(0, None, "1"), (1, "x", "11")])


def test_replace_overwrites_all_batches(spark, lake):
    for start_id in (0, 4):
        lake.replace(BATCHED_TABLE, spark.range(start_id, start_id + 1))
        assert ids(lake.by_name(BATCHED_TABLE)) == [start_id]
        lake.append(BATCHED_TABLE, spark.range(start_id + 1, start_id + 2))
        assert (
            ids(lake.by_name(BATCHED_TABLE))
            == ids(lake.read(BATCHED_TABLE))
            == [start_id, start_id + 1]
        )


@pytest.mark.parametrize(
    "name", ["", "a.b", "../up", "x; DROP TABLE y", "Upper", "end\n"]
)
def test_unsafe_table_names_are_rejected(name):
    with pytest.raises(ValueError, match="invalid name"):
        Table("gold", name)
