"""Tests that compare the generic operators with brute-force results, including under key skew."""

import math
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallylake.errors import DataError
from tallylake.operators.compare import compare_versions, fingerprint
from tallylake.operators.numbering import with_running_total
from tallylake.operators.order_statistics import (
    exact_quantiles,
    smallest_values,
    value_counts,
    with_rank,
)
from tallylake.operators.reshape import named
from tallylake.operators.rules import Rules, count_violations
from tallylake.operators.sparse_join import sparse_join
from tallylake.operators.versions import (
    flag_superseded,
    latest_per_key,
    with_group_totals,
)
from tallylake.runtime import collect_bounded, run_concurrently, create_literal_df
from tests.support import assert_same_rows, get_physical_plan

RNG = Random(7)
GROUPS = {
    "single": [4.0],
    "tied": [2.5] * 50 + [1.0, 9.0],
    "signed": [RNG.gauss(0, 1) for _ in range(300)] + [0.0] * 20,
    "dense": [1 + RNG.random() * 1e-9 for _ in range(200)],
    "extreme": [5e-324, -5e-324, 1e300, -1e300, 0.0, 1e-300, 3.0],
}


@pytest.fixture
def values(spark):
    rows = [(name, value) for name, group in GROUPS.items() for value in group]
    return create_literal_df(spark, rows, "name string, value double")


@pytest.fixture
def versions(spark):
    """Return a skewed DataFrame where key 0 has half the rows and every other key has two versions."""
    return spark.range(0, 8000, numPartitions=4).selectExpr(
        "id", "IF(id < 4000, 0, id DIV 2) AS key"
    )


@pytest.fixture
def without_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_exact_quantiles_match_numpy(values):
    probabilities = {
        "lowest": 0.0,
        "p01": 0.01,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    actual = exact_quantiles(
        value_counts(values, ["name"]), ["name"], probabilities
    ).collect()
    assert len(actual) == len(GROUPS)
    for name, *quantiles in actual:
        expected = np.quantile(GROUPS[name], list(probabilities.values())).tolist()
        # The midpoint of zero and the adjacent double isn't representable, so accept either value.
        assert quantiles == pytest.approx(expected, rel=1e-13, abs=math.ulp(0))


def test_rank_is_one_plus_count_of_larger_values(values):
    null_value_df = create_literal_df(
        values.sparkSession, [("tied", None)], "name string, value double"
    )
    expected = [
        (name, value, 1 + sum(other > value for other in group))
        for name, group in GROUPS.items()
        for value in group
    ]
    ranked_df = with_rank(values.union(null_value_df), ["name"], "value", "rank")
    assert_same_rows(ranked_df.collect(), [*expected, ("tied", None, None)])


def test_smallest_values_returns_bottom_n_per_group(values):
    actual_df = smallest_values(values.distinct(), ["name"], 2, "first")
    assert dict(actual_df.collect()) == {
        name: sorted(set(group))[:2] for name, group in GROUPS.items()
    }


def test_latest_per_key_partially_deduplicates_hot_key_before_shuffle(versions):
    latest_df = latest_per_key(versions, ["key"], ["id"])
    assert sorted(row.id for row in latest_df.collect()) == list(range(3999, 8000, 2))
    pre_shuffle_plan = get_physical_plan(latest_df).partition("Exchange")[2]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_flag_superseded_ignores_ineligible_rows(versions):
    flagged_df = flag_superseded(
        versions, ["key"], ["id"], competing="id NOT IN (5, 3999, 4001)"
    )
    current_ids = sorted(
        row.id for row in flagged_df.filter("NOT superseded").collect()
    )
    assert current_ids == [5, 3998, 3999, 4000, *range(4001, 8000, 2)]


def test_group_totals_distribute_hot_key_across_partitions(
    versions, without_broadcasts
):
    joined_df = with_group_totals(
        versions, ["key"], named(size="count(*)"), spread_by=["id"]
    )
    hot_key_rows = [
        row
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    ]
    assert len(hot_key_rows) == 4000 and {row.size for row in hot_key_rows} == {4000}
    assert max(np.bincount([row.task for row in hot_key_rows])) < len(hot_key_rows) / 3


def test_rule_evaluating_to_null_is_not_a_violation(spark):
    df = create_literal_df(
        spark, [(1, 5), (1, -1), (None, None), (None, 2)], "id int, amount int"
    )
    rules = Rules(not_null=["id"], checks={"positive": "amount > 0"}, unique=["id"])
    expected = {"row_count": 4, "id_not_null": 2, "positive": 1, "repeated_keys": 2}
    assert count_violations(df, rules).first().asDict() == expected
    nulls_distinct_rules = Rules(unique=["id"], nulls_repeat=False)
    assert count_violations(df, nulls_distinct_rules).first().repeated_keys == 1


@pytest.mark.parametrize(
    ("second", "only_first", "only_second"),
    [
        ([("b", "c"), ("a", None), ("a", None)], 0, 0),
        ([("b", "c"), (None, "a"), (None, "a")], 2, 2),
        ([("b", "c"), ("b", "c"), ("a", None)], 1, 1),
        ([], 3, 0),
    ],
)
def test_compare_versions_respects_duplicates_and_null_positions(
    spark, second, only_first, only_second
):
    first = [("a", None), ("a", None), ("b", "c")]
    dfs = (
        create_literal_df(spark, rows, "x string, y string") for rows in (first, second)
    )
    comparison = compare_versions(*dfs).first()
    assert comparison[:4] == (3, len(second), only_first, only_second)
    assert comparison.same_fingerprint == (only_first + only_second == 0)


def test_compare_versions_shuffles_hashes_instead_of_values(spark):
    df = spark.range(0, 100, numPartitions=2).selectExpr(
        "id", "repeat('text', id) AS remark"
    )
    plan = get_physical_plan(compare_versions(df, df.filter("id > 0")))
    (partitioning_args,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert re.fullmatch(
        r"(\w+#\d+L, ){2}\d+", partitioning_args
    ), "expected two bigints and a partition count"


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (
            "('ab', 'c'), ('', NULL), (NULL, NULL), (NULL, NULL)",
            "('a', 'bc'), (NULL, ''), (NULL, NULL)",
        ),
        (
            "(1, 0D), (2, double('NaN')), (3, 1D), (3, 1D)",
            "(1, -0D), (2, double('NaN')), (3, 1.0000000000000002D)",
        ),
        (
            "(array(1, NULL), array(2)), (array(1), array(2, 3))",
            "(array(NULL, 1), array(2)), (array(1, 2), array(3))",
        ),
    ],
    ids=["texts", "doubles", "arrays"],
)
def test_compare_versions_matches_except_all(spark, first, second):
    old_df, new_df = (spark.sql(f"VALUES {rows}") for rows in (first, second))
    comparison = compare_versions(old_df, new_df).first()
    assert comparison[:4] == tuple(
        df.count()
        for df in (old_df, new_df, old_df.exceptAll(new_df), new_df.exceptAll(old_df))
    )
    assert (
        comparison.fingerprint
        == new_df.selectExpr(fingerprint(new_df.columns)).first()[0]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(DataError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(5).count())]
        )
    assert completed == [5]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("index_bits", [1, 20], ids=["saturated", "roomy"])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, index_bits):
    monkeypatch.setattr("tallylake.operators.sparse_join._WORD_INDEX_BITS", index_bits)
    left_df = spark.range(2000).selectExpr("nullif(id % 1500, 3) AS key", "id AS _word")
    right_df = spark.range(0, 3000, 7).selectExpr(
        "nullif(id % 2100, 14) AS key", "id AS note"
    )
    assert_same_rows(
        sparse_join(left_df, right_df, "key", how).collect(),
        left_df.join(right_df, "key", how).collect(),
    )


def test_running_total_accumulates_across_range_partitions_of_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 5, 9) AS group", "id", "id % 7 AS weight"
    )
    window_exprs = (
        "sum(weight) OVER (PARTITION BY group ORDER BY id) - weight",
        "sum(weight) OVER (PARTITION BY group)",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = with_running_total(df, ["group"], ["id"], "weight").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(actual, df.selectExpr("*", *window_exprs).collect())
