"""Tests for line deduplication against a single-pass reference that tracks seen windows."""

from random import Random

import pytest

from tallylake.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents
from tests.support import assert_same_rows


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_on_random_texts(spark, window):
    rng = Random(window)
    lines = ["a", "b", " a\r", "", "  ", "c", "d", "é", "A"]
    texts = {
        n: "\n".join(rng.choices(lines, k=rng.randrange(12))) for n in range(-50, 150)
    }
    texts |= {200: None, 201: "\n".join(f"line {n % 30_000}" for n in range(100_000))}
    deduped_df = remove_repeated_lines(documents(spark, texts), window)
    assert dict(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force.remove_repeated_windows(texts, window)


def test_merges_overlapping_and_adjacent_windows_into_one_range(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\ny\nz",
        3: "new\na\nb\n\nc\nd\nx\ny\nz\nown\na\nb\nc",
        4: "x\ny\nz",
    }
    rows = collect_by_id(remove_repeated_lines(documents(spark, texts)))
    assert rows[1][1:] == (texts[1], 4, 0, [])
    assert rows[3][1:] == ("new\nown", 13, 11, [(1, 8), (10, 12)])
    assert rows[4][1:] == ("", 3, 3, [(0, 2)])


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (None, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "a\nb\nc\nd"),
        (6, "p\nq\nr\ns"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(deduped_df.collect(), [(None, ""), *rows[1:3], (6, "d"), rows[4]])
