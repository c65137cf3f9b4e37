"""Test exact deduplication against an in-memory grouping by normalised text."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import length

from tallylake.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "options", [{}, {"salts": 3, "digest": length}], ids=["sha256", "colliding"]
)
def test_groups_by_content_regardless_of_digest(spark, options):
    rng = Random(1)
    alphabet = ["a", "A", " ", "\t", "\n", "\v", "\f", "\r", "\xa0", "\x1c"]
    texts = {n: "".join(rng.choices(alphabet, k=rng.randrange(5))) for n in range(600)}
    texts |= dict.fromkeys(range(600, 900), "one text that a third of all rows hold")
    texts |= {
        -1: None,
        900: "x " * 500_000 + "a",
        901: "x\n" * 500_000 + "a",
        902: "x " * 500_000 + "b",
    }
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (n, min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    ]
    result_df = find_exact_duplicates(documents(spark, texts), **options)
    assert_same_rows(result_df.drop("digest").collect(), expected)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [(2, "a"), (2, "a"), (None, "a"), (2, "b"), (None, "c"), (None, "c")]
    expected = [(2, 2, 3, True), (2, 2, 3, False), (None, 2, 3, False), (2, 2, 1, True)]
    expected += [(None, None, 2, True), (None, None, 2, False)]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).drop("digest").collect(), expected
    )
