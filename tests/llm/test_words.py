"""Tests for executor-side word hashing and Spark array expressions against plain Python."""

import re
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallylake.llm.expressions import (
    find_all,
    group_overlapping_spans,
    prefix_sums,
    split_around_spans,
)
from tallylake.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    HashSet,
    TokenizedTexts,
    mix64,
)
from tallylake.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import documents

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "😀", "\0", " ", "\n", "\xa0", "abcdefgh", "-"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, bounds = TokenizedTexts(
        [text.encode() for text in texts], NON_WHITESPACE
    ).shingle_sets(width)
    actual = [set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, bounds[1:-1])]
    expected = [brute_force.shingles(text, width) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(TEXTS)
def test_spans_use_code_point_offsets(texts):
    words = TokenizedTexts([text.encode() for text in texts], NON_WHITESPACE)
    for text_idx, text in enumerate(texts):
        spans = [
            words.span(text_idx, i, i)
            for i in range(*words.bounds[text_idx : text_idx + 2])
        ]
        assert spans == [match.span() for match in re.finditer("[^ \n]+", text)]


def test_normalizes_typography_when_enabled():
    words = TokenizedTexts(
        ["“École”—«x»\xa0y 一二".encode()], ALPHANUMERIC, typography=True
    )
    assert [word.decode() for word in words.spelled(0, 9)] == [
        "école",
        "x",
        "y",
        "一二",
    ]
    assert words.span(0, 0, 1) == (1, 10)


def test_hash_set_finds_only_its_members():
    values = mix64(np.arange(100_000, dtype=np.uint64))
    members = np.sort(values[::7])
    value_idx, member_idx = HashSet(members).find(values)
    assert (
        value_idx.tolist() == list(range(0, 100_000, 7))
        and (members[member_idx] == values[value_idx]).all()
    )
    assert not len(HashSet(members[:0]).find(values)[0])


def test_prefix_sums_handles_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 5, 63, 64, 65)]
    arrays_df = create_literal_df(
        spark, [[array] for array in arrays], "numbers array<int>"
    )
    actual = arrays_df.select(prefix_sums(col("numbers"))).collect()
    assert [row[0] for row in actual] == [list(accumulate(array)) for array in arrays]


def test_find_all_and_split_around_spans_match_python_regex_on_long_texts(spark):
    texts = dict(enumerate(["", "7", "😀1😀22", "x" * 1024 + "3", "é😀 12\n" * 20_000]))
    spans_df = documents(spark, texts).withColumn(
        "spans", find_all(col("text"), "[0-9]+")
    )
    for row in spans_df.withColumn(
        "rest", split_around_spans(col("text"), col("spans"))
    ).collect():
        assert row.spans == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", row.text)
        ]
        assert row.rest == re.split("[0-9]+", row.text)


def test_groups_nested_spans_with_enclosing_span(spark):
    spans = [(12, 13), (0, 10), (1, 2), (5, 6), (9, 12)]
    column = F.array(
        *(
            struct(lit(start).alias("start"), lit(end).alias("end"))
            for start, end in spans
        )
    )
    assert spark.range(1).select(group_overlapping_spans(column)).first()[0] == [
        spans[1:],
        spans[:1],
    ]
