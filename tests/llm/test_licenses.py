"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm.licenses import (
    LicenseTemplate,
    patience_alignment,
    scan_licenses,
    standard_templates,
)
from tests.llm.corpus import collect_by_id, documents, random_text

TEMPLATES = standard_templates()
MIT = TEMPLATES[0].text


def detect_license_names(spark, texts: list[str | None], **options) -> list[list[str]]:
    rows = collect_by_id(scan_licenses(documents(spark, enumerate(texts)), **options))
    return [
        [match.license for match in rows[doc_id].licenses]
        for doc_id in range(len(texts))
    ]


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_is_ordered_and_leaves_no_matches_in_gaps(text, template):
    alignment = patience_alignment(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in alignment
    )
    for (a, b), (c, d) in pairwise([(-1, -1), *alignment, (len(text), len(template))]):
        assert a < c and b < d and not set(text[a + 1 : c]) & set(template[b + 1 : d])
    assert len(patience_alignment(text, text)) == len(text)


@given(st.permutations(range(8)))
def test_alignment_of_unique_words_matches_longest_increasing_subsequence(permutation):
    lis_length = max(
        n
        for n in range(9)
        for subseq in combinations(permutation, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_alignment(permutation, sorted(permutation))) == lis_length


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"Of the and to the. {template.text} And of this." for template in TEMPLATES
    ]
    assert detect_license_names(spark, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_reports_span_and_coverage_of_edited_license_in_long_text(spark):
    edited = (
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "Émile & Co")
        .replace("\n", "\n * ")
        .strip()
    )
    prefix = f"😀 {random_text(Random(0), 200_000)} "
    (match,) = (
        scan_licenses(documents(spark, {1: prefix + edited + " w1"})).first().licenses
    )
    assert match == (
        "MIT",
        pytest.approx(1 - 5 / 163),
        len(prefix),
        len(prefix + edited) - 1,
    )


def test_title_or_first_sentence_matches_with_low_coverage(spark):
    texts = {
        1: "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        2: "Creative Commons Legal Code CC0 1.0 Universal",
        3: "This is free and unencumbered software released into the public domain.",
    }
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    actual = [
        (match.license, match.coverage < 0.1)
        for doc_id in texts
        for match in rows[doc_id].licenses
    ]
    assert actual == [("Apache-2.0", True), ("CC0-1.0", True), ("Unlicense", True)]


def test_coverage_distinguishes_full_truncated_and_edited_licenses(spark):
    # The truncations and edits are synthetic.
    long_templates = [template for template in TEMPLATES if len(template.rest) > 1000]
    texts = []
    for template in long_templates:
        rest = template.rest.split()
        edited = ["w1" if i % 10 == 5 else word for i, word in enumerate(rest)]
        texts += [
            " ".join([template.text, *words])
            for words in (rest, rest[: len(rest) // 2], edited)
        ]
    rows = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert {"Apache-2.0", "CC0-1.0", "GPL-3.0", "Unlicense"} <= {
        template.license for template in long_templates
    }
    for i, text in enumerate(texts):
        coverage = [1, pytest.approx(0.5, abs=0.05), pytest.approx(0.9, abs=0.05)][
            i % 3
        ]
        assert rows[i].licenses == [
            (
                long_templates[i // 3].license,
                coverage,
                0,
                pytest.approx(len(text), abs=60),
            )
        ]


def test_handles_multiple_repeated_partial_and_missing_licenses(spark):
    notices = "All rights reserved. Licensed under CC BY-NC 4.0, or under the terms of the MIT license."
    scattered = f" {random_text(Random(1), 10)} ".join(["under the", "MIT", "License"])
    texts = [
        notices,
        MIT * 3,
        MIT[: len(MIT) // 2],
        " ".join(reversed(MIT.split())),
        scattered,
        "",
        None,
    ]
    expected = [
        ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0", "MIT"],
        ["MIT"] * 3,
        [],
        [],
        [],
        [],
        [],
    ]
    assert detect_license_names(spark, texts) == expected


def test_detects_every_occurrence_of_short_notice(spark):
    assert detect_license_names(spark, ["All rights reserved. " * 500]) == [
        ["LicenseRef-All-Rights-Reserved"] * 500
    ]


def test_supports_custom_templates_and_min_coverage(spark):
    templates = [
        LicenseTemplate("Own", "share this text with any friend", required="friend")
    ]
    texts = ["Share this with a friend!", "Share this text with any foe!"]
    assert detect_license_names(
        spark, texts, templates=templates, min_coverage=0.6
    ) == [["Own"], []]
