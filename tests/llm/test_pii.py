"""Tests for PII detection and masking, with Python regexes as the reference. All PII here is fictitious."""

import math
from random import Random

import pytest
from pyspark.sql.functions import create_map, lit, size

from tallylake.llm.pii import find_revealing_terms, sanitise
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, create_df, random_text

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def no_terms(spark):
    return create_df(spark, [], "term string, replacement string").withColumn(
        "established", lit(True)
    )


def test_spans_match_reference_regexes(spark, no_terms):
    rng = Random(6)
    fragments = [
        *"@.+-_ (0a😀\n",
        "1.2",
        "255",
        "256",
        "007",
        "x@y.z",
        "10.0.0.1",
        "+1 (555) 010-",
        CARD_NUMBER,
        "18",
    ]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(14))) for n in range(4000)
    } | {-1: None}
    rows = sanitise(documents(spark, texts), no_terms).collect()
    assert {span.kind for row in rows for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in rows:
        assert [
            (s.kind, s.start, s.end) for s in row.spans
        ] == brute_force.personal_data(row.text), row.text


def test_handles_long_character_runs_and_many_matches(spark, no_terms):
    texts = {
        1: "a" * 500_000 + " @",
        2: "1" * 500_000 + ".",
        3: "1 " * 200_000,
        4: "x@y" + ".z" * 100_000,
    }
    texts |= {5: "é a@b.c " * 30_000, 6: "+1" + "(" * 200_000}
    span_counts_df = sanitise(documents(spark, texts), no_terms).select(
        "doc_id", size("spans")
    )
    assert dict(span_counts_df.collect()) == {1: 0, 2: 0, 3: 0, 4: 1, 5: 30_000, 6: 0}


def test_overlapping_pii_types_have_separate_spans_and_one_mask(spark, no_terms):
    row = sanitise(
        documents(spark, {1: "😀 root@10.0.0.1, 10.0.0.256"}), no_terms
    ).first()
    assert [span[:3] for span in row.spans] == [(2, 15, "email"), (7, 15, "ip")]
    assert row.sanitised_text == "😀 [EMAIL], 10.0.0.256"


@pytest.fixture(scope="module")
def letters():
    rng = Random(7)
    texts = {
        n: f"{random_text(rng, 50, 30)} contact quite {random_text(rng, 50, 30)}"
        for n in range(300)
    }
    for n in range(300, 306):
        texts[n] = (
            f"{random_text(rng, 20, 30)} contact Quillfeather Zbyszko at ann@example.org {random_text(rng, 20, 30)}"
        )
    texts |= dict.fromkeys(range(310, 330), "w1 w2 w3 Ylvaborg: bob@example.org")
    texts[400] = "We met ZBYSZKO, and Quillfeather."
    return texts | {401: "contact quillfeather@example.org", 402: "Ylvaborg"}


def test_masks_established_revealing_terms_across_documents(spark, letters):
    rows = collect_by_id(sanitise(documents(spark, letters)))
    assert " contact q*   [EMAIL] " in rows[300].sanitised_text
    assert rows[400].sanitised_text == "We met , and q*."
    assert rows[400].spans == [(7, 14, "term", ""), (20, 32, "term", "q*")]
    assert rows[401].sanitised_text == "contact [EMAIL]" and len(rows[401].spans) == 1
    assert (rows[310].sanitised_text, rows[402].sanitised_text) == (
        "w1 w2 w3 : [EMAIL]",
        "Ylvaborg",
    )
    assert all(rows[n].sanitised_text == letters[n] for n in range(300))


def test_disclosure_is_pmi_divided_by_entity_information_content(spark, letters):
    taxonomy = create_map(lit("zbyszko"), lit("someone"), lit("quite"), lit("someone"))
    terms = collect_by_id(
        find_revealing_terms(
            documents(spark, letters), generalise=lambda term: taxonomy[term]
        )
    )
    n_words = sum(
        len([word for word in text.split() if "@" not in word])
        for text in letters.values()
    )
    p_entity = 6 * 20 / n_words
    assert terms["zbyszko"][1:3] == (
        pytest.approx(math.log(6 / 7 / p_entity) / -math.log(p_entity)),
        "someone",
    )
    assert terms["quillfeather"].replacement == "" and terms[
        "at"
    ].disclosure == pytest.approx(1)
    assert {term: row.established for term, row in terms.items()} == {
        "at": True,
        "quillfeather": True,
        "zbyszko": True,
        "ylvaborg": False,
    }


def test_masks_names_far_from_their_email_address(spark):
    rng = Random(8)
    texts = {n: random_text(rng, 100, 30) for n in range(300)}
    texts |= {
        n: f"ann@example.org {random_text(rng, 40, 30)}\n\nZbyszko"
        for n in range(300, 306)
    }
    texts |= {
        310: f"Ylvaborg bob@example.org {random_text(rng, 40, 30)}" + " Ylvaborg" * 4,
        311: "w1 Zbyszko",
    }
    rows = collect_by_id(sanitise(documents(spark, texts)))
    masked = {
        n: [texts[n][s.start : s.end] for s in rows[n].spans if s.kind == "term"]
        for n in texts
    }
    expected = dict.fromkeys([*range(300, 306), 311], ["Zbyszko"]) | {
        310: ["Ylvaborg"] * 5
    }
    assert {n: terms for n, terms in masked.items() if terms} == expected
