"""Tests for the toxic passage scan against brute force, and for the model's held-out accuracy.

The "insults" are nonsense words made up for the tests.
"""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm import queries, toxicity
from tallylake.llm.tables import read_table
from tallylake.llm.toxic_passages import find_maximal_segments
from tallylake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    create_df,
    random_text,
    words,
    write_corpus,
)
from tests.support import get_dataset_path

INSULTS = ["grokk", "blarg", "snerf", "éwk"]


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def examples():
    """Return texts where every sixth is toxic, plus near-duplicates of one toxic text about gardens."""
    rng, texts = Random(5), {}
    for doc_id in range(900):
        tokens = words(rng, rng.randrange(20, 200), 400) + rng.choices(
            INSULTS, k=3 * (doc_id % 6 == 0)
        )
        texts[doc_id] = " ".join(rng.sample(tokens, len(tokens)))
    duplicated_text = f"tulip rose daisy {random_text(rng, 100, 400)} grokk blarg snerf"
    return texts | {
        doc_id: f"{duplicated_text} {doc_id}" for doc_id in range(900, 2700, 6)
    }


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_toxicity(
        documents(spark, examples),
        labels(spark, [(n, int(n % 6 == 0)) for n in examples]),
    )


@given(st.lists(st.integers(-6, 6).filter(bool), max_size=14))
def test_find_maximal_segments_matches_brute_force(scores):
    positives = [
        (i, totals)
        for i, totals in enumerate(pairwise([0, *accumulate(scores)]))
        if scores[i] > 0
    ]
    segments = find_maximal_segments(totals for _, totals in positives)
    assert [
        (positives[a][0], positives[b][0], score) for a, b, score in segments
    ] == brute_force.maximal_segments(scores)


def test_fit_gumbel_recovers_distribution_parameters():
    rng = np.random.default_rng(0)
    n_words = rng.integers(100, 5000, 40_000)
    fitted = toxicity._fit_gumbel(
        (rng.gumbel(size=len(n_words)) + np.log(0.02 * n_words)) / 0.5, n_words
    )
    assert fitted == pytest.approx((0.02, 0.5), rel=0.25)


def test_detects_every_toxic_passage_in_long_text(spark, model):
    rng = Random(1)
    text = f"😀 {random_text(rng, 60_000, 400)} “Grokk, w1 blarg SNERF” {random_text(rng, 60_000, 400)} Éwk snerf grokk."
    row = score_toxicity(documents(spark, {1: text}), model).first()
    assert [text[p.start : p.end] for p in row.passages] == [
        "Grokk, w1 blarg SNERF",
        "Éwk snerf grokk",
    ]
    assert row.score > 0.5 and all(passage.p_value < 0.01 for passage in row.passages)


def test_drop_toxic_keeps_non_toxic_empty_and_null_texts(spark, model):
    rng = Random(2)
    texts = {n: random_text(rng, n * 10, 800) for n in range(100)} | {
        100: None,
        101: "tulip rose daisy",
    }
    assert set(
        collect_by_id(
            drop_toxic(
                documents(spark, texts | {200: "w1 grokk w2 blarg snerf"}), model
            )
        )
    ) == set(texts)


def test_model_is_accurate_with_capped_training_sample(spark, examples):
    given_labels = [(n, int(n % 6 == 0)) for n in examples] + [
        (None, 1),
        (1, None),
        (0, 0),
        (10**9, 1),
    ]
    sampled_model = fit_toxicity(
        documents(spark, examples), labels(spark, given_labels), max_examples=150
    )
    retained_rows = collect_by_id(drop_toxic(documents(spark, examples), sampled_model))
    assert len(retained_rows.keys() ^ {n for n in examples if n % 6}) < 10


@pytest.mark.parametrize("given_labels", [[], [(1, 0)], [(1, 1)], [(1, 0), (2, 1)]])
def test_scores_are_zero_when_a_class_has_no_training_text(spark, given_labels):
    docs = documents(spark, {1: "grokk", 2: None})
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels(spark, given_labels)))
    assert [row.score for row in scored_df.collect()] == [0, 0]


def test_held_out_accuracy(spark):
    data_dir = get_dataset_path("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rates_df = (
        scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, examples, tmp_path_factory):
    def compute_scores(flipped_ids: set[int]) -> dict:
        given_labels = [
            (n, 1, int((n % 6 == 0) != (n in flipped_ids))) for n in examples
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=examples.items(),
            labels=given_labels,
        )
        return collect_by_id(queries.toxicity_scores(spark, data_dir))

    baseline = compute_scores(set())
    assert compute_scores({n for n in baseline if baseline[n].held_out}) == baseline
