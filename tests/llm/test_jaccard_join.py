"""Test the Jaccard similarity join and clustering against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import pytest

from tallylake.llm.components import connected_components
from tallylake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_docs,
)
from tallylake.llm.token_groups import TokenGroupMatrix
from tests.llm import brute_force
from tests.llm.corpus import documents, create_df, words
from tests.support import assert_same_rows


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate chains of edited copies above and below any threshold, many sharing one passage."""
    rng = Random(seed)
    shared_passage, texts = words(rng, 15), []
    for _ in range(40):
        variants = [
            words(rng, rng.choice([1, 3, 8, 40, 120]))
            + shared_passage * rng.randrange(2)
        ]
        for _ in range(rng.choice([0, 2, 5, 25])):
            variant = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(3)] = words(
                    rng, rng.randrange(3), vocabulary=4
                )
            variants.append(variant)
        texts += [rng.choice(" \n").join(tokens) for tokens in variants]
    texts += [None, "", " \n", "Two Words", "two\twords", "two words more"]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


SETTINGS = [(4, Fraction(85, 100), 64), (5, Fraction(4, 5), 1), (2, Fraction(1, 2), 3)]


@pytest.mark.parametrize(("width", "threshold", "group_sets"), SETTINGS)
def test_clusters_match_connected_components_of_similar_pairs(
    spark, width, threshold, group_sets
):
    texts = generate_near_duplicates(width)
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in texts.items()
    }
    expected_clusters = brute_force.components(
        shingle_sets, brute_force.similar_sets(shingle_sets, threshold)
    )
    clusters_df = cluster_similar_docs(
        documents(spark, texts), width, threshold, group_sets
    )
    assert_same_rows(
        clusters_df.collect(),
        [(n, len(shingle_sets[n]), expected_clusters[n]) for n in texts],
    )


@pytest.mark.parametrize(("width", "threshold", "group_sets"), SETTINGS)
def test_finds_all_similar_pairs_of_distinct_sets(spark, width, threshold, group_sets):
    texts = generate_near_duplicates(10 + width)
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in texts.items()
    }
    representatives = {
        n: (
            min(m for m in shingle_sets if shingle_sets[m] == shingles)
            if shingles
            else n
        )
        for n, shingles in shingle_sets.items()
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), width, threshold, group_sets
    )
    assert (
        dict(members_df.select("doc_id", "representative_id").collect())
        == representatives
    )
    expected = brute_force.similar_sets(
        {n: shingle_sets[n] for n in representatives.values()}, threshold
    )
    assert len(expected) > 30
    assert_same_rows(pairs_df.collect(), expected)


def test_clusters_pairs_at_exact_threshold_and_very_long_texts(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(f"w{n}" for n in range(start, end))

    texts = {
        1: make_text(0, 23),
        2: make_text(0, 20),
        3: make_text(100, 123),
        4: make_text(100, 119),
    }
    texts |= {
        5: make_text(1000, 201_000),
        6: make_text(10_000, 210_000),
        7: make_text(100_000, 300_000),
    }
    clusters_df = cluster_similar_docs(documents(spark, texts), width=4, threshold=0.85)
    assert dict(clusters_df.drop("n_shingles").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
    }


def test_large_cluster_opens_linear_number_of_candidate_groups(spark, monkeypatch):
    rng = Random(0)
    candidate_counts = []
    original_open = TokenGroupMatrix.open
    base_words = words(rng, 150)
    edit_positions = (rng.randrange(150) for _ in range(3000))
    variants = [
        [*base_words[:pos], f"edit{n}", *base_words[pos:]]
        for n, pos in enumerate(edit_positions)
    ]
    texts = dict(enumerate(map(" ".join, [*variants, base_words])))

    def count_and_open(matrix, candidates, **options):
        candidate_counts.append(candidates.count())
        return original_open(matrix, candidates, **options)

    monkeypatch.setattr(TokenGroupMatrix, "open", count_and_open)
    clusters_df = cluster_similar_docs(documents(spark, texts), group_sets=4)
    assert clusters_df.filter("component_id = 0").count() == len(texts)
    assert sum(candidate_counts) < 5 * len(texts)


def test_variants_without_base_document_form_many_clusters(spark):
    rng, texts = Random(1), {}
    base_words = words(rng, 140)
    for doc_id in range(500):
        edit_positions = {rng.randrange(5, 60), rng.randrange(70, 130)}
        texts[doc_id] = " ".join(
            f"edit{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )
    shingle_sets = {n: brute_force.shingles(text, 4) for n, text in texts.items()}
    threshold = Fraction(85, 100)
    expected = brute_force.components(
        shingle_sets, brute_force.similar_sets(shingle_sets, threshold)
    )
    clusters_df = cluster_similar_docs(
        documents(spark, texts), 4, threshold, group_sets=16
    )
    assert (
        dict(clusters_df.drop("n_shingles").collect()) == expected
        and 20 < len(set(expected.values())) < 480
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (None, "a b"),
        (5, ""),
        (6, ""),
        (7, "c"),
        (7, "d"),
        (8, "d"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(), [(3,), (None,), (5,), (6,), (7,)]
    )


@pytest.mark.parametrize("max_task_links", [0, 60, 10**6])
def test_connected_components_on_chain_star_and_random_edges(spark, max_task_links):
    rng = Random(2)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(999, n) for n in range(300, 600)]
        + [(7, 7), (3, 2)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), max_task_links
    )
    assert_same_rows(
        components_df.collect(), brute_force.components(sum(edges, ()), edges).items()
    )


def test_connected_components_avoids_single_partition_shuffle(spark, written_plans):
    edges = [(n, n + 1) for n in range(-50, 50)] + [
        (2**63 - 1, 77),
        (77, -(2**63)),
        (99, 99),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(4)
    )
    assert_same_rows(
        components_df.collect(), brute_force.components(sum(edges, ()), edges).items()
    )
    assert written_plans and not any(
        "SinglePartition" in plan for plan in written_plans
    )
