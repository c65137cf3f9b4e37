"""Test benchmark decontamination against a brute-force n-gram lookup."""

from random import Random

import numpy as np
import pytest

from tallylake.errors import DataError
from tallylake.llm import decontamination
from tallylake.llm.decontamination import decontaminate, mark_contamination
from tallylake.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, create_df, random_text, words

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(14))


def benchmark(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "max_shard_bytes", [2**20, 600], ids=["one shard", "several shards"]
)
def test_contamination_matches_brute_force(spark, max_shard_bytes):
    rng = Random(4)
    source_words = words(rng, 120)

    def sample_excerpt() -> str:
        start = rng.randrange(100)
        return rng.choice([" ", ", ", "_\n"]).join(
            source_words[start : start + rng.randrange(1, 22)]
        )

    items = [(n, sample_excerpt()) for n in range(5, 25)] + [
        (5, "É 7"),
        (None, "nameless"),
        (30, None),
        (31, "?!"),
    ]
    texts = {
        n: f"{random_text(rng, rng.randrange(300))} {sample_excerpt().upper()} é{sample_excerpt()}"
        for n in range(80)
    }
    texts |= {
        80: None,
        81: "",
        82: "É 7",
        83: "é 7",
        84: "nameless",
        85: " ".join(source_words * 500),
    }
    expected = brute_force.contamination(texts, items)
    marked_df = mark_contamination(
        documents(spark, texts),
        benchmark(spark, items * 2),
        max_shard_bytes=max_shard_bytes,
    )
    for row in marked_df.collect():
        assert (row.n_words, row.n_hit, row.item_ids) == expected.pop(row.doc_id)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
    assert not expected


def test_ignores_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "window_hashes",
        lambda self, width: np.zeros(self.bounds[-1], np.uint64),
    )
    scanner = decontamination._ContaminationScanner(
        decontamination._ContaminationScanner.index([("1", b"a b"), ("2", b"c d")], 2)
    )
    assert scanner([b"a c b a", b"b c d"])["item_ids"] == [[], ["2"]]


def test_drops_documents_at_least_five_percent_contaminated(spark):
    texts = {1: BENCHMARK_ITEM + " x" * 266, 2: BENCHMARK_ITEM + " x" * 267, 3: None}
    assert set(
        collect_by_id(
            decontaminate(
                documents(spark, texts), benchmark(spark, [(1, BENCHMARK_ITEM)])
            )
        )
    ) == {2, 3}
    assert decontaminate(documents(spark, texts), benchmark(spark, [])).count() == 3


def test_removes_contaminated_spans(spark):
    texts = {
        1: f"😀 é ({BENCHMARK_ITEM.upper()}) and {BENCHMARK_ITEM}",
        2: "clean",
        3: None,
    }
    cleaned_df = decontaminate(
        documents(spark, texts), benchmark(spark, [(1, BENCHMARK_ITEM)]), remove="spans"
    )
    assert dict(cleaned_df.collect()) == {1: "😀 é () and ", 2: "clean", 3: None}


def test_raises_when_item_exceeds_max_shard_bytes(spark):
    with pytest.raises(DataError, match="max_shard_bytes"):
        mark_contamination(
            documents(spark, {}),
            benchmark(spark, [(1, BENCHMARK_ITEM)]),
            max_shard_bytes=10,
        )
