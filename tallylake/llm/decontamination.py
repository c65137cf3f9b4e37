"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word n-grams are broadcast as a hash set, and each task scans its own documents
against it, so the corpus is never shuffled. Hash matches are verified word by word to rule out
collisions.
"""

import math
from collections import defaultdict
from fractions import Fraction
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallylake.errors import DataError
from tallylake.llm.batches import Fields, apply_text_udf
from tallylake.llm.expressions import (
    let,
    group_overlapping_spans,
    split_around_spans,
    with_struct_fields,
)
from tallylake.llm.words import ALPHANUMERIC, HashSet, TokenizedTexts
from tallylake.operators.reshape import named, unique_column_name
from tallylake.runtime import materialise

# Maximum size of the benchmark text per broadcast. The index is about six times as large.
MAX_SHARD_BYTES = 8 * 2**20

_SCAN_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "spans array<struct<start: int, end: int, first: int, last: int>>"
)


class _ContaminationScanner:
    """Scans texts for n-grams from one benchmark shard."""

    def __init__(self, index: dict):
        self._index = index
        self._known = HashSet(index["hashes"])
        self._widths = np.unique(index["widths"]).tolist()

    @staticmethod
    def index(items: list[tuple[str, bytes]], width: int) -> dict:
        """Build a hash-sorted index of n-grams with their source items and `spelling` offsets."""
        tokenized = TokenizedTexts([text for _, text in items], ALPHANUMERIC)
        hashes, starts, _ = tokenized.windows(width)
        order = np.argsort(hashes)
        item_indices = tokenized.text_of(starts[order])
        vocab: dict[bytes, int] = {}
        words = tokenized.spelled(0, tokenized.bounds[-1])
        return {
            "hashes": hashes[order],
            "firsts": starts[order].astype(np.int32),
            "widths": np.minimum(tokenized.counts[item_indices], width).astype(
                np.int32
            ),
            "owners": item_indices.astype(np.int32),
            "item_ids": [item_id for item_id, _ in items],
            "spelling": np.array(
                [vocab.setdefault(w, len(vocab)) for w in words], np.int32
            ),
            "word_numbers": vocab,
        }

    def _items_with(self, ngram: tuple[bytes, ...], entry: int) -> frozenset[int]:
        """Return the indices of items containing `ngram`, checking all entries with its hash."""
        index = self._index
        entries = np.arange(
            entry, index["hashes"].searchsorted(index["hashes"][entry], "right")
        )
        entries = entries[index["widths"][entries] == len(ngram)]
        candidates = index["spelling"][
            index["firsts"][entries, None] + np.arange(len(ngram))
        ]
        is_match = (
            candidates == [index["word_numbers"].get(w, -1) for w in ngram]
        ).all(axis=1)
        return frozenset(index["owners"][entries[is_match]].tolist())

    def _verified_hits(
        self, tokenized: TokenizedTexts
    ) -> dict[int, list[tuple[int, int, frozenset[int]]]]:
        """Map each text index to its verified matches: (first word, last word, item indices)."""
        hits, match_cache = defaultdict(list), {}
        for width in self._widths:
            starts, entries = self._known.find(tokenized.window_hashes(width))
            text_indices = tokenized.text_of(starts)
            in_bounds = starts + width <= tokenized.bounds[text_indices + 1]
            for text_idx, first, entry in np.stack(
                [text_indices, starts, entries], axis=1
            )[in_bounds].tolist():
                ngram = tuple(tokenized.spelled(first, first + width))
                if ngram not in match_cache:
                    match_cache[ngram] = self._items_with(ngram, entry)
                if match_cache[ngram]:
                    hits[text_idx].append(
                        (first, first + width - 1, match_cache[ngram])
                    )
        return hits

    def __call__(self, texts: list[bytes]) -> Fields:
        tokenized = TokenizedTexts(texts, ALPHANUMERIC)
        item_ids = [[] for _ in texts]
        spans = [[] for _ in texts]
        for text_idx, hits in self._verified_hits(tokenized).items():
            item_indices = frozenset().union(*{items for _, _, items in hits})
            item_ids[text_idx] = [
                self._index["item_ids"][item_idx] for item_idx in item_indices
            ]
            merged: list[list[int]] = []
            for first, last in sorted(hit[:2] for hit in hits):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last)
                else:
                    merged.append([first, last])
            offset = int(tokenized.bounds[text_idx])
            spans[text_idx] = [
                (*tokenized.span(text_idx, a, b), a - offset, b - offset)
                for a, b in merged
            ]
        return {"n_words": tokenized.counts, "item_ids": item_ids, "spans": spans}


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into shards of at most `max_bytes` each."""
    items = benchmark.select(
        col("item_id").cast("string"),
        make_valid_utf8(coalesce("text", lit(""))).cast("binary").alias("text"),
    ).distinct()
    size = octet_length("text") + zeroifnull(octet_length("item_id")) + 1
    n_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        sizes = items.groupBy(shard_id).agg(
            F.sum(size).alias("total"), F.max(size).alias("item")
        )
        largest_shard, largest_item = sizes.agg(F.max("total"), F.max("item")).first()
        if (largest_shard or 0) <= max_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        if largest_item > max_bytes:
            raise DataError(
                f"a benchmark item of {largest_item:,} bytes needs a larger max_shard_bytes"
            )
        n_shards = math.ceil(n_shards * largest_shard / max_bytes)


def _scan_for_shard(shard: DataFrame, width: int) -> Column:
    items = [(item_id, bytes(text)) for item_id, text in shard.collect()]
    index = shard.sparkSession.sparkContext.broadcast(
        _ContaminationScanner.index(items, width)
    )
    return apply_text_udf(
        "text", _SCAN_SCHEMA, lambda: _ContaminationScanner(index.value)
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_share: Fraction = Fraction(1, 20),
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Measure the overlap between each document's `text` and the benchmark (`item_id`, `text`).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    n-gram is `width` consecutive words of a benchmark item. Shorter items form a single n-gram, and
    items without words have none. A word is a hit if it is part of any matching n-gram.

    All rows, including duplicates, are returned with their original columns. These columns are
    added, replacing any with the same name: `n_words`, `n_hit`, `item_ids` (distinct and sorted as
    strings; items with a null id produce hits but are not listed), `hit_spans` (in code points) and
    `contaminated` (true if there are hits and they make up at least `min_share` of the words). Null
    and empty texts have no words and are never contaminated.

    A benchmark larger than `max_shard_bytes` is broadcast one shard at a time, with one pass over
    the corpus per shard. Sharding does not affect the result.
    """
    scan_col = unique_column_name(docs, "_found")
    shard_col = unique_column_name(docs, "_more")
    first_shard, *other_shards = _shard_benchmark(benchmark, max_shard_bytes)
    scanned = docs.withColumn(scan_col, _scan_for_shard(first_shard, width))
    for shard in other_shards:
        merged = {
            n: concat(f"{scan_col}.{n}", f"{shard_col}.{n}")
            for n in ("item_ids", "spans")
        }
        scanned = materialise(scanned).withColumn(
            shard_col, _scan_for_shard(shard, width)
        )
        scanned = scanned.withColumn(
            scan_col, struct(f"{scan_col}.n_words", *named(**merged))
        ).drop(shard_col)

    def compute_metrics(span_groups: Column) -> Column:
        n_words = col(scan_col)["n_words"]
        zero = lit(0).cast("long")
        n_hit = aggregate(
            span_groups,
            zero,
            lambda acc, g: acc + array_max(g["last"]) - g[0]["first"] + 1,
        )
        hit_spans = transform(
            span_groups,
            lambda g: struct(*named(start=g[0]["start"], end=array_max(g["end"]))),
        )
        meets_threshold = n_hit * min_share.denominator >= n_words * min_share.numerator
        item_ids = array_sort(array_distinct(array_compact(col(scan_col)["item_ids"])))
        return struct(
            *named(
                n_words=n_words, n_hit=n_hit, item_ids=item_ids, hit_spans=hit_spans
            ),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )

    return with_struct_fields(
        scanned, let(group_overlapping_spans(col(scan_col)["spans"]), compute_metrics)
    ).drop(scan_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    **options,
) -> DataFrame:
    """Remove contaminated documents, or all hit spans, from the corpus, preserving its columns.

    See `mark_contamination` for options and edge cases. Texts without hits, including null texts,
    are left unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    packed = docs.select("text", struct("*").alias("row"))
    marked = mark_contamination(packed, benchmark, **options)
    if remove == "documents":
        return marked.filter("NOT contaminated").select("row.*")
    spans = col("hit_spans")
    cleaned = when(
        F.size(spans) > 0, array_join(split_around_spans(col("text"), spans), "")
    )
    rows = marked.select(
        col("row").withField("text", cleaned.otherwise(col("text"))).alias("row")
    )
    return rows.select("row.*")
