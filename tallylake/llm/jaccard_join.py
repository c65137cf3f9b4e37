"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Texts are split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by
its set of `width`-word shingles, and a shorter text forms a single shingle. Shingles are compared
by 64-bit hash and sets by 128-bit hash. Nothing else is approximate, and no candidate is dropped.

Null and empty texts have no shingles and never match. Rows with a null `doc_id` are excluded from
matching because an edge cannot reference them. Rows with the same id form one node in the
similarity graph. Columns other than `doc_id` and `text` are ignored.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, struct

from tallylake.llm.batches import Fields, to_list_array, apply_text_udf
from tallylake.llm.components import connected_components
from tallylake.llm.token_groups import GROUP_SETS, TokenGroupMatrix, assign_groups
from tallylake.llm.words import NON_WHITESPACE, TokenizedTexts
from tallylake.operators.reshape import named
from tallylake.operators.sparse_join import sparse_join
from tallylake.operators.versions import latest_per_key, with_group_totals
from tallylake.runtime import materialise, scratch_scope

DEFAULT_WIDTH = 5
DEFAULT_THRESHOLD = Fraction(4, 5)

# Oversampling factor: shingles tested for uniqueness over the minimum needed to prune a document.
_WITNESS_MARGIN = Fraction(5, 3)

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, min_hash bigint, witnesses array<bigint>"
)


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with identical shingle sets share one representative."""

    pairs: DataFrame
    members: DataFrame


def _row_key() -> Column:
    return struct(*named(doc_id="bigint(doc_id)", text_hash="xxhash64(text)")).alias(
        "row"
    )


def _compute_sketches(texts: list[bytes], width: int, threshold: Fraction) -> Fields:
    shingles, bounds = TokenizedTexts(texts, NON_WHITESPACE).shingle_sets(width)
    shingle_sets = np.split(shingles, bounds[1:-1])
    sample_indices = np.flatnonzero(
        (shingles & 255) <= int(255 * _WITNESS_MARGIN * (1 - threshold))
    )
    return {
        "n_shingles": np.diff(bounds),
        "digest": [
            blake2b(s, digest_size=16).digest() if len(s) else None
            for s in shingle_sets
        ],
        "min_hash": [s[0] if len(s) else None for s in shingle_sets],
        "witnesses": to_list_array(
            np.searchsorted(sample_indices, bounds), shingles[sample_indices]
        ),
    }


def _find_isolated_docs(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ids of documents with too many unique shingles to match any other document.

    This applies the group upper bound with all other documents as a single group. `witnesses` holds
    the shingles sampled from a fixed hash range, which are counted across the whole corpus. All
    other shingles are assumed to be shared.
    """
    tokens = sketches.select("doc_id", explode("witnesses").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        *named(doc_id="min(doc_id)", n_holders="count(*)")
    )
    unique_counts = (
        token_counts.filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(*named(n_unique="count(*)"))
    )
    sizes = sketches.groupBy("doc_id").agg(
        *named(size="max(n_shingles)", n_rows="count(*)")
    )
    numerator, denominator = threshold.as_integer_ratio()
    below_threshold = (
        f"n_rows = 1 AND (size - n_unique) * {denominator} < size * {numerator}"
    )
    return sizes.join(unique_counts, "doc_id").filter(below_threshold).select("doc_id")


def _index(
    docs: DataFrame, width: int, threshold: Fraction | float, group_sets: int
) -> tuple[DataFrame, TokenGroupMatrix]:
    """Return all rows with their `representative_id`, and the token-group matrix of candidates."""
    threshold = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    sketch_fn = partial(_compute_sketches, width=width, threshold=threshold)
    with scratch_scope(docs.sparkSession) as retain:
        sketched = docs.select(
            _row_key(),
            apply_text_udf("text", _SKETCH_SCHEMA, lambda: sketch_fn).alias("set"),
        )
        sketches = materialise(sketched.select("row", "row.doc_id", "set.*"))
        aggregations = named(
            first="min(IF(doc_id IS NOT NULL, row, NULL))", n_rows="count(*)"
        )
        rows = with_group_totals(
            sketches.drop("witnesses"),
            ["digest"],
            aggregations,
            ["row"],
            having="n_rows > 1",
        )
        rows = retain(
            rows.withColumn("first", coalesce("first", "row")).drop("digest", "n_rows")
        )
        distinct_sets = rows.filter(
            "row = first AND doc_id IS NOT NULL AND n_shingles > 0"
        )
        candidates = distinct_sets.join(
            _find_isolated_docs(sketches, threshold), "doc_id", "left_anti"
        )
        candidates = materialise(
            candidates.select("row", "n_shingles", "min_hash").distinct()
        )
        group_assignments = retain(
            assign_groups(candidates, group_sets).select("row", "group_id")
        )
    texts = sparse_join(docs.select(_row_key(), "text"), group_assignments, "row")
    representative = named(
        representative_id="IF(doc_id IS NOT NULL, first.doc_id, NULL)"
    )
    return (
        rows.select("doc_id", "n_shingles", *representative),
        TokenGroupMatrix(
            texts.select("group_id", "row.doc_id", "text"), width, threshold
        ),
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = DEFAULT_WIDTH,
    threshold: Fraction | float = DEFAULT_THRESHOLD,
    group_sets: int = GROUP_SETS,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least `threshold`.

    `pairs` has `left_id`, `right_id`, `n_shared` and `n_union` for each pair of representatives.
    `members` has `doc_id`, `n_shingles` and `representative_id` (the smallest id with the same set)
    for each input row. A cluster of n near-duplicates produces O(n^2) pairs; use
    `cluster_similar_docs` to avoid enumerating them.
    """
    with scratch_scope(docs.sparkSession) as retain:
        members, matrix = _index(docs, width, threshold, group_sets)
        pairs = matrix.open(
            materialise(matrix.all_candidates()), own_groups=True, all_pairs=True
        )
        return SimilarPairs(retain(pairs), retain(members))


def cluster_similar_docs(
    docs: DataFrame,
    width: int = DEFAULT_WIDTH,
    threshold: Fraction | float = DEFAULT_THRESHOLD,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` per input row.

    `component_id` is the smallest id in the document's connected component, in the graph defined by
    `find_similar_pairs`. It is computed in two passes. The first compares each set against its own
    group and the best candidate groups. The second checks only the remaining candidates that could
    merge two components, which avoids enumerating all pairs within a cluster.
    """
    with scratch_scope(docs.sparkSession) as retain:
        members, matrix = _index(docs, width, threshold, group_sets)
        duplicate_edges = members.filter("doc_id <> representative_id").select(
            "representative_id", "doc_id"
        )
        best_candidates = matrix.best_candidates()
        edges = materialise(
            matrix.open(best_candidates, own_groups=True, all_pairs=False)
        )
        clusters = connected_components(edges.union(duplicate_edges))
        remaining = matrix.all_candidates(clusters).join(
            best_candidates, ["left", "right"], "left_anti"
        )
        edges = materialise(
            matrix.open(materialise(remaining), own_groups=False, all_pairs=False)
        )
        clusters = connected_components(edges.union(clusters)).toDF(
            "doc_id", "component"
        )
        labelled = members.join(clusters, "doc_id", "left")
        component = named(component_id="coalesce(component, doc_id)")
        return retain(labelled.select("doc_id", "n_shingles", *component))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate the corpus to one row per `cluster_similar_docs` cluster, preserving its columns.

    The row with the smallest id in each cluster is kept, with ties broken by the highest text hash.
    Rows with a null id are always kept.
    """
    with scratch_scope(docs.sparkSession) as retain:
        clusters = cluster_similar_docs(docs, **options).filter("doc_id IS NOT NULL")
        id_counts = clusters.groupBy("doc_id", "component_id").count()
        typed_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
        duplicates = id_counts.filter("doc_id <> component_id OR count > 1")
        duplicates = retain(
            duplicates.select(typed_id, *named(stays="doc_id = component_id"))
        )
    rows = docs.select("doc_id", *named(text_hash="xxhash64(text)", row="struct(*)"))
    tied_rows = sparse_join(rows, duplicates.filter("stays"), "doc_id", "left_semi")
    unique_rows = sparse_join(rows, duplicates, "doc_id", "left_anti")
    return unique_rows.union(
        latest_per_key(tied_rows, ["doc_id"], ["text_hash"])
    ).select("row.*")
