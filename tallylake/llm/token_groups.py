"""Token-group matrix: an index that groups similar shingle sets and stores their token union.

A query's overlap with a group's union is an upper bound on its overlap with any member, so members
are only compared with queries that overlap the union enough. The matrix is sparse and indexed by
token, so a query is never matched with a group that shares none of its tokens.

Tokens are ordered by the number of groups that contain them. Given the first token that two sets
share, their overlap is at most the number of tokens either has from that token onwards. This gives
each token in a set a *reach*: the largest size of another set that could still meet the threshold.
Only a set's few rarest tokens have enough reach, so only those are probed (prefix filtering).
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    when,
)

from tallylake.llm.batches import SLICE_BYTES, to_list_array, slice_by_size
from tallylake.llm.components import local_connected_components
from tallylake.llm.words import NON_WHITESPACE, TokenizedTexts, lengths_to_offsets
from tallylake.operators.reshape import named
from tallylake.operators.sparse_join import sparse_join
from tallylake.operators.versions import get_salt_count, with_group_totals
from tallylake.runtime import materialise

# Limits on the average number of sets and tokens per group. Larger groups are split.
GROUP_SETS, GROUP_TOKENS = 256, 2**17

_GROUP_SCHEMA = (
    "group_id bigint, "
    "body struct<doc_ids: array<bigint>, tokens: array<bigint>, membership: binary>"
)
_PROBE_SCHEMA = (
    "group_id bigint, doc_id bigint, token bigint, size bigint, reach bigint"
)
_PAIR_SCHEMA = "left_id bigint, right_id bigint, n_shared bigint, n_union bigint"
_COLUMN_BATCH_SIZE = 2**13


class _Group(NamedTuple):
    """An unpacked group: its members, sorted token union and member-by-token membership matrix."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray


def _unpack_group(body: pa.StructScalar) -> _Group:
    doc_ids = body["doc_ids"].values.to_numpy()
    tokens = body["tokens"].values.to_numpy()
    packed = np.frombuffer(body["membership"].as_buffer(), np.uint8).reshape(
        len(doc_ids), -1
    )
    return _Group(
        doc_ids, tokens, np.unpackbits(packed, axis=1, count=len(tokens)).view(bool)
    )


def _build_groups(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch, batch["n_bytes"]):
            members = rows["members"].flatten()
            offsets = lengths_to_offsets(rows["members"].value_lengths())
            words = TokenizedTexts(members.field("text").to_pylist(), NON_WHITESPACE)
            shingles, bounds = words.shingle_sets(width)
            sizes, unions, bitmaps = np.diff(bounds), [], []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                group_shingles = shingles[bounds[start] : bounds[end]]
                union, columns = np.unique(group_shingles, return_inverse=True)
                membership = np.zeros((end - start, len(union)), bool)
                membership[
                    np.repeat(np.arange(end - start), sizes[start:end]), columns
                ] = True
                unions.append(union)
                bitmaps.append(np.packbits(membership, axis=1).tobytes())
            body = {
                "doc_ids": to_list_array(offsets, members.field("doc_id")),
                "tokens": to_list_array(
                    lengths_to_offsets([len(u) for u in unions]), np.concatenate(unions)
                ),
                "membership": pa.array(bitmaps, pa.binary()),
            }
            bodies = pa.StructArray.from_arrays(body.values(), list(body))
            yield pa.record_batch({"group_id": rows["group_id"], "body": bodies})


def _generate_probes(
    group_id: pa.Scalar,
    body: pa.StructScalar,
    shared: pa.ListScalar,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    """Yield probes for each member's tokens that occur in other groups and have enough reach."""
    group, (numerator, denominator) = _unpack_group(body), threshold.as_integer_ratio()
    columns, n_groups = (
        shared.values.field(name).to_numpy() for name in ("pos", "n_groups")
    )
    rarest_first = columns[np.lexsort((columns, n_groups))]
    for doc_id, mask in zip(group.doc_ids, group.holds, strict=True):
        size = np.count_nonzero(mask)
        tokens = group.tokens[rarest_first[mask[rarest_first]]]
        reach = (
            np.arange(len(tokens), 0, -1) * (numerator + denominator) // numerator
            - size
        )
        in_prefix = reach * denominator >= size * numerator
        fields = (group_id.as_py(), doc_id, tokens[in_prefix], size, reach[in_prefix])
        yield np.stack(np.broadcast_arrays(*fields))


def _open(
    queries: pa.StructScalar, target: pa.StructScalar, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield similar pairs across two groups, or within `queries` if `target` is null."""
    query_group, (numerator, denominator) = (
        _unpack_group(queries),
        threshold.as_integer_ratio(),
    )
    if target.is_valid:
        target_group = _unpack_group(target)
        _, query_cols, target_cols = np.intersect1d(
            query_group.tokens, target_group.tokens, True, return_indices=True
        )
    else:
        target_group = query_group
        query_cols = target_cols = np.flatnonzero(
            np.count_nonzero(query_group.holds, axis=0) > 1
        )
    sizes = np.count_nonzero(query_group.holds, axis=1)
    in_union = query_group.holds[:, query_cols]
    candidates = np.flatnonzero(
        np.count_nonzero(in_union, axis=1) * denominator >= sizes * numerator
    )
    if not len(candidates):
        return
    left = in_union[candidates]
    right = target_group.holds[:, target_cols]
    n_shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(query_cols), _COLUMN_BATCH_SIZE):
        block = np.s_[:, start : start + _COLUMN_BATCH_SIZE]
        n_shared += (
            left[block].astype(np.float32) @ right[block].astype(np.float32).T
        ).astype(int)
    n_union = (
        sizes[candidates, None]
        + np.count_nonzero(target_group.holds, axis=1)
        - n_shared
    )
    is_similar = n_shared * denominator >= n_union * numerator
    if target_group is query_group:
        is_similar &= candidates[:, None] < np.arange(len(right))
    rows, columns = np.nonzero(is_similar)
    pair_ids = np.sort(
        [query_group.doc_ids[candidates[rows]], target_group.doc_ids[columns]], axis=0
    )
    yield np.vstack([pair_ids, n_shared[is_similar], n_union[is_similar]])


def _find_spanning_edges(
    queries: pa.StructScalar, target: pa.StructScalar, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield at most one edge per member, preserving the similar pairs' connected components."""
    for pairs in _open(queries, target, threshold):
        nodes, roots = local_connected_components(pairs[0], pairs[1])
        yield np.stack([roots, nodes])[:, roots != nodes]


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[np.ndarray]], schema: str
) -> DataFrame:
    """Flat-map rows with `func`, which yields integer arrays of shape (n_columns, n_rows)."""
    names = [field.split()[0] for field in schema.split(", ")]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for block in (block for row in rows for block in func(*row) if block.size):
            buffer.append(block)
            n_bytes += block.nbytes
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(np.hstack(buffer)), names)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), names)

    return df.mapInArrow(map_batches, schema)


def _merge_probes(probes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate probes by token and `keys`, keeping the widest bounds so that no match is lost."""
    aggs = named(
        size="min(size)", reach="max(reach)", slack="max(slack)", n_sets="sum(n_sets)"
    )
    return probes.groupBy("token", *keys).agg(*aggs)


def _passes_size_filter(query: str, target: str) -> Column:
    """Check whether two probes of a token could be a similar pair, with the smaller set as target.

    The smaller set's reach must be at least its own size, i.e. its `slack` must be non-negative.
    """
    within_reach = f"{target}.size <= {query}.reach AND {query}.size <= {target}.reach"
    return expr(f"{within_reach} AND {target}.slack >= 0")


def _group_pairs(matches: DataFrame) -> DataFrame:
    group_ids = "query.group_id, target.group_id"
    pairs = matches.select(
        *named(left=f"least({group_ids})", right=f"greatest({group_ids})")
    )
    return pairs.filter("left <> right").distinct()


def assign_groups(sets: DataFrame, group_sets: int = GROUP_SETS) -> DataFrame:
    """Add `group_id` to sets (`row`, `n_shingles`, `min_hash`).

    Sets are grouped by MinHash, which collides with probability equal to their Jaccard similarity.
    Any grouping gives the same pairs; a good one leaves fewer groups to verify.
    """
    n_parts = (
        f"ceil(greatest(count(*) / {group_sets}, sum(n_shingles) / {GROUP_TOKENS}))"
    )
    with_parts = with_group_totals(
        sets, ["min_hash"], named(parts=n_parts), ["row"], having="parts > 1"
    )
    return with_parts.withColumn(
        "group_id", expr("xxhash64(min_hash, pmod(xxhash64(row), parts))")
    )


class TokenGroupMatrix:
    """Materialised index of texts (`group_id`, `doc_id`, `text`), each with at least one word."""

    def __init__(self, texts: DataFrame, width: int, threshold: Fraction):
        self._threshold = threshold
        member = struct("doc_id", make_valid_utf8("text").alias("text"))
        members = collect_set(member).cast(
            "array<struct<doc_id: bigint, text: binary>>"
        )
        grouped = texts.groupBy("group_id").agg(
            *named(members=members, n_bytes="sum(octet_length(text))")
        )
        build_groups = partial(_build_groups, width=width)
        self._groups = materialise(grouped.mapInArrow(build_groups, _GROUP_SCHEMA))
        probes = materialise(self._find_probes())
        self._probes = probes.select("*", *named(slack="reach - size", n_sets="1L"))

    def _find_probes(self) -> DataFrame:
        tokens = self._groups.select(
            "group_id", posexplode("body.tokens").alias("pos", "token")
        )
        with_counts = with_group_totals(
            tokens,
            ["token"],
            named(n_groups="count(*)"),
            ["group_id"],
            having="n_groups > 1",
        )
        shared_agg = named(shared="collect_list(struct(pos, n_groups))")
        shared = with_counts.filter("n_groups > 1").groupBy("group_id").agg(*shared_agg)
        generate_probes = partial(_generate_probes, threshold=self._threshold)
        return _flat_map(
            self._groups.join(shared, "group_id"), generate_probes, _PROBE_SCHEMA
        )

    def best_candidates(self) -> DataFrame:
        """Return group pairs, matching each probe only to the highest-slack group for its token.

        This gives at most one pair per probe, yet connects most of each near-duplicate cluster.
        """
        best_target = "max(struct(slack, group_id, size, reach))"
        probes = materialise(_merge_probes(self._probes, "group_id"))
        with_target = with_group_totals(
            probes, ["token"], named(target=best_target), ["group_id"]
        )
        matches = with_target.select(
            "target", *named(query="struct(group_id, size, reach)")
        )
        return materialise(
            _group_pairs(matches.filter(_passes_size_filter("query", "target")))
        )

    def all_candidates(self, components: DataFrame | None = None) -> DataFrame:
        """Return every pair of groups that could contain a similar pair of sets.

        Given known `components` (`node`, `component`), pairs within a component may be skipped. For
        each token, a group's largest component is kept separate and the rest are pooled under a
        group-specific `side`. Probes are joined to sides before groups, so tokens unique to a large
        component add no cost. Individual documents are never paired here.
        """
        probes = self._probes.withColumn("component", lit(None).cast("long"))
        if components is not None:
            labelled = self._probes.join(
                components.toDF("doc_id", "component"), "doc_id", "left"
            )
            window = Window.partitionBy("token", "group_id")
            largest = expr(
                "max_by(component, struct(isnotnull(component), n_sets, component))"
            )
            largest_or_null = when(
                col("component") == largest.over(window), col("component")
            )
            probes = _merge_probes(labelled, "group_id", "component").withColumn(
                "component", largest_or_null
            )
        side = expr(
            "struct(component, IF(component IS NULL, group_id, NULL) AS pooled_in)"
        )
        by_group = materialise(
            _merge_probes(probes.withColumn("side", side), "group_id", "side")
        )
        by_side = materialise(_merge_probes(by_group, "side").filter("slack >= 0"))
        queries = by_group.selectExpr("token", "struct(*) AS query")
        targets = by_group.selectExpr("token", "side", "struct(*) AS target")
        joined = queries.join(by_side.alias("other"), "token")
        cross_side = joined.filter(
            _passes_size_filter("query", "other") & expr("query.side <> side")
        )
        matches = cross_side.select("token", "side", "query").join(
            targets, ["token", "side"]
        )
        return _group_pairs(matches.filter(_passes_size_filter("query", "target")))

    def _bodies(self, candidates: DataFrame) -> DataFrame:
        """Fetch both group bodies for each pair, salting the join to avoid skew from hot groups."""
        salt = f"pmod(xxhash64(left, right), {get_salt_count(candidates.sparkSession)})"
        join_keys = named(group_id="explode(array(left, right))", salt=salt)
        salted = candidates.select("left", "right", *join_keys)
        replicated = sparse_join(
            self._groups, salted.select("group_id", "salt").distinct(), "group_id"
        )
        joined = salted.join(replicated.hint("merge"), ["group_id", "salt"])
        body_aggs = named(
            queries="any_value(body) FILTER (WHERE group_id = left)",
            target="any_value(body) FILTER (WHERE group_id = right)",
        )
        return (
            joined.groupBy("left", "right").agg(*body_aggs).select("queries", "target")
        )

    def open(
        self, candidates: DataFrame, own_groups: bool, all_pairs: bool
    ) -> DataFrame:
        """Prune queries by their overlap with the candidate group's union, then verify the rest.

        `candidates` should be materialised. With `own_groups`, sets are also compared within their
        own group. The result has `left_id` < `right_id`. With `all_pairs`, it contains every similar
        pair with `n_shared` and `n_union`; otherwise, only enough edges to connect the same sets.
        """
        bodies = self._bodies(candidates)
        if own_groups:
            multi_doc_groups = self._groups.filter("size(body.doc_ids) > 1")
            bodies = bodies.unionByName(
                multi_doc_groups.select(*named(queries="body")), True
            )
        if all_pairs:
            return _flat_map(
                bodies, partial(_open, threshold=self._threshold), _PAIR_SCHEMA
            )
        find_edges = partial(_find_spanning_edges, threshold=self._threshold)
        return _flat_map(bodies, find_edges, "left_id bigint, right_id bigint")
