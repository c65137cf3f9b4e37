"""Connected components of an edge list of any size, using randomised contraction."""

from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.operators.reshape import named
from tallylake.operators.versions import with_group_totals
from tallylake.runtime import materialise, scratch_scope

# A task processes this many edges in about a second, using about 100 MB.
MAX_EDGES_PER_TASK = 2**20


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(nodes))
    while True:
        left_root = labels[endpoints[: len(left)]]
        right_root = labels[endpoints[len(left) :]]
        if np.array_equal(left_root, right_root):
            return nodes, nodes[labels]
        np.minimum.at(
            labels, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `size` rows; the last may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _local_star_edges(
    batches: Iterator[pa.RecordBatch], factor: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, connect every node to the lowest-`rank` node in its component.

    A rank is the id times the odd `factor` modulo 2**64, so the modular inverse recovers the id.
    """
    multiplier, inverse = np.array([factor, pow(factor, -1, 2**64)], np.uint64).view(
        np.int64
    )
    for chunk in _rebatch(batches, size):
        ranks, min_ranks = local_connected_components(
            *(ids.to_numpy() * multiplier for ids in chunk.columns)
        )
        yield pa.record_batch(
            [ranks * inverse, min_ranks * inverse, min_ranks], ["left", "right", "rank"]
        )


def _contract_graph(
    edges: DataFrame, seed: int, max_task_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the lowest-rank node that any task finds it connected to.

    Returns each node's `centre` and the edges between centres. Seed 0 ranks by id, which contracts
    a star centred on its smallest id in one round; other seeds rank randomly, which shrinks even a
    long chain by a constant factor. A high-degree node's edges are combined before the first
    shuffle, and both joins are between materialised tables, so adaptive query execution can split
    that node's skewed partition.
    """
    factor = Random(seed).getrandbits(64) | 1 if seed else 1
    combine = partial(_local_star_edges, factor=factor, size=max(max_task_edges, 1))
    edges = materialise(
        edges.mapInArrow(combine, "left bigint, right bigint, rank bigint")
    )
    centre_agg = named(centre="min_by(right, rank)")
    centres = materialise(edges.groupBy(*named(node="left")).agg(*centre_agg))
    for endpoint in ("left", "right"):
        joined = edges.join(centres.toDF(endpoint, "centre"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("centre", endpoint)
    canonical_edge = named(left="least(left, right)", right="greatest(left, right)")
    return centres, materialise(
        edges.filter("left <> right").select(*canonical_edge).distinct()
    )


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with the smallest id in its connected `component`.

    `edges` must have two columns of non-null ids. The graph is contracted until no edges remain,
    then the labels are propagated back through the contractions. Each task first combines its own
    edges locally, `max_task_edges` at a time.
    """
    with scratch_scope(edges.sparkSession) as retain:
        labels, edges = _contract_graph(edges.toDF("left", "right"), 0, max_task_edges)
        contractions = []
        while not edges.isEmpty():
            contractions.append(labels)
            labels, edges = _contract_graph(edges, len(contractions), max_task_edges)
        labels = labels.toDF("node", "component")
        for centres in reversed(contractions):
            propagated = centres.join(
                labels.toDF("centre", "component"), "centre", "left"
            )
            component = named(component="coalesce(component, centre)")
            labels = materialise(propagated.select("node", *component))
        if contractions:
            labels = with_group_totals(
                labels, ["component"], named(smallest="min(node)"), ["node"]
            )
            labels = labels.select("node", *named(component="smallest"))
        return retain(labels)
