"""Connected components by iterative graph contraction.

The method follows randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration relabels every node with the ID of a connected node that
has a low random priority, then drops self-loops. The graph shrinks by an expected constant factor
per iteration, even for a single long chain. Each task also contracts its own edges locally, which
avoids the many iterations that a small remaining graph would otherwise need.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from healthfeeds.operators.joins import lookup_join
from healthfeeds.scratch import materialize_with_count, materialize

# A task contracts about this many edges at a time, which bounds its memory usage.
SLAB_EDGES = 500_000


def connected_components(edges: DataFrame, slab_edges: int = SLAB_EDGES) -> DataFrame:
    """Find the connected components of an edge list with ``source`` and ``target`` columns.

    Returns ``node`` and ``component`` for every node with an edge to another node. The component
    label is the ID of an arbitrary node in that component.
    """
    edges = edges.select("source", "target").filter(col("source") != col("target"))
    edges, edge_count = materialize_with_count(edges, "edges")
    mappings = []
    for seed in count():
        mapping_df = materialize(
            _choose_names(edges, edge_count, seed, slab_edges), "components"
        )
        mappings.append(mapping_df)
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping_df), "target", mapping_df
        )
        edges, edge_count = materialize_with_count(
            relabelled_df.filter(col("source") != col("target")).distinct(), "edges"
        )
        if not edge_count:
            break

    # Compose the mappings from smallest to largest so that each is joined only once.
    labels_df = mappings.pop()
    while mappings:
        labels_df = _relabel_nodes(mappings.pop(), "component", labels_df)
    return labels_df.select("node", "component")


def _relabel_nodes(rows: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(
        col("node").alias(column), col("component").alias("_name")
    )
    joined_df = lookup_join(rows, labels_df, [column])
    return joined_df.withColumn(column, coalesce("_name", column)).drop("_name")


def _choose_names(
    edges: DataFrame, edge_count: int, seed: int, slab_edges: int
) -> DataFrame:
    """Map each node to the lowest-priority connected node found by any task."""
    node_type = edges.schema["source"].dataType.simpleString()

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_batches(batches, slab_edges):
            yield _contract_edges(chunk)

    # Rebalance to co-locate each node's edges and split skewed partitions. Coalesce into full
    # chunks, since a few edges spread over many tasks would need many more iterations.
    return (
        edges.hint("rebalance", "source")
        .coalesce(edge_count // slab_edges + 1)
        .withColumns(
            {
                f"{endpoint}_priority": xxhash64(endpoint, lit(seed))
                for endpoint in edges.columns
            }
        )
        .mapInArrow(
            contract_partition,
            f"node {node_type}, component {node_type}, priority bigint",
        )
        .groupBy("node")
        .agg(F.min(struct("priority", "component"))["component"].alias("component"))
    )


def _buffer_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-priority node in its local component."""
    endpoints = pa.concat_tables(
        edges.select([endpoint, f"{endpoint}_priority"])
        .rename_columns(["node", "priority"])
        .cast(
            pa.schema(
                {"node": edges.schema.field(endpoint).type, "priority": pa.int64()}
            )
        )
        for endpoint in ("source", "target")
    )
    nodes = (
        endpoints.group_by(["node", "priority"], use_threads=False)
        .aggregate([])
        .sort_by("priority")
    )
    node_ids, priorities = (
        nodes[name].combine_chunks() for name in ("node", "priority")
    )
    left, right = (
        pc.index_in(edges[endpoint], node_ids).to_numpy()
        for endpoint in ("source", "target")
    )
    roots = find_component_roots(len(node_ids), left, right)
    return pa.record_batch(
        {
            "node": node_ids,
            "component": node_ids.take(roots),
            "priority": priorities.take(roots),
        }
    )


def find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges ``left``-``right``."""
    roots = np.arange(node_count)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
    return roots
