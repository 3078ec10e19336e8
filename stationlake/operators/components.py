"""Connected components for multiple graphs in a single DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from stationlake.sources.storage import Scratch, materialize

# Edges a task buffers before contracting them; uses about 100 MB of working memory.
_MAX_EDGES_PER_MERGE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (graph, node, component) for each connected node in the undirected edges (graph, a, b).

    Node IDs must be integers, and ``component`` is the ID of one node in the component. In each iteration, every
    task computes the local components of its partition, and each node is mapped to the lowest-hash representative
    found by any task. The edges are then contracted, and this repeats until none remain. Reseeding the hash on each
    iteration eliminates a constant fraction of the nodes, even for a long path spread across all partitions
    (Bögeholz, Brand and Todor, 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining = scratch.materialize(_deduplicate_edges(edges), "links")
        mappings: list[DataFrame] = []
        while not mappings or not remaining.isEmpty():
            mapping = scratch.materialize(
                _choose_representatives(remaining, seed=len(mappings)), "leaders"
            )
            mappings.append(mapping)
            contracted = _deduplicate_edges(
                _relabel_endpoint(
                    _relabel_endpoint(remaining, "a", mapping), "b", mapping
                )
            )
            previous, remaining = remaining, scratch.materialize(contracted, "links")
            scratch.release(previous)

        labels = mappings.pop().withColumnRenamed("leader", "component")
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.withColumnRenamed("node", "leader"), ["graph", "leader"], "left"
            ).select(
                "graph", "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels, "components")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        "graph", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized.filter(col("a") != col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.withColumns(
        {f"{endpoint}_hash": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    candidates = hashed.mapInArrow(
        _contract_partition, edges.toDF("graph", "node", "choice").schema
    )
    return candidates.groupBy("graph", "node").agg(
        min_by("choice", xxhash64("choice", lit(seed))).alias("leader")
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, representatives: DataFrame
) -> DataFrame:
    joined = edges.join(
        representatives.withColumnRenamed("node", endpoint), ["graph", endpoint]
    )
    return joined.drop(endpoint).withColumnRenamed("leader", endpoint)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_PER_MERGE:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-hash node in its component, using vectorized union-find with path compression."""
    graphs = edges["graph"].dictionary_encode()
    columns = [
        np.stack([graphs.indices, edges[f"{endpoint}_hash"], edges[endpoint]])
        for endpoint in "ab"
    ]
    (graph_indices, _, node_ids), endpoints = np.unique(
        np.concatenate(columns, axis=1), axis=1, return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    nodes = pa.array(node_ids, edges["a"].type)
    return pa.record_batch(
        {
            "graph": graphs.dictionary.take(graph_indices),
            "node": nodes,
            "choice": nodes.take(root),
        }
    )
