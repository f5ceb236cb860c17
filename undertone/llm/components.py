"""Distributed connected components using iterative partition-local contraction.

In each iteration, every task contracts its edges into stars. A node seen by several tasks connects their stars, and
the resulting edges between star roots form the next, smaller graph. Roots are chosen by hash, so even a path graph
shrinks by a constant fraction per iteration. A high-degree node produces only one row per task.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, xxhash64

from undertone.limits import TASK_ROWS
from undertone.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected ``edges`` (two columns of the same type).

    Each component is identified by one of its nodes. Self-loops and edges with a null endpoint are ignored.
    """
    # Each edge has two endpoints, and each endpoint is held in memory twice during dictionary encoding.
    task_edges = max(TASK_ROWS.of(edges.sparkSession) // 4, 1)
    with scratch_scope() as persist_result:
        edges = materialize(edges.toDF("node", "component").filter("node != component"))
        root_mappings = []
        while edge_count := edges.count():
            hashed_df = edges.select("*", xxhash64("node"), xxhash64("component"))
            coalesced_df = hashed_df.coalesce(ceil(edge_count / task_edges))
            stars = materialize(
                coalesced_df.mapInArrow(
                    partial(_contract_partition, task_edges), edges.schema
                )
            )
            roots = stars.groupBy("node").agg(
                min_by("component", xxhash64("component")).alias("centre")
            )
            root_mappings.append(roots)
            root_edges = (
                stars.join(roots, "node")
                .filter("component != centre")
                .select("component", "centre")
            )
            edges = materialize(root_edges.distinct().toDF("node", "component"))

        labels = (
            root_mappings.pop().toDF("node", "component") if root_mappings else edges
        )
        for roots in reversed(root_mappings):
            joined_df = roots.join(
                materialize(labels).withColumnRenamed("node", "centre"),
                "centre",
                "left",
            )
            labels = joined_df.select(
                "node", coalesce("component", "centre").alias("component")
            )
        return persist_result(labels)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``first_id``, to distinct ``(node, first_id, ...)`` rows."""
    labelled_df = materialize(nodes.join(connected_components(edges), "node", "left"))
    connected_df = labelled_df.filter("component IS NOT NULL")
    isolated_df = labelled_df.filter("component IS NULL")
    min_ids = materialize(
        connected_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    result_df = connected_df.join(min_ids, "component").unionByName(
        isolated_df.withColumn("component_id", col("first_id"))
    )
    return result_df.select(*nodes.columns, "component_id")


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest and return new labels. ``labels[i]`` is the lowest node connected to ``i``."""
    labels = labels.copy()
    while (needs_union := labels[left] != labels[right]).any():
        left = labels[left[needs_union]]
        right = labels[right[needs_union]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _contract_partition(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= task_edges:
            yield _contract_edges(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield _contract_edges(buffer)


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node in ``batches`` to the node with the lowest hash in its local component."""
    endpoints = pa.concat_arrays(
        [batch.column(i) for i in (0, 1) for batch in batches]
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate(
        [batch.column(i).to_numpy() for i in (2, 3) for batch in batches]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    roots = union_components(
        np.arange(len(nodes)), *np.split(np.argsort(hash_order)[node_indices], 2)
    )
    return pa.record_batch([nodes, nodes.take(roots)], ["node", "component"])
