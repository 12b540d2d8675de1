"""Connected components of a graph whose node IDs are hashes."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import Batches, map_batches
from martwright.llm.workspace import Workspace
from martwright.operators.joins import enrich


def label_components(
    edges: DataFrame, workspace: Workspace, task_edges: int = 1_000_000
) -> DataFrame:
    """Assign a ``component`` label to every endpoint of the materialized (``node``, ``other``) edges.

    In each pass, tasks compute local components over chunks of ``task_edges`` edges, every node takes
    its minimum label, and nodes with the same label are contracted. Because node IDs are randomly ordered,
    the graph shrinks by a constant factor even if each edge is processed in isolation. Edges are never
    grouped by node, so even a node with a third of all edges causes no task skew.
    """
    partitioned = edges.select("node", "other").coalesce(
        max(1, math.ceil(edges.count() / task_edges))
    )
    local_labels = map_batches(
        partitioned,
        partial(_label_local_components, task_edges),
        "node long, component long",
    )
    labels = workspace.store(
        local_labels.groupBy("node").agg(F.min("component").alias("component"))
    )

    contracted = edges.select("node", "other")
    for endpoint in ("node", "other"):
        contracted = enrich(
            contracted,
            labels.withColumnRenamed("node", endpoint),
            [endpoint],
            probe=edges,
        )
        contracted = contracted.withColumn(endpoint, F.col("component")).drop(
            "component"
        )
    remaining_edges = workspace.store(
        contracted.filter(F.col("node") != F.col("other")).distinct()
    )
    if remaining_edges.isEmpty():
        return labels
    final_labels = label_components(remaining_edges, workspace, task_edges).toDF(
        "component", "final"
    )
    resolved = enrich(labels, final_labels, ["component"], probe=labels)
    return workspace.store(
        resolved.select("node", F.coalesce("final", "component").alias("component"))
    )


def _label_local_components(task_edges: int, batches: Batches) -> Batches:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["other"].to_numpy()]]
        )
        while buffer.shape[1] > task_edges:
            yield _label_by_min_node(buffer[:, :task_edges])
            buffer = buffer[:, task_edges:]
    yield _label_by_min_node(buffer)


def _label_by_min_node(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.record_batch({"node": nodes, "component": nodes[parents]})
