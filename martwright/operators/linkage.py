"""Record linkage: group records that are connected, directly or transitively, by shared values."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import enrich
from martwright.operators.rows import union_all
from martwright.session import (
    materialize,
    materialize_and_aggregate,
    materialize_as_parquet,
)


def group_linked_records(
    records: DataFrame, id_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return each id with its ``group_id`` (the smallest id in the group) and ``group_size``.

    Ids must be unique. Records are linked when they match on any link column; nulls never
    match. Records that share a value are connected only to the smallest id with that value,
    so the edge count stays linear rather than quadratic even if millions share it.
    """
    records = materialize(records.select(F.col(id_column).alias("node"), *link_columns))
    links = records.unpivot("node", list(link_columns), "link", "value").dropna()
    link_stats = links.groupBy("link", "value").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    edges = enrich(
        links,
        link_stats.filter(F.col("holders") > 1),
        ["link", "value"],
        "inner",
        probe=links,
    )

    components = connected_components(edges.select("node", "other"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_df = enrich(components, groups, ["component"], probe=components)
    grouped_df = records.select("node").join(linked_df, "node", "left")
    return grouped_df.select(
        F.col("node").alias(id_column),
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` that has an edge to an ``other`` node.

    Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node takes the label of the lowest-hash node among itself and its
    neighbours, and nodes with the same label are merged. The graph shrinks by a constant factor
    per iteration, so chains of any length need a logarithmic number of iterations and linear work.
    """
    label_maps = []
    edges = materialize(_drop_self_loops(edges))
    for seed in itertools.count():
        label_maps.append(
            materialize_as_parquet(
                _label_by_min_neighbour(_symmetrize_edges(edges), seed)
            )
        )
        edges, edge_count = materialize_and_aggregate(
            _drop_self_loops(_relabel(edges, label_maps[-1])), F.count("*")
        )
        if not edge_count:
            break

    # Composing the label maps in reverse keeps each join as small as the graph was in that iteration.
    # Labels of different components never collide, because a label is always a node of its own component.
    components = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = components.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined_df = enrich(label_map, final_labels, ["label"], probe=label_map)
        components = joined_df.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return materialize(components.withColumnRenamed("label", "component"))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return union_all(
        [
            edges,
            edges.select(F.col("other").alias("node"), F.col("node").alias("other")),
        ]
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    node_hash = F.xxhash64("node", F.lit(seed))
    other_hash = F.xxhash64("other", F.lit(seed))
    min_hash_node = F.when(node_hash < other_hash, F.col("node")).otherwise(
        F.col("other")
    )
    return edges.groupBy("node").agg(
        F.min_by(min_hash_node, F.least(node_hash, other_hash)).alias("label")
    )


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled_df = edges
    for endpoint in ("node", "other"):
        labeled_df = enrich(
            relabeled_df,
            labels.withColumnRenamed("node", endpoint),
            [endpoint],
            probe=edges,
        )
        relabeled_df = labeled_df.withColumn(endpoint, F.col("label")).drop("label")
    return relabeled_df
