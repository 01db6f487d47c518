"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import map_batches
from tillroll.operators.joins import skew_aware_join
from tillroll.scratch import stage


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null bigint columns. Each iteration contracts every partition's edges into stars, then
    applies pointer jumping (relinking nodes to their grandparents) to halve long chains. Each task emits at most one
    parent per node, and the join on parents is salted, so a huge component never ends up in a single task.
    """
    edges = edges.toDF("node", "parent")
    while True:
        edges = stage(edges, "edges")
        # The graph is usually far smaller than the corpus, so partition by edge count instead of the session default.
        num_partitions = edges.count() // edges_per_task + 1
        star_edges = map_batches(
            edges.repartition(num_partitions, "node"),
            _contract_edges,
            "node bigint, parent bigint",
        )
        star_edges = stage(star_edges.distinct().coalesce(num_partitions), "stars")
        unconverged_nodes = stage(
            _find_unconverged_nodes(star_edges).coalesce(num_partitions), "unsettled"
        )
        if unconverged_nodes.isEmpty():
            return star_edges.toDF("node", "root")
        with_grandparents = skew_aware_join(
            star_edges, unconverged_nodes, ["parent"], "left"
        ).coalesce(num_partitions)
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Find nodes with multiple parents, or both a parent and children. ``above`` holds each node's smallest parent."""
    child_nodes = star_edges.select("node", F.col("parent").alias("above"))
    parent_nodes = star_edges.select(
        F.col("parent").alias("node"), F.lit(None).alias("above")
    )
    node_stats = (
        child_nodes.union(parent_nodes)
        .groupBy(F.col("node").alias("parent"))
        .agg(
            F.min("above").alias("above"),
            F.count("above").alias("parents"),
            F.count_if(F.isnull("above")).alias("row_count"),
        )
    )
    return node_stats.filter("parents > 1 OR (parents = 1 AND row_count > 0)").drop(
        "parents"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each non-root node points to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
