"""Distributed connected components for undirected graphs."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.sizing import build_lookup_table
from feedmart.session import materialize

EDGES_PER_TASK = 200_000

# Pickle the edge contraction code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    graph_keys: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `component`: the smallest node connected to each row's `node`, including the node itself."""
    labelled = nodes.join(
        find_connected_components(edges, graph_keys, edges_per_task),
        [*graph_keys, "node"],
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def find_connected_components(
    edges: DataFrame,
    graph_keys: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each `node` to the smallest node in its component, as `component`. The smallest node itself gets no row.

    `edges` has the columns node and other, and should be materialized. `graph_keys` identify independent graphs.

    Small-star and large-star steps alternate until every component is a star (Kiveris et al., 2014). They never
    add edges, and halve the length of a chain in each iteration. Each step is an aggregation and a join, so the
    edges of a high-degree node are not collected in one task. Between iterations, each task contracts the paths
    in its own partition into stars to speed up convergence. Each iteration is materialized as a table, which
    truncates the query plan and resets its size estimates.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    current_edges = edges.filter(F.col("node") != F.col("other")).select(
        *graph_keys, *endpoints
    )
    num_partitions = current_edges.count() // edges_per_task + 1
    while True:
        current_edges = materialize(
            current_edges.distinct()
            .repartition(num_partitions)
            .mapInArrow(_contract_edges, current_edges.schema),
            bulky=True,
        )
        if _is_star_forest(current_edges, graph_keys):
            return current_edges.withColumnRenamed("other", "component")
        current_edges = _large_star(_small_star(current_edges, graph_keys), graph_keys)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition and yield edges that point directly to each component's smallest node."""
    parents, schema = {}, None

    def find_root(node: tuple) -> tuple:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for *graph_key, node, other in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            low, high = sorted(
                (find_root((*graph_key, node)), find_root((*graph_key, other)))
            )
            if low != high:
                parents[high] = low
    if parents:
        yield pa.record_batch(
            list(zip(*((*node, find_root(node)[-1]) for node in parents))), schema
        )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = edges.join(_find_min_neighbours(edges, graph_keys), [*graph_keys, "node"])
    return joined.select(
        *graph_keys, relinked_node.alias("node"), F.col("least").alias("other")
    )


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges, graph_keys).withColumnRenamed(
        "node", "other"
    )
    joined = edges.join(min_neighbours, [*graph_keys, "other"], "left")
    return joined.select(
        *graph_keys, "node", F.coalesce("least", "other").alias("other")
    )


def _find_min_neighbours(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return build_lookup_table(
        edges, [*graph_keys, "node"], F.min("other").alias("least")
    )


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *graph_keys, F.posexplode(F.array("other", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy(*graph_keys, "end").agg(
        F.count("*").alias("degree"), F.max("is_greater").alias("is_greater")
    )
    return degrees.filter((F.col("is_greater") == 1) & (F.col("degree") > 1)).isEmpty()
