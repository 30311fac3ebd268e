"""Connected components over an edge list of integer node IDs."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import StageFn
from adtally.operators.joins import join_group_columns
from adtally.workers import ship_library


def connected_components(
    edges: DataFrame, stage: StageFn, links_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest ID in its connected component.

    ``edges`` has two ID columns in either order. In each iteration, every task first contracts the
    edges in its partition. If that does not yield one star per component, a large-star and a
    small-star step (Kiveris et al., 2014) merge the results across partitions. The iteration count
    is logarithmic in component size, and a high-degree node's edges are never gathered in one task.
    """
    ship_library(edges.sparkSession)
    contract_edges = partial(_contract_partition_edges, links_per_task=links_per_task)
    edges = edges.toDF("id", "root").select(
        F.col("id").cast("long"), F.col("root").cast("long")
    )
    while True:
        edges = stage(edges)
        num_tasks = ceil(edges.count() / links_per_task)
        if not num_tasks:
            return edges
        stars = stage(
            edges.coalesce(num_tasks).mapInArrow(contract_edges, "id long, root long")
        )
        if num_tasks == 1 or _are_disjoint_stars(stars):
            return stars
        edges = _small_star(stage(_large_star(stars)))


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(num_nodes)``."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce an edge list to one edge from each non-root ID to the smallest ID in its component."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[find_component_roots(len(ids), *np.split(nodes, 2))]
    return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch], links_per_task: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer, num_edges = [first_batch], len(first_batch)
        while num_edges < links_per_task and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            num_edges += len(batch)
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        yield from build_star_edges(*endpoints).to_batches()


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = stars.select(
        F.posexplode(F.array("root", "id")).alias("has_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("id").alias("node")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_group_columns(
        edges.toDF("id", "node"), min_neighbours, "node", how="left"
    )
    return joined.select("id", F.coalesce("smallest", "node").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("id").agg(F.min("root").alias("smallest"))
    source_id = F.when(F.col("root") == F.col("smallest"), F.col("id")).otherwise(
        F.col("root")
    )
    return (
        join_group_columns(edges, min_neighbours, "id")
        .select(source_id, "smallest")
        .toDF("id", "root")
        .distinct()
    )
