"""Graph algorithms on group membership tables that avoid generating the pairwise edges within a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize

# Number of edges a task contracts at a time. Larger chunks mean fewer iterations.
EDGES_AT_ONCE = 2**20
# Approximate maximum size of a PageRank block. A task holds the scores of its block's nodes in memory.
MEMBERS_PER_BLOCK = 2**22
# Larger groups are not assigned to a block and stay distributed across partitions.
LARGEST_GROUP_IN_BLOCK = 2**14


def connected_components(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Find the connected components of the graph in which nodes that share a ``group_col`` value are adjacent.

    Returns ``node_col`` and ``component``, the component's minimum node (its root). Roots themselves are omitted.
    Each group is initialized as a star centred on its minimum node.
    """
    group_bounds = per_key(
        memberships,
        [group_col],
        F.min(node_col).alias("low"),
        F.max(node_col).alias("_top"),
    )
    star_edges = memberships.join(
        group_bounds.filter(F.col("low") < F.col("_top")), group_col
    )
    return connected_components_from_edges(
        star_edges.select(node_col, "low").distinct(), node_col, "low"
    )


def connected_components_from_edges(
    edge_list: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Like :func:`connected_components`, for undirected edges between ``node_col`` and ``neighbour_col``.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which converge in logarithmically many iterations. Before each iteration, every task contracts its local edges
    into stars, which eliminates most of the iterations.
    """
    edges = edge_list.select(
        F.greatest(node_col, neighbour_col).alias("high"),
        F.least(node_col, neighbour_col).alias("low"),
    )
    edges = _contract_edges(edges.filter(F.col("high") > F.col("low")))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias(node_col), F.col("low").alias("component"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node of each node's component, given in-memory edges between nodes numbered from 0."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame) -> DataFrame:
    materialized = materialize(edges)
    coalesced = materialized.coalesce(materialized.count() // EDGES_AT_ONCE + 1)
    return materialize(coalesced.mapInArrow(_to_star_edges, materialized.schema))


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= EDGES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from every non-root node to the root of its local component."""
    for edges in _chunk_batches(batches):
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        root = local_connected_components(*endpoints.reshape(2, -1), len(nodes))
        is_leaf = nodes != nodes[root]
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def _find_parents(edges: DataFrame) -> DataFrame:
    return per_key(edges, ["high"], F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    with_parents = edges.join(
        _find_parents(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return with_parents.select(
        "high", F.coalesce("parent", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    with_parents = edges.join(_find_parents(edges), "high")
    endpoint = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_parents.select(
        endpoint.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a smaller centre."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("leads_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("leads_down").alias("leads_down")
    )
    return (
        degrees.filter((F.col("leads_down") == 1) & (F.col("edges") > 1)).count() == 0
    )


def pagerank(members: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each non-isolated ``node``, weighting edges by the number of shared groups.

    ``members`` holds distinct ``group`` and ``node`` pairs with the group's ``size``. Scores propagate from nodes to
    groups and back: a node receives each group's total outflow minus its own. This is exact and generates no edges.

    Groups are hash-partitioned into blocks once. Each iteration shuffles one value in each direction between a node
    and each block containing it. Scores are never broadcast, as that would collect them on the driver every iteration.
    """
    members = members.filter(F.col("size") > 1)
    fits_in_block = F.col("size") <= LARGEST_GROUP_IN_BLOCK
    num_blocks = max(
        members.sparkSession.sparkContext.defaultParallelism,
        members.count() // MEMBERS_PER_BLOCK + 1,
    )
    large_groups = materialize(members.filter(~fits_in_block))
    small_groups = members.filter(fits_in_block).withColumn(
        "block", F.pmod(F.hash("group"), num_blocks)
    )
    # Unlike files, a cache preserves partitioning and sort order. Partitions lost by an executor are recomputed.
    small_groups = (
        small_groups.repartitionById(num_blocks, "block")
        .sortWithinPartitions("block", "group")
        .persist()
    )
    try:
        nodes = materialize(_compute_node_strengths(small_groups, large_groups))
        uniform_score = 1 / max(nodes.count(), 1)
        scored = nodes.withColumn("score", F.lit(uniform_score))
        next_score = (1 - damping) * uniform_score + damping * F.sum(
            F.col("pool") - F.col("outflow")
        )
        for _ in range(iterations):
            outflows = scored.select(
                "node", "blocks", (F.col("score") / F.col("strength")).alias("outflow")
            )
            contributions = _sum_outflows_in_blocks(
                small_groups, outflows, num_blocks
            ).unionByName(_sum_outflows_across_partitions(large_groups, outflows))
            scores = contributions.groupBy("node").agg(next_score.alias("score"))
            scored = materialize(nodes.join(scores.hint("merge"), "node"))
    finally:
        small_groups.unpersist()
    return scored.select("node", "score")


def _compute_node_strengths(
    small_groups: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return each ``node`` with its ``strength`` (weighted degree) and the ``blocks`` that contain it."""
    degree = F.sum(F.col("size") - 1).alias("links")
    block_degrees = small_groups.groupBy("block", "node").agg(degree)
    large_group_degrees = large_groups.groupBy("node").agg(degree)
    by_node = block_degrees.unionByName(
        large_group_degrees, allowMissingColumns=True
    ).groupBy("node")
    return by_node.agg(
        F.sum("links").alias("strength"),
        F.sort_array(F.collect_list("block")).alias("blocks"),
    )


def _sum_outflows_in_blocks(
    members: DataFrame, outflows: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each member's ``node``, ``outflow`` and group total (``pool``) without shuffling ``members``."""
    block_outflows = outflows.select(
        F.explode("blocks").alias("block"), "node", "outflow"
    ).repartitionById(num_blocks, "block")
    member_outflows = members.join(
        block_outflows.hint("shuffle_hash"), ["block", "node"]
    )
    return member_outflows.select(
        "node",
        "outflow",
        F.sum("outflow").over(Window.partitionBy("block", "group")).alias("pool"),
    )


def _sum_outflows_across_partitions(
    members: DataFrame, outflows: DataFrame
) -> DataFrame:
    """Like :func:`_sum_outflows_in_blocks`, for groups of any size."""
    member_outflows = members.join(outflows.hint("merge"), "node")
    group_totals = per_key(member_outflows, ["group"], F.sum("outflow").alias("pool"))
    return member_outflows.join(group_totals, "group").select("node", "outflow", "pool")
