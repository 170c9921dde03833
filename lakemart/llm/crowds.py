"""Exact link counts within large clusters of similar sets, without materializing the pairs.

Each member is encoded as its symmetric *difference* from the cluster's consensus, the shingles found in most members.
Sets x and y then differ in ``|dx| + |dy| - 2 * shared`` shingles, where ``shared`` is the intersection size of their
differences. For a threshold ``t``, define a member's *excess* as ``|dx| * (1 + t) - |x| * (1 - t)``. Two members are
linked if and only if their excesses sum to at most ``2 * (1 + t) * shared``.

The *core* members (excess <= 0) therefore form a clique, whose links are counted by a linear-time sum at any size.
Only pairs involving the remaining *fringe* members need comparing, which is done in tiles of bounded size.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import flatten_lists
from lakemart.operators.graphs import local_connected_components
from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize

# Approximate number of members sampled to build a cluster's consensus. The sample does not affect the resulting links.
_CONSENSUS_SAMPLE_SIZE = 9
_BLOCK_SHINGLES = 2**20
_MIN_BLOCK_MEMBERS = 64
_MEMBERS_AT_ONCE = 2**10
_COLUMNS_AT_ONCE = 2**12


def count_cluster_links(
    clusters: DataFrame, sets: DataFrame, threshold: Fraction, block_size: int = 2**14
) -> DataFrame:
    """Return partial ``links`` counts per ``set_id`` that sum to the ``copies`` of its linked cluster members.

    ``clusters`` has ``set_id`` and the cluster id ``crowd``. ``sets`` has ``set_id``, ``copies`` and ``shingles``. Each
    output row also names a connected set in ``reaches``; these edges give the same connected components as all links.
    """
    members = materialize(_with_consensus_differences(clusters, sets, threshold))
    in_core = F.col("excess") <= 0
    num_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_blocks(condition: Column) -> Column:
        """Return the block count needed to bound block size and, given enough members, give every task a tile."""
        num_members = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.size("difference")))
        parallel_blocks = F.least(
            num_members / _MIN_BLOCK_MEMBERS, F.lit((2 * num_tasks) ** 0.5)
        )
        return F.ceil(
            F.greatest(
                num_members / block_size,
                num_shingles / _BLOCK_SHINGLES,
                parallel_blocks,
            )
        )

    cluster_stats = per_key(
        members,
        ["crowd"],
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("set_id"))).alias("core_least"),
        count_blocks(~in_core).alias("fringe_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    with_stats = members.join(materialize(cluster_stats), "crowd")
    core_links = (F.col("core_copies") - F.col("copies")).alias("links")
    core = with_stats.filter(in_core).select(
        "set_id", core_links, F.col("core_least").alias("reaches")
    )
    return core.union(
        _compare_in_tiles(
            with_stats.filter(F.col("fringe_blocks") > 0), in_core, threshold, num_tasks
        )
    )


def _with_consensus_differences(
    clusters: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    with_size = clusters.join(
        per_key(clusters, ["crowd"], F.count("*").alias("members")), "crowd"
    )
    sample = with_size.filter(
        (F.pmod(F.xxhash64("set_id"), "members") < _CONSENSUS_SAMPLE_SIZE)
        | (F.col("set_id") == F.col("crowd"))
    )
    grouped_sample = (
        sample.join(sets, "set_id").select("crowd", "shingles").groupBy("crowd")
    )
    consensus = materialize(
        grouped_sample.applyInArrow(
            _majority_shingles, "crowd bigint, usual array<bigint>"
        )
    )

    difference = F.concat(
        F.array_except("shingles", "usual"), F.array_except("usual", "shingles")
    )
    members = (
        clusters.join(sets, "set_id")
        .join(consensus, "crowd")
        .withColumn("difference", difference)
    )
    diff_weight = threshold.denominator + threshold.numerator
    size_weight = threshold.denominator - threshold.numerator
    excess = (
        F.size("difference").cast("bigint") * diff_weight
        - F.size("shingles").cast("bigint") * size_weight
    )
    return members.select(
        "crowd", "set_id", "copies", "difference", excess.alias("excess")
    )


def _majority_shingles(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        flatten_lists(voters["shingles"])[0], return_counts=True
    )
    return pa.table(
        {"crowd": voters["crowd"][:1], "usual": [shingles[2 * counts > len(voters)]]}
    )


def _compare_in_tiles(
    members: DataFrame, in_core: Column, threshold: Fraction, num_tasks: int
) -> DataFrame:
    """Compare each fringe block with every block in its cluster. Fringe blocks are numbered before core blocks."""
    id_hash = F.xxhash64("set_id")
    num_fringe = F.col("fringe_blocks")
    num_core = F.col("core_blocks")
    blocked = members.withColumn(
        "block",
        F.when(in_core, num_fringe + F.pmod(id_hash, num_core)).otherwise(
            F.pmod(id_hash, num_fringe)
        ),
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_fringe).otherwise(num_fringe + num_core) - 1
    )
    tiled = blocked.withColumn("partner", F.explode(partner_blocks)).select(
        "crowd",
        F.least("block", "partner").alias("row"),
        F.greatest("block", "partner").alias("column"),
        *("block", "set_id", "copies", "difference", "excess"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(
            tile, 2 * (threshold.denominator + threshold.numerator)
        )

    # Assign each cluster's tiles to tasks round-robin.
    tile_index = F.shiftright(F.col("column") * (F.col("column") + 1), 1) + F.col("row")
    assigned = tiled.withColumn(
        "task", F.pmod(F.hash("crowd") + tile_index, F.lit(num_tasks)).cast("int")
    )
    tiles = assigned.repartitionById(num_tasks, "task").groupBy(
        "task", "crowd", "row", "column"
    )
    return tiles.applyInArrow(
        compare_tile, "set_id bigint, links bigint, reaches bigint"
    )


def _count_tile_links(tile: pa.Table, overlap_weight: int) -> pa.Table:
    """Count a tile's links. Blocks are large to reduce shuffle, so compare them in batches to keep matrices small."""
    sides = (
        np.flatnonzero(pc.equal(tile["block"], tile[axis]))
        for axis in ("row", "column")
    )
    row_batches, col_batches = (
        np.array_split(side, len(side) // _MEMBERS_AT_ONCE + 1) for side in sides
    )
    batch_pairs = (
        combinations_with_replacement(row_batches, 2)
        if tile["row"][0] == tile["column"][0]
        else product(row_batches, col_batches)
    )
    set_ids, copies, excess = (
        tile[name].to_numpy() for name in ("set_id", "copies", "excess")
    )
    differences = tile["difference"].combine_chunks()

    links = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for rows, columns in batch_pairs:
        overlap = _intersection_sizes(differences.take(rows), differences.take(columns))
        adjacency = excess[rows, None] + excess[columns] <= overlap_weight * overlap
        if rows is columns:
            adjacency = np.triu(adjacency, 1)
        links[rows] += adjacency @ copies[columns]
        links[columns] += copies[rows] @ adjacency
        src, dst = np.nonzero(adjacency)
        components = local_connected_components(
            components[rows][src], components[columns][dst], len(tile)
        )[components]
    return pa.table(
        {"set_id": set_ids, "links": links, "reaches": set_ids[components]}
    ).filter(links > 0)


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices."""
    sides = []
    for sets in (left, right):
        values, offsets = flatten_lists(sets)
        order = np.argsort(values)
        sides.append(
            (
                values[order],
                np.repeat(np.arange(len(sets)), np.diff(offsets))[order],
                len(sets),
            )
        )
    common = np.intersect1d(sides[0][0], sides[1][0])
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_AT_ONCE):
        left_matrix, right_matrix = (
            _incidence_matrix(*side, common[start : start + _COLUMNS_AT_ONCE])
            for side in sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _incidence_matrix(
    values: np.ndarray, set_indices: np.ndarray, num_sets: int, columns: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix of which sets contain which ``columns``. Both ``values`` and ``columns`` must be sorted."""
    in_range = slice(
        np.searchsorted(values, columns[0]),
        np.searchsorted(values, columns[-1], "right"),
    )
    col_indices = np.searchsorted(columns, values[in_range])
    is_present = columns[col_indices] == values[in_range]
    matrix = np.zeros((num_sets, len(columns)), np.float32)
    matrix[set_indices[in_range][is_present], col_indices[is_present]] = 1
    return matrix
