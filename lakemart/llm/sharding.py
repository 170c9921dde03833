"""Sharding by best-fit-decreasing bin packing of groups that must not be split.

Bin packing is sequential, so it runs in two stages. First, groups are hashed into bounded partitions (the ``lane``
column), and each partition is packed into buckets (the ``parcel`` column) with 1/n of a shard's capacity. The buckets,
nearly all of them full, are then packed into shards. The second stage reads one small row per bucket, so its input
scales with the number of shards and partitions, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.best_fit import pack, pack_evenly
from lakemart.operators.groups import per_key
from lakemart.operators.partitioning import repartition_for_fan_out
from lakemart.operators.running import sum_before, with_running_aggregates
from lakemart.storage.scratch import materialize

# Target number of buckets across all shards, subject to the per-shard minimum.
_TARGET_BUCKETS = 2**14
_MIN_BUCKETS_PER_SHARD = 8


def assign_shards(
    rows: DataFrame,
    group: str,
    size: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot`` (its position in the shard), both zero-based and contiguous.

    Rows with the same ``group`` value, including null, share a shard and have adjacent slots. Pass either a shard
    ``capacity``, in units of ``size``, to use as few shards as the packing can find, or a number of ``shards``, to
    minimise the capacity and so balance shard sizes. A group larger than the capacity gets its own shard, and too few
    groups leave the last shards empty. A null or negative size counts as 0. Duplicate rows each get their own slot.
    All columns are carried through, so pass only ids and sizes, and join long texts to the result.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed = materialize(
        rows.select(
            F.struct("*").alias("row"),
            # A hash collision is harmless: the two groups just end up in the same shard.
            F.xxhash64(group).alias("group"),
            F.greatest(F.col(size).cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    groups = materialize(
        per_key(
            keyed, ["group"], F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    group_count, total_size = groups.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()

    buckets_per_shard = max(
        _MIN_BUCKETS_PER_SHARD,
        _TARGET_BUCKETS // (shards or total_size // capacity + 1),
    )
    bucket_capacity = max(1, (capacity or total_size // shards) // buckets_per_shard)
    bucketed = materialize(
        _pack_buckets(groups, group_count // lane_groups + 1, bucket_capacity)
    )
    pack_fn = (
        partial(pack, capacity=capacity)
        if capacity
        else partial(pack_evenly, count=shards)
    )
    group_shards = bucketed.join(_pack_shards(bucketed, pack_fn), "parcel").select(
        "group", "shard", "rows_before"
    )

    # Compute slots with a range-partitioned ranking, so no single task has to process a whole shard or large group.
    assigned = materialize(
        keyed.join(group_shards, "group").withColumn("tie", F.xxhash64("row"))
    )
    ranked = with_running_aggregates(
        assigned, ["shard", "group", "tie"], rank=sum_before(F.lit(1))
    )
    slot = F.col("rank") - F.col("rows_before")
    input_cols = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked.select(*input_cols, "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write rows that have a ``shard`` and ``slot`` to a new folder as Parquet, partitioned by shard.

    A large shard is written by several tasks. Reading its files in name order yields its slots in order.
    """
    range_partitioned = assigned.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    range_partitioned.write.partitionBy("shard").parquet(folder)


def _pack_buckets(groups: DataFrame, num_partitions: int, capacity: int) -> DataFrame:
    """Assign each group to a bucket. The bucket id, ``parcel``, is the smallest group key in the bucket."""

    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="lane").sort_values("group")
        return pdf.assign(
            parcel=pdf["group"]
            .groupby(pack(pdf["size"].to_numpy(), capacity))
            .transform("min")
        )

    df = repartition_for_fan_out(
        groups.withColumn("lane", F.pmod("group", F.lit(num_partitions))), "lane"
    )
    return df.groupBy("lane").applyInPandas(
        pack_partition, "group bigint, size bigint, rows bigint, parcel bigint"
    )


def _pack_shards(
    bucketed: DataFrame, pack_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each bucket (``parcel``) with its ``shard`` and the total row count of all earlier shards."""

    def pack_all(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("parcel")
        shard = pack_fn(pdf["size"].to_numpy())
        counts = pdf["rows"].groupby(shard).sum().to_numpy()
        return pdf[["parcel"]].assign(
            shard=shard.astype(np.int32), rows_before=(counts.cumsum() - counts)[shard]
        )

    buckets = bucketed.groupBy("parcel").agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows")
    )
    return materialize(
        buckets.groupBy().applyInPandas(
            pack_all, "parcel bigint, shard int, rows_before bigint"
        )
    )
