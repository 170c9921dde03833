"""Stratified sampling with exact stratum sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.groups import per_key


def with_sample_flag(
    df: DataFrame, stratum_col: str, id_col: str, sampling_interval: int, seed: int
) -> DataFrame:
    """Add ``sampled``, true for exactly ceil(n / ``sampling_interval``) of each stratum's n rows. Null is a stratum.

    Each row's unique id is hashed with the seed and the lowest hashes are selected, so the sample doesn't depend
    on row order or partitioning. A histogram of the hashes with sqrt(n) bins locates each stratum's cutoff, so
    only the bins and the rows of the cutoff bin are sorted, never the whole stratum.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), id_col).alias("number"), id_col)
    stratified = df.withColumns({"_stratum": F.struct(stratum_col), "_lot": sort_key})
    with_sizes = stratified.join(
        per_key(stratified, ["_stratum"], F.count("*").alias("_size")), "_stratum"
    )
    binned = with_sizes.withColumn(
        "_bin", F.floor(F.col("_lot.number") / 2.0**64 * F.sqrt("_size"))
    )
    sample_size = F.ceil(F.col("_size") / sampling_interval)
    preceding_count = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("_bin")
    ) - F.col("count")
    histogram = (
        binned.groupBy("_stratum", "_size", "_bin")
        .count()
        .withColumn("_needed", sample_size - preceding_count)
    )
    cutoff_bins = histogram.filter(F.col("_needed").between(1, F.col("count")))

    rank_in_bin = F.row_number().over(
        Window.partitionBy("_stratum", "_bin").orderBy("_lot")
    )
    candidates = binned.join(cutoff_bins, ["_stratum", "_bin"]).withColumn(
        "_place", rank_in_bin
    )
    cutoffs = candidates.filter(F.col("_place") == F.col("_needed")).select(
        "_stratum", F.col("_lot").alias("_cutoff")
    )
    is_sampled = F.col("_lot") <= F.col("_cutoff")
    return stratified.join(cutoffs, "_stratum").select(
        *df.columns, is_sampled.alias("sampled")
    )
