"""Size estimation and repartitioning for compute-heavy stages, which Spark would partition by input size alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

_TASKS_PER_CORE = 4
# Parquet splits only at row group boundaries, so scans with fewer bytes per core than this leave some cores idle.
_BYTES_PER_CORE = 64 * 2**20


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to parse across all cores, unless the scan is large enough to use them."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_size_bytes(df) >= num_cores * _BYTES_PER_CORE
        else df.repartition(num_cores)
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count that adaptive execution won't coalesce."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    # With the default count, Spark would reuse an earlier shuffle on these keys, which it may coalesce into one task.
    return df.repartition(
        (
            target_partitions
            if target_partitions < shuffle_partitions
            else shuffle_partitions + 1
        ),
        *keys,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a table, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
