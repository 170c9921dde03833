"""SparkSession configuration and helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name")
Result = TypeVar("Result")

# The settings in this module only affect performance and output readability, never job results.
TUNING_DEFAULTS = {
    # Split skewed join partitions at a lower threshold, even if it adds a shuffle. Order line rows are small, so
    # Spark's default would leave ten million of them in a single task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    # The default, INT96, is slow to write and has no statistics, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap file listing parallelism, which would otherwise launch one task per file in a batch or table.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression dominates planning time for short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches reuse a few hundred stages, which would be recompiled at the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "lakemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` tuning options override the library defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str] = TUNING_DEFAULTS
) -> None:
    """Apply defaults for unset config keys. They are not reverted, because DataFrames are evaluated lazily."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Future[Result]]:
    """Run independent Spark actions concurrently and wait for all of them to finish.

    A failed action does not cancel the others. Its exception is raised by calling ``result()`` on its future.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }


def collect_concurrent_results(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all actions with :func:`run_concurrently`, then return the results in order or raise the first failure."""
    return [
        future.result()
        for future in run_concurrently(spark, dict(enumerate(actions))).values()
    ]
