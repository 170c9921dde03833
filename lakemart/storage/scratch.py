"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lakemart.storage.files import Folder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if path := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return path
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakemart-"))
    return sc.getCheckpointDir()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory of the enclosing :func:`scratch_scope`, or the application's if there is none."""
    return _scope.get() or _get_application_scratch_dir(
        spark, get_checkpoint_dir(spark)
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so that they don't accumulate in a long-running stream."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder(
        "scratch"
    ) as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This truncates the lineage, pins non-deterministic results, and gives downstream steps accurate size
    statistics and column pruning. Unlike a cache, it survives executor loss.
    """
    return _written(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the scratch files from its intermediate steps."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _written(compute(), path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_application_scratch_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).new_subfolder("scratch", until_exit=True)
