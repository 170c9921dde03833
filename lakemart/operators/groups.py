"""Per-key aggregation and deduplication. Map-side partial aggregation reduces a hot key to a few shuffled rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_key(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate like ``groupBy(keys).agg(...)``, keeping a downstream join eligible for skew optimization.

    Adaptive execution splits a skewed join only if each side comes straight from a shuffle, and a join
    would reuse the shuffle of a plain aggregate. Grouping by the keys' hash as well yields the same groups
    but forces a separate shuffle for the join. It costs nothing if the result is small enough to broadcast.
    """
    hashed = df.withColumn("_key_hash", F.hash(*keys))
    if not aggregates:
        return hashed.select(*keys, "_key_hash").distinct().drop("_key_hash")
    return hashed.groupBy(*keys, "_key_hash").agg(*aggregates).drop("_key_hash")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by`` values. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``order_by`` values. Nulls sort first."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # The remaining columns break ties, so the result is deterministic across task retries.
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    deduplicated = per_key(
        df, keys, agg_func(F.struct(*order_by, *tiebreakers)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)
