"""Exact bitmap set operations on dense integers, such as sequential IDs and hours.

Each block of 64 values is shuffled as a single 64-bit bitmap. Sparse values give the same results, at the
cost of a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.storage.scratch import materialize

BLOCK_SIZE = 64
# Maximum number of blocks in a key-hash bitmap filter (8 MiB of bits). More keys only raise the false positive rate.
SIEVE_BLOCKS = 2**20


def build_block_bitmaps(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` and ``block`` into a bitmap of the values present (``bits``) and a row count (``rows``).

    A block is identified by its start value. Rows with a null value form a null block.
    """
    mask = F.expr(f"shiftleft(1L, int(pmod(`{column}`, {BLOCK_SIZE})))")
    return df.groupBy(*keys, _block_start(column).alias("block")).agg(
        F.bit_or(mask).alias("bits"), F.count("*").alias("rows")
    )


def count_rows_and_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``row_count`` and ``distinct_count``, the number of distinct non-null values."""
    return build_block_bitmaps(df, column).agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum(F.bit_count("bits"))).alias("distinct_count"),
    )


def find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return all rows in blocks that contain a duplicate value."""
    duplicate_blocks = build_block_bitmaps(df, column).filter(
        F.col("rows") > F.bit_count("bits")
    )
    block_starts = materialize(duplicate_blocks.select(F.col("block").alias("_block")))
    return df.join(block_starts, _block_start(column) == F.col("_block"), "left_semi")


def split_by_key_bitmap(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may be in ``other_df`` and definite non-matches.

    Each row is checked against a bitmap of the key hashes in ``other_df``. Equal values only have equal hashes if their
    types match, so keys with mismatched types are excluded from the hash.
    """
    same_type_keys = [
        key for key in keys if df.select(key).dtypes == other_df.select(key).dtypes
    ]
    key_hash = F.xxhash64(F.lit(0), *same_type_keys)
    block = F.pmod(F.shiftright(key_hash, 32), SIEVE_BLOCKS)
    bit = F.pmod(key_hash, BLOCK_SIZE).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = other_df.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))
    joined = df.join(F.broadcast(bitmap), block == F.col("_block"), "left")
    is_set = F.getbit(F.zeroifnull("_bits"), bit) == 1
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def find_consecutive_runs(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Find runs of consecutive values per key, ``first`` to ``last`` inclusive. Runs are split at block boundaries."""

    def find_run_edges(shifted_bits: Column) -> Column:
        edges = F.col("bits").bitwiseAND(F.bitwise_not(shifted_bits))
        block_values = F.sequence("block", F.col("block") + (BLOCK_SIZE - 1))
        return F.filter(block_values, lambda _, index: F.getbit(edges, index) == 1)

    runs = F.arrays_zip(
        find_run_edges(F.shiftleft("bits", 1)),
        find_run_edges(F.shiftrightunsigned("bits", 1)),
    )
    return build_block_bitmaps(df, column, *keys).select(
        *keys, F.inline(runs).alias("first", "last")
    )


def _block_start(column: str) -> Column:
    return F.col(column) - F.pmod(column, BLOCK_SIZE)
