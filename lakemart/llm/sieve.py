"""A fixed-size Bloom filter that avoids shuffling most of a large table in a selective join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap is broadcast as 64-bit words, so it has at most 2**20 rows of two numbers regardless of input size.
_BLOOM_FILTER_BITS = 2**26


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus a few false positives for the subsequent join to remove.

    This is a Bloom filter with one hash function. A million keys give a false positive rate of 1.5%. The rate grows
    with more keys, but there are never false negatives.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    # Cast to the same key type, since equal numbers of different widths hash differently.
    keys = keys_df.select(F.col(key).try_cast(df.schema[key].dataType).alias(key))
    bitmap = keys.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    is_set = (word_index == F.col("_sieve_word")) & (
        F.getbit("_sieve_bits", bit_offset) == 1
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
