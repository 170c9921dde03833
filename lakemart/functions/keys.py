"""Surrogate keys: 64-bit hashes of the natural key cast to string, stable across runs and models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakemart.functions import farmhash

KeyFunction = Callable[[str], Column]


def surrogate_key(natural_key: str) -> Column:
    """Compute the default surrogate key with XXH64 in the JVM. Return null if the natural key is null."""
    key_string = F.col(natural_key).cast("string")
    return F.when(F.col(natural_key).isNotNull(), F.xxhash64(key_string))


def fingerprint_key(natural_key: str) -> Column:
    """Compute a FarmHash Fingerprint64 key, for compatibility with warehouses that already use that hash."""
    fingerprint_udf = F.pandas_udf(farmhash.fingerprints, LongType())
    return fingerprint_udf(F.col(natural_key).cast("string").cast("binary"))


KEY_FUNCTIONS: dict[str, KeyFunction] = {
    "xxhash": surrogate_key,
    "farmhash": fingerprint_key,
}
