"""Corpus table loading and shared column expressions for text, words and the holdout split."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.tables import MissingColumnsError, table_path

# Required columns for each table. Extra columns are allowed.
COLUMNS = {
    "documents": ("doc_id", "text", "lang"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}
FOLDS = 5

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table from ``data_dir``. Raises :class:`MissingColumnsError` if a required column is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := [column for column in COLUMNS[name] if column not in df.columns]:
        raise MissingColumnsError(f"{name} lacks the column(s) {', '.join(missing)}")
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    cleaned = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(cleaned, " "), "")


def doc_key() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key of at least 2**62 derived from a hash of the text."""
    return F.coalesce(
        F.col("doc_id"), F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + 2**62
    )


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set excluded from training. Rows with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))
