"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import create_local_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "range",
        "content",
        "kept",
        "score",
        "words",
        "position",
        "term",
        "size",
        "group",
        "version",
    ),
    *(
        "set_id",
        "path",
        "cargo",
        "ids",
        "toxic",
        "label",
        "count",
        "payload",
        "digest",
        "with.dot",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "It's 'tis they'll  WE'VE\n\n\tindented   three ",
    "Ünïcode É é İ ß K 東京 タワー 🙂🙂 a\u00a0 b\u3000 c\u2028\nd\x85 e\x00f\x1cg",
    "a <|endoftext|>  <|endoftext|><|endoftext|> b <|endoftext",
    "no\N{NO-BREAK SPACE} break\N{LINE SEPARATOR} line",
    "1,234.56 e.g., wait... ok,,",
    "a" * 3001 + " " * 700 + "ab" * 500 + "=" * 999,
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_ASCII)
    )


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "ta"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").withColumn(
        "lang", F.lit(None).cast("string")
    )
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
