"""Exact deduplication using a distributed sort on text content.

1. Sampled boundaries split the normalized texts into range partitions of roughly equal size.
2. Spark's external sort orders each range by normalized bytes, so duplicates are adjacent, with the row to keep first.
3. Each text is compared in full with the previous one. Equality never depends on a hash.

A boundary may fall inside a duplicate group, so a group of any size is spread over as many ranges as it needs. The
first row of each partial group then goes through steps 2 and 3 again to merge the partial groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import text_or_empty
from lakemart.storage.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A range key is a text prefix, then a hash to separate texts with the same prefix, then a salt to spread duplicates.
_PREFIX_BYTES = 24
_CONTENT_KEY_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _CONTENT_KEY_BYTES + 8
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLE_SIZE = 1_000_000


def find_exact_duplicates(docs: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Map each document to the row retained from its duplicate group.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The row whose original
    text has the most characters is kept, with ties broken by smallest ``doc_id``, nulls last. Exactly one row per group
    is ``kept``, even among identical rows. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the normalized text. Other columns are ignored. ``num_ranges`` defaults to the number
    of shuffle partitions.
    """
    flagged = _flag_duplicates(docs, F.lit(True), num_ranges)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, carrying all their columns through the sort."""
    payload_cols = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    deduplicated = _flag_duplicates(
        docs, F.struct(*payload_cols), num_ranges, with_text=True
    ).filter("kept")
    return deduplicated.select("cargo.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def normalize_text(text: Column) -> Column:
    """Remove ASCII whitespace and return the text as UTF-8 bytes."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return text.cast("binary")


def _flag_duplicates(
    docs: DataFrame, payload: Column, num_ranges: int | None, with_text: bool = False
) -> DataFrame:
    df = docs.select("doc_id", "text", payload.alias("cargo"))
    bounds = sample_range_boundaries(
        df,
        num_ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = with_range_partition(df, bounds).repartitionById(
        len(bounds) + 1, "range"
    )
    normalized = partitioned.withColumns(
        {
            "content": normalize_text(text_or_empty()),
            "length": F.length(text_or_empty()),
        }
    )
    partial_groups = materialize(
        _with_duplicate_runs(normalized, "range", F.lit(1)).select(
            "doc_id",
            "length",
            "leads",
            "keep_id",
            "group_size",
            F.struct("range", "run").alias("piece"),
            "text_sha256",
            "content",
            F.when(F.col("leads"), F.col("cargo")).alias("cargo"),
            F.when(F.col("leads") & F.lit(with_text), F.col("text")).alias("text"),
        )
    )
    return _merge_split_groups(partial_groups)


def sample_range_boundaries(df: DataFrame, num_ranges: int) -> list[bytes]:
    """Estimate boundaries for equal-sized ranges, sampling up to about a million short keys for any table size."""
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLE_SIZE)
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0).select(
        _range_key()
    )
    keys = sorted(bytes(key) for (key,) in sample.collect())
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def _range_key() -> Column:
    def hash_to_bytes(value: Column) -> Column:
        return F.unhex(F.lpad(F.hex(F.xxhash64(value)), 16, "0"))

    content = normalize_text(text_or_empty())
    return F.concat(
        F.rpad(content, _PREFIX_BYTES, F.lit(b"\0")),
        hash_to_bytes(content),
        hash_to_bytes(F.col("doc_id")),
    )


def with_range_partition(df: DataFrame, bounds: Sequence[bytes]) -> DataFrame:
    """Add the partition id ``range`` by binary search, and ``is_cut``, true if duplicates may be in another range."""
    packed_bounds = F.lit(b"".join(bounds))

    def get_bound(index: Column, size: int = _KEY_BYTES) -> Column:
        return F.when(
            index.between(1, len(bounds)),
            F.substring(packed_bounds, (index - 1) * _KEY_BYTES + 1, size),
        )

    def advance(index: Column, step: Column) -> Column:
        return F.when(get_bound(index + step) <= F.col("key"), index + step).otherwise(
            index
        )

    def matches_bound(index: Column) -> Column:
        return get_bound(index, _CONTENT_KEY_BYTES).eqNullSafe(
            F.substring("key", 1, _CONTENT_KEY_BYTES)
        )

    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])
    assigned = df.withColumn("key", _range_key()).withColumn(
        "range", F.aggregate(steps, F.lit(0), advance)
    )
    return assigned.withColumn(
        "is_cut", matches_bound(F.col("range")) | matches_bound(F.col("range") + 1)
    ).drop("key")


def _with_duplicate_runs(
    df: DataFrame, partition_col: str, row_weight: Column
) -> DataFrame:
    """Sort by content and add the duplicate ``run`` id, a first-row flag (``leads``), and per-run aggregates."""
    content_window = Window.partitionBy(partition_col).orderBy(
        "content", F.desc("length"), F.asc_nulls_last("doc_id")
    )
    flagged = df.withColumns(
        {
            "leads": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
            "place": F.row_number().over(content_window),
            "text_sha256": F.sha2("content", 256),
        }
    )
    # Keep content only where the merge pass needs it, so the sorts below handle narrow rows.
    pruned = flagged.withColumn(
        "content", F.when(F.col("leads") & F.col("is_cut"), F.col("content"))
    )
    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = pruned.withColumn("run", F.count_if("leads").over(cumulative_window))
    run_window = Window.partitionBy(partition_col, "run")
    return numbered.withColumns(
        {
            "keep_id": F.max(F.when(F.col("leads"), F.col("doc_id"))).over(run_window),
            "group_size": F.sum(row_weight).over(run_window),
        }
    )


def _merge_split_groups(partial_groups: DataFrame) -> DataFrame:
    """Resolve the retained row and total size of duplicate groups that span range boundaries."""
    first_rows = partial_groups.filter(F.isnotnull("content")).select(
        "piece",
        "doc_id",
        "length",
        "content",
        "group_size",
        F.col("text_sha256").alias("digest"),
    )
    groups = _with_duplicate_runs(
        first_rows.withColumn("is_cut", F.lit(True)), "digest", F.col("group_size")
    )
    merged_groups = groups.select(
        "piece", F.struct("leads", "keep_id", "group_size").alias("whole")
    )
    # Safe to broadcast: about two small rows per range, one for each boundary, regardless of the document count.
    joined = partial_groups.join(F.broadcast(merged_groups), "piece", "left")
    return joined.withColumns(
        {
            "keep_id": F.when(F.isnull("whole"), F.col("keep_id")).otherwise(
                F.col("whole.keep_id")
            ),
            "group_size": F.coalesce("whole.group_size", "group_size"),
            "kept": F.col("leads") & F.coalesce("whole.leads", F.lit(True)),
        }
    )
