"""Sync customers, products and stores from full snapshots, capturing changes that watermark-based loads miss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.batch import Batch
from lakemart.operators.merge import merge_into
from lakemart.operators.versions import is_extract_applied, build_extract_metadata
from lakemart.session import collect_concurrent_results, create_local_dataframe
from lakemart.sources.pulls import split_pulls
from lakemart.sources.tables import get_id_column
from lakemart.storage.scratch import scratch_scope
from lakemart.storage.warehouse import INGESTED_AT, RAW_TABLES, Warehouse

# Time of the first snapshot missing the row; null for active rows. Rows are soft-deleted so that facts still join.
DELETED_AT = "deleted_at"


class SyncReport(NamedTuple):
    """Row counts from applying one snapshot to a table. ``rows_stored`` includes soft-deleted rows."""

    table_name: str
    extracted_at: datetime
    rows_inserted: int
    rows_restored: int
    rows_updated: int
    rows_unchanged: int
    rows_deleted: int
    rows_stored: int


def sync_tables(warehouse: Warehouse, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Apply each feed's pending snapshots in order and return one report row per snapshot. Feeds run concurrently."""

    def sync_feed(feed: str) -> list[SyncReport]:
        return [
            sync_pull(warehouse, feed, snapshot, extracted_at)
            for extracted_at, snapshot in split_pulls(snapshots[feed])
            if not is_extract_applied(warehouse.raw(feed), extracted_at)
        ]

    with scratch_scope(warehouse.spark):
        reports_by_feed = collect_concurrent_results(
            warehouse.spark, (partial(sync_feed, feed) for feed in snapshots)
        )
    counts_ddl = ", ".join(f"{name} bigint" for name in SyncReport._fields[2:])
    reports = (report for reports in reports_by_feed for report in reports)
    return create_local_dataframe(
        warehouse.spark,
        reports,
        f"table_name string, extracted_at timestamp, {counts_ddl}",
    )


def sync_pull(
    warehouse: Warehouse, feed: str, snapshot: DataFrame, extracted_at: datetime
) -> SyncReport:
    """Sync the active rows of a feed's table with a full snapshot, in a single merge of only the changed rows."""
    table = warehouse.raw(feed)
    key = get_id_column(feed)
    if DELETED_AT not in (target := table.read()).columns:
        target = table.overwrite(
            target.withColumn(DELETED_AT, F.lit(None).cast("timestamp"))
        )
    values = F.struct(*snapshot.drop(key).columns)
    was_deleted = F.isnotnull(DELETED_AT)
    joined = snapshot.select(key, values.alias("pulled")).join(
        target.withColumn("stored", values), key, "full"
    )
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("pulled"), F.when(~was_deleted, "deleted"))
        .when(was_deleted, "restored")
        .when(F.col("pulled") != F.col("stored"), "updated")
    )
    differences = joined.select(
        key, F.coalesce("pulled", "stored").alias("row"), change_type.alias("outcome")
    ).dropna()
    changes = Batch.staged(differences, [key])
    counts = Counter(dict(changes.rows.groupBy("outcome").count().collect()))

    deleted_at = F.when(F.col("outcome") == "deleted", F.lit(extracted_at)).alias(
        DELETED_AT
    )
    batch = Batch(changes.rows.select(key, "row.*", deleted_at), changes.measures)
    merge_into(
        table,
        batch,
        [key],
        defaults={INGESTED_AT: extracted_at},
        notes=build_extract_metadata(extracted_at),
    )
    upsert_counts = [counts[name] for name in ("inserted", "restored", "updated")]
    unchanged = snapshot.count() - sum(upsert_counts)
    return SyncReport(
        RAW_TABLES[feed],
        extracted_at,
        *upsert_counts,
        unchanged,
        counts["deleted"],
        table.read().count(),
    )
