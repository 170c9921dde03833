"""Reconcile the warehouse with the full order database and backfill rows missed by incremental loads.

Watermark-based loads miss rows with null timestamps, late-arriving rows, deletes, and all updates to tables loaded
by creation time. Reconciliation scans both sides in full, so it should run far less often than a load.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.diff import diff_tables
from lakemart.operators.merge import merge_into
from lakemart.session import collect_concurrent_results
from lakemart.sources.database import Increment, ShopSource
from lakemart.sources.tables import SHOP_TABLES, get_id_column
from lakemart.storage.warehouse import INGESTED_AT, RAW_TABLES, Warehouse

DIFFERENCES_TABLE = "checks.load_differences"


def read_database_snapshot(source: ShopSource) -> dict[str, DataFrame]:
    """Read a full, consistent snapshot of the five tables, keyed by feed."""
    return source.extract(
        [Increment(feed, get_id_column(feed)) for feed in SHOP_TABLES]
    )


def find_differences(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Write and return the ``table_name`` and ``row_id`` of each missing, surplus or changed warehouse row."""

    def diff_feed(feed: str) -> DataFrame:
        differences = diff_tables(
            tables[feed], warehouse.read_feed(feed), get_id_column(feed)
        )
        renamed = differences.withColumnRenamed(get_id_column(feed), "row_id")
        return renamed.select(F.lit(RAW_TABLES[feed]).alias("table_name"), "*")

    return warehouse.table(DIFFERENCES_TABLE).overwrite(
        reduce(DataFrame.unionByName, map(diff_feed, tables))
    )


def repair_differences(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    differences: DataFrame,
    run_at: datetime,
) -> None:
    """Upsert missing and changed rows without advancing watermarks. As in a regular load, no rows are deleted."""

    def repair_feed(feed: str) -> None:
        key = get_id_column(feed)
        ids = differences.filter(F.col("table_name") == RAW_TABLES[feed]).select(
            F.col("row_id").alias(key)
        )
        merge_into(
            warehouse.raw(feed),
            tables[feed].join(ids, key, "left_semi"),
            [key],
            defaults={INGESTED_AT: run_at},
        )

    collect_concurrent_results(
        warehouse.spark, (partial(repair_feed, feed) for feed in tables)
    )
