"""Load orders from an initial full extract followed by incremental extracts of new and changed orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lakemart.ingest.tables import ORDERS, LoadReport, load_incremental
from lakemart.operators.groups import keep_last
from lakemart.sources.pulls import split_pulls
from lakemart.storage.scratch import scratch_scope
from lakemart.storage.warehouse import Warehouse


def load_order_pulls(
    warehouse: Warehouse,
    initial_extract: DataFrame,
    initial_extracted_at: datetime,
    later_extracts: DataFrame,
) -> list[LoadReport]:
    """Run the incremental orders load once per extract, oldest first, using the extraction time as the run time.

    The loads can't be combined because each one's watermark determines which rows of the next extract are loaded.
    """
    reports = [
        load_incremental(warehouse, ORDERS, initial_extract, initial_extracted_at)
    ]
    with scratch_scope(warehouse.spark):
        reports += [
            load_incremental(warehouse, ORDERS, df, extracted_at)
            for extracted_at, df in split_pulls(later_extracts)
        ]
    return reports


def get_latest_orders(extracts: DataFrame) -> DataFrame:
    """Return the most recently extracted record for each order."""
    return keep_last(extracts, ["order_id"], ["extracted_at"]).drop("extracted_at")
