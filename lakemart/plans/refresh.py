"""End-to-end refresh: load every feed, rebuild the star schema and run data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.ingest.orders import load_order_pulls
from lakemart.ingest.tables import (
    CUSTOMERS,
    ORDER_ITEMS_FROM_ZERO,
    PRODUCTS,
    STORES,
    load_database,
)
from lakemart.ingest.tasks import Feeds, IngestReport, build_ingest_tasks, run_loads
from lakemart.plans.staging import read_warehouse_sources
from lakemart.plans.star import BuildReport, StarSchema, count_models
from lakemart.quality.checks import CheckReport, run_checks
from lakemart.quality.suites import DIMENSION_CHECKS, FACT_CHECKS
from lakemart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    loads: IngestReport
    build: BuildReport
    checks: CheckReport

    def by_model(self) -> DataFrame:
        """Return the number of rows, checks and checks with ``error`` status for each stored model."""
        failed_checks = F.count_if(F.col("status") == "error").alias("failed_checks")
        check_counts = (
            self.checks.to_frame("model")
            .groupBy("model")
            .agg(F.count("*").alias("checks"), failed_checks)
        )
        return (
            count_models(self.build.tables)
            .select("model", "row_count")
            .join(check_counts, "model")
        )


def refresh_warehouse(
    warehouse: Warehouse,
    feeds: Feeds,
    run_at: datetime,
    *,
    star: StarSchema | None = None,
    orders_pulled_at: datetime | None = None,
) -> RefreshReport:
    """Load the feeds, build the models from the stored tables, then run data quality checks.

    A failed load or model raises before the next step starts. Failed checks are only reported and stored.
    If ``orders_pulled_at`` is set, orders come from the data directory's extracts, the initial one taken at that time.
    """
    tasks = build_ingest_tasks(warehouse, feeds, run_at)
    if orders_pulled_at:
        other_tables = (CUSTOMERS, STORES, PRODUCTS, ORDER_ITEMS_FROM_ZERO)
        tasks["database"] = lambda: load_database(
            warehouse, feeds.shop(), run_at, other_tables
        )
        tasks["orders"] = lambda: load_order_pulls(
            warehouse,
            feeds.table("shop_orders"),
            orders_pulled_at,
            feeds.table("order_extracts"),
        )
    ingest_report = run_loads(warehouse.spark, tasks)
    ingest_report.raise_errors()

    build_report = (
        (star or StarSchema(warehouse.spark))
        .build(warehouse, read_warehouse_sources(warehouse))
        .raise_errors()
    )
    check_report = run_checks(
        warehouse.spark, DIMENSION_CHECKS + FACT_CHECKS, build_report.tables
    )
    warehouse.table("checks.star_schema").overwrite(check_report.to_frame())
    return RefreshReport(ingest_report, build_report, check_report)
