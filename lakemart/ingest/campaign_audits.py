"""Read-only data quality audits and load previews for campaign files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.ingest.campaign_rules import (
    CAMPAIGN_COLUMNS,
    clean_campaigns,
    file_date,
    has_invalid_budget,
)
from lakemart.ingest.campaigns import earliest_file_date
from lakemart.operators.diff import diff_tables
from lakemart.sources.csv_files import parse_file_contents, parse_file_headers
from lakemart.storage.marks import WatermarkEntry
from lakemart.storage.scratch import materialize


def audit_files(files: DataFrame, watermark: WatermarkEntry | None) -> DataFrame:
    """Report data quality metrics for each ``file_name, landed_at, content`` row and whether the next load reads it.

    A file is late if it landed after the load that advanced the watermark past its date, so it is never loaded.
    """
    budgets_by_file = parse_file_contents(files, ["budget"]).groupBy("file_name")
    counts = budgets_by_file.agg(
        F.count("*").alias("records"),
        F.count_if(has_invalid_budget()).alias("bad_budgets"),
    )
    decision = (
        F.when(file_date().isNull(), "misnamed")
        .when(file_date() >= earliest_file_date(watermark), "read")
        .otherwise("skipped")
    )
    landed_after_load = (
        F.col("landed_at") > watermark.completed_at if watermark else F.lit(False)
    )
    file_stats = parse_file_headers(files).join(counts, "file_name", "left")
    return file_stats.select(
        "file_name",
        file_date().alias("file_date"),
        decision.alias("decision"),
        ((decision == "skipped") & landed_after_load).alias("is_late"),
        F.zeroifnull("records").alias("record_count"),
        F.size(_missing_columns()).cast("bigint").alias("missing_columns"),
        F.zeroifnull("bad_budgets").alias("bad_budgets"),
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Summarize schema drift per distinct header: missing and unknown columns, file count and landing times."""
    layouts = (
        parse_file_headers(files)
        .groupBy("header")
        .agg(
            F.count("*").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    unknown_columns = F.filter("header", lambda name: ~name.isin(*CAMPAIGN_COLUMNS))
    array_columns = {
        "header": F.col("header"),
        "missing_columns": _missing_columns(),
        "unknown_columns": unknown_columns,
    }
    return layouts.withColumns(
        {column: F.array_join(array, ",") for column, array in array_columns.items()}
    )


def preview_pending_changes(
    files: DataFrame, target: DataFrame, watermark: WatermarkEntry | None
) -> DataFrame:
    """Dry-run the next load and return the campaigns it would ``insert`` or ``update``, with ``changed_columns``.

    The result is empty if the load would reject the batch.
    """
    records = materialize(
        parse_file_contents(
            files.filter(file_date() >= earliest_file_date(watermark)), CAMPAIGN_COLUMNS
        )
    )
    is_batch_valid = records.agg(F.count_if(has_invalid_budget())).scalar() == 0
    differences = diff_tables(
        clean_campaigns(records).select(*CAMPAIGN_COLUMNS), target, "campaign_id"
    )
    action = F.when(F.col("difference") == "missing", "insert").otherwise("update")
    changes = differences.filter((F.col("difference") != "surplus") & is_batch_valid)
    return changes.select("campaign_id", action.alias("action"), "changed_columns")


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(CAMPAIGN_COLUMNS)), "header")
