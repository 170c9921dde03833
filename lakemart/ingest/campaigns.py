"""Incremental load of the marketing drop folder, using the date in each file name as the watermark."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from lakemart.ingest.campaign_rules import (
    CAMPAIGN_COLUMNS,
    clean_campaigns,
    file_date,
    has_invalid_budget,
)
from lakemart.operators.batch import Batch
from lakemart.operators.merge import merge_into
from lakemart.sources.csv_files import list_files, scan_folder, parse_scanned_lines
from lakemart.storage.marks import WatermarkEntry, parse_file_date_mark
from lakemart.storage.scratch import materialize
from lakemart.storage.warehouse import INGESTED_AT, RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

CAMPAIGN_TABLE = RAW_TABLES["marketing_campaigns"]
# Default when no watermark is stored; earlier than any real file date.
INITIAL_FILE_WATERMARK = "19990101"


@dataclass
class CampaignLoadReport:
    """Metrics for one load. If ``bad_budgets`` is nonzero, the batch was rejected and nothing changed."""

    files_read: int
    files_misnamed: int
    bad_budgets: int = 0
    campaigns_merged: int = 0
    advanced: bool = False


def earliest_file_date(watermark: WatermarkEntry | None) -> str:
    """Return the inclusive lower bound on file dates for the next load."""
    return (
        watermark and parse_file_date_mark(watermark.text)
    ) or INITIAL_FILE_WATERMARK


def load_campaign_files(
    warehouse: Warehouse, folder: str, run_at: datetime
) -> CampaignLoadReport:
    """Clean and upsert the files dated on or after the watermark, then advance it to the latest file date.

    Older and misnamed files are not opened. Any non-numeric budget rejects the whole batch before the
    warehouse is modified. Use ``campaign_audits.audit_files`` to identify the affected files.
    """
    is_pending = file_date() >= earliest_file_date(
        warehouse.marks.entry(CAMPAIGN_TABLE)
    )
    misnamed_file = F.when(file_date().isNull(), F.col("file_name"))
    file_stats_df = list_files(warehouse.spark, folder).agg(
        F.count_if(is_pending).alias("due"),
        F.max(file_date()).alias("latest_date"),
        F.count(misnamed_file).alias("misnamed"),
        F.min(misnamed_file).alias("example"),
    )
    file_stats = file_stats_df.first()
    report = CampaignLoadReport(file_stats.due, file_stats.misnamed)
    if file_stats.misnamed:
        log.warning(
            "Skipped %d misnamed campaign file(s), such as %s",
            file_stats.misnamed,
            file_stats.example,
        )
    if not file_stats.due:
        return report

    records = materialize(
        parse_scanned_lines(
            scan_folder(warehouse.spark, folder, is_pending), CAMPAIGN_COLUMNS
        )
    )
    report.bad_budgets, example = (
        records.filter(has_invalid_budget())
        .agg(F.count("*"), F.min("file_name"))
        .first()
    )
    if report.bad_budgets:
        log.error(
            "Refused the campaign batch: %d budget(s) are no numbers, as in %s",
            report.bad_budgets,
            example,
        )
        return report

    campaigns = Batch.staged(
        clean_campaigns(records).select(*CAMPAIGN_COLUMNS), ["campaign_id"]
    )
    report.campaigns_merged = campaigns.size
    if campaigns.size:
        merge_into(
            warehouse.raw("marketing_campaigns"),
            campaigns,
            ["campaign_id"],
            defaults={INGESTED_AT: run_at},
        )
        report.advanced = warehouse.marks.advance(
            CAMPAIGN_TABLE, parse_file_date_mark, file_stats.latest_date, run_at
        )
    log.info("%s", report)
    return report
