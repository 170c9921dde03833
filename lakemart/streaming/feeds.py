"""Streaming ingestion of campaign files and weather responses, without load watermarks."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakemart.ingest.campaign_rules import (
    CAMPAIGN_COLUMNS,
    clean_campaigns,
    file_date,
    has_invalid_budget,
)
from lakemart.ingest.weather import READING_KEY, get_latest_readings, read_responses
from lakemart.operators.batch import Batch
from lakemart.operators.groups import keep_last
from lakemart.operators.merge import OnMatch, merge_into
from lakemart.session import collect_concurrent_results
from lakemart.sources.csv_files import parse_staged_lines, stage_lines
from lakemart.sources.tables import (
    INSTANT,
    REAL,
    SCHEMAS,
    TEXT,
    WEATHER_MEASURES,
    WHOLE,
    build_schema,
)
from lakemart.storage.scratch import materialize
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import RAW_CLUSTER_COLUMNS, Warehouse
from lakemart.streaming.batches import create_batch_writer

log = logging.getLogger(__name__)


def live_campaigns(warehouse: Warehouse) -> StoredTable:
    """Return the live campaigns table, which includes each record's source file name and date."""
    campaign_fields = [
        SCHEMAS["marketing_campaigns"][name] for name in CAMPAIGN_COLUMNS
    ]
    return warehouse.table(
        "live.campaigns",
        StructType([*campaign_fields, *build_schema(file_name=TEXT, file_date=TEXT)]),
    )


def skipped_campaign_files(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of skipped files, with their ``problem``: ``misnamed`` or ``bad_budget``."""
    return warehouse.table(
        "quarantine.campaign_files", build_schema(file_name=TEXT, problem=TEXT)
    )


def live_weather(warehouse: Warehouse) -> StoredTable:
    """Return the live weather table: one reading per city and hour, with its source response ID and fetch time."""
    measure_types = dict.fromkeys(WEATHER_MEASURES, REAL)
    schema = build_schema(
        location=TEXT,
        observed_at=INSTANT,
        **measure_types,
        response_id=WHOLE,
        fetched_at=INSTANT,
    )
    return warehouse.table("live.weather", schema, RAW_CLUSTER_COLUMNS["weather_hours"])


def upsert_campaign_files(
    lines_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Clean each landed file independently and upsert each campaign's record from the latest-dated file.

    ``lines_df`` comes from :func:`lakemart.sources.csv_files.stream_folder`. Files with an invalid name or
    a non-numeric budget are rejected and recorded in :func:`skipped_campaign_files`.
    """
    campaigns_table = live_campaigns(warehouse)
    quarantine_table = skipped_campaign_files(warehouse)
    version_columns = ("file_date", "file_name")
    has_file_date = file_date().isNotNull()

    def quarantine_files(skipped_files: Batch) -> None:
        if skipped_files.size:
            merge_into(quarantine_table, skipped_files, ["file_name"])
            log.warning(
                "Skipped %d refused or misnamed file(s); see %s",
                skipped_files.size,
                quarantine_table.path,
            )

    def upsert_records(records_df: DataFrame, skipped_files: Batch) -> None:
        cleaned_df = clean_campaigns(records_df, each_file_alone=True).drop("record_no")
        valid_df = cleaned_df.join(
            skipped_files.rows, "file_name", "left_anti"
        ).withColumn("file_date", file_date())
        latest_df = keep_last(valid_df, ["campaign_id"], version_columns)
        merge_into(
            campaigns_table,
            latest_df,
            ["campaign_id"],
            on_match=OnMatch(if_newer=version_columns),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Only the name of a misnamed file is needed. The placeholder preserves it even if all its lines are empty.
        staged_df = stage_lines(
            batch_df.withColumn(
                "value", F.when(has_file_date, F.col("value")).otherwise("unread")
            )
        )
        records_df = materialize(
            parse_staged_lines(staged_df.filter(has_file_date), CAMPAIGN_COLUMNS)
        )
        misnamed_df = staged_df.filter(~has_file_date).select(
            "file_name", F.lit("misnamed").alias("problem")
        )
        invalid_budget_df = records_df.filter(has_invalid_budget()).select(
            "file_name", F.lit("bad_budget").alias("problem")
        )
        skipped_files = Batch.staged(
            misnamed_df.unionByName(invalid_budget_df).distinct(), ["file_name"]
        )
        collect_concurrent_results(
            warehouse.spark,
            [
                partial(quarantine_files, skipped_files),
                partial(upsert_records, records_df, skipped_files),
            ],
        )

    return create_batch_writer(lines_df, warehouse, "campaigns", process_batch)


def upsert_weather(responses_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the most recently fetched reading for each city and hour; quarantine invalid responses."""
    weather_table = live_weather(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        readings_df, _ = read_responses(warehouse, batch_df)
        latest_df = get_latest_readings(readings_df).drop("position")
        merge_into(
            weather_table,
            latest_df,
            READING_KEY,
            on_match=OnMatch(if_newer=("fetched_at", "response_id")),
        )

    return create_batch_writer(responses_df, warehouse, "weather", process_batch)
