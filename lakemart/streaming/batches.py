"""Helpers for processing micro-batches with ``foreachBatch`` and replaying static tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakemart.session import collect_concurrent_results
from lakemart.sources.csv_files import unpack_files, stream_folder
from lakemart.sources.tables import SCHEMAS, read_table, table_path
from lakemart.storage.files import Folder
from lakemart.storage.scratch import scratch_scope
from lakemart.storage.table import CommitMetadata, StoredTable
from lakemart.storage.warehouse import Warehouse

BACKFILL_BATCHES = 3
CSV_FEED = "campaign_files"


def create_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch and checkpoints in the warehouse."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"checkpoints.{job_name}")
    )
    return writer.foreachBatch(process_with_cleanup)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_batch_metadata(batch_id: int) -> CommitMetadata:
    """Build the commit metadata used to detect a replayed batch and avoid double-counting its rows."""
    return {"batch_id": batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table already committed this batch, which Spark may replay after a restart."""
    return table.current().notes.get("batch_id", -1) >= batch_id


def append_once(outputs: Mapping[StoredTable, DataFrame], batch_id: int) -> None:
    """Append a batch's outputs to their tables concurrently, skipping tables that already committed the batch."""
    pending_tables = [
        table for table in outputs if not is_batch_committed(table, batch_id)
    ]
    if pending_tables:
        collect_concurrent_results(
            pending_tables[0].spark,
            (
                partial(table.append, outputs[table], build_batch_metadata(batch_id))
                for table in pending_tables
            ),
        )


def read_landing_stream(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int
) -> DataFrame:
    """Read a landing directory as a stream. Campaigns land as CSV files, and all other feeds as Parquet."""
    # With the default maxFileAge, Spark ignores files more than a week older than the latest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max(files_per_batch, 1), maxFileAge="36500d"
    )
    return (
        stream_folder(reader, folder)
        if feed == CSV_FEED
        else reader.schema(SCHEMAS[feed]).parquet(folder)
    )


def read_backfill_stream(
    warehouse: Warehouse, data_dir: str, feed: str, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream a table in about ``num_batches`` micro-batches, so an interrupted backfill keeps most of its progress.

    The table's files are streamed in place, unless there are too few, in which case they are split first.
    """
    spark = warehouse.spark
    source_df = read_table(spark, data_dir, feed)
    folder = table_path(data_dir, feed)
    if feed == CSV_FEED:
        folder = _ensure_landing_folder(
            warehouse, feed, partial(unpack_files, source_df)
        )
        return read_landing_stream(
            spark, folder, feed, math.ceil(source_df.count() / num_batches)
        )
    num_files = len(source_df.inputFiles())
    if num_files < num_batches:
        writer = source_df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        )
        folder = _ensure_landing_folder(warehouse, feed, writer.parquet)
        num_files = len(Folder(spark, folder).names())
    return read_landing_stream(spark, folder, feed, math.ceil(num_files / num_batches))


def _ensure_landing_folder(
    warehouse: Warehouse, feed: str, write_files: Callable[[str], object]
) -> str:
    """Return a landing directory fully populated by ``write_files``.

    Later calls reuse the same directory, because the stream's checkpoint references its files.
    """
    backfill_dir = Folder(warehouse.spark, warehouse.path(f"backfill.{feed}"))
    if not backfill_dir.holds("landed"):
        folder = backfill_dir.new_subfolder("files")
        write_files(folder)
        backfill_dir.create_text("landed", folder)
    return backfill_dir.read_text("landed")
