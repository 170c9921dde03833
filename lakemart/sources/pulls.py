"""Helpers for tables that contain multiple extracts of a source, identified by ``extracted_at``."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import from_micros
from lakemart.storage.files import Folder
from lakemart.storage.scratch import new_scratch_path


def split_pulls(extracts_df: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each extract's timestamp and deduplicated rows, oldest first.

    The table is scanned once and staged with one partition per extract.
    """
    spark = extracts_df.sparkSession
    path = new_scratch_path(spark, "pulls")
    schema = extracts_df.drop("extracted_at").schema
    with_micros_df = extracts_df.withColumn(
        "extracted_at", F.unix_micros("extracted_at")
    )
    with_micros_df.distinct().write.partitionBy("extracted_at").parquet(path)
    for epoch_micros in sorted(
        int(name.partition("=")[2]) for name in Folder(spark, path).names()
    ):
        yield from_micros(epoch_micros), spark.read.schema(schema).parquet(
            f"{path}/extracted_at={epoch_micros}"
        )
