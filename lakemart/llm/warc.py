"""Read and write web archives (WARC 1.1, ISO 28500), deduplicating payloads with revisit records.

Deduplication shuffles only headers by payload digest and pre-aggregates them, so a heavily duplicated payload does
not skew a single task. A *capture* is a row of ``page_id``, ``url``, ``captured_at``, ``http_headers`` and
``payload``.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakemart.llm.batches import SLICE_BYTES, limit_arrow_batch_size
from lakemart.llm.corpus import text_or_empty
from lakemart.llm.task_files import (
    create_file,
    open_file,
    require_empty_folder,
    write_manifest,
)
from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize

HTML_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
# Maps column names to WARC header fields. WARC-Page-ID is an extension field.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "stated_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
_RECORDS = pa.schema(
    {
        **dict.fromkeys(_FIELDS, pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


class MalformedArchive(ValueError):
    """Raised when a file is not valid WARC or contains a truncated record."""


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages to captures with UTF-8 encoded ``html`` as the payload. Null HTML becomes an empty payload."""
    return pages.select(
        "page_id",
        "url",
        F.lit(captured_at).alias("captured_at"),
        F.lit(HTML_RESPONSE).alias("http_headers"),
        text_or_empty("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    *,
    min_dedup_bytes: int = 100,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per capture into ``.warc.gz`` files of about ``file_bytes``, and return their manifest.

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the capture with the smallest ``page_id`` is written as
    a response, and the rest as revisits with no payload. Null ids sort last, and ties go to the earliest capture.
    Each record's id, digest and length are recomputed. Exact duplicate rows produce duplicate records, a null URL
    becomes ``about:blank``, and URL characters that are invalid in a header are percent-encoded.
    """
    spark = captures.sparkSession
    limit_arrow_batch_size(spark)
    write_partition = partial(
        _write_files, folder=require_empty_folder(spark, folder), file_bytes=file_bytes
    )
    records = _with_warc_headers(captures)
    revisits = materialize(_build_revisit_records(records, min_dedup_bytes))
    responses = records.join(revisits, "record_id", "left_anti").withColumn(
        "record_type", F.lit("response")
    )
    all_records = responses.unionByName(
        revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
    )
    # Sort so that task retries write identical files.
    sorted_records = all_records.select(_RECORDS.names).sortWithinPartitions(
        "page_id", "record_id"
    )
    file_stats = sorted_records.mapInArrow(
        write_partition, "file string, records bigint, revisits bigint, bytes bigint"
    )
    return write_manifest(file_stats, folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder, streaming each ``.warc`` or ``.warc.gz`` file in one task.

    Returns the capture columns plus ``record_type``, ``record_id``, ``stated_digest`` and, for revisits,
    ``original_record_id``. A corrupt file raises :class:`MalformedArchive` in the task that reads it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORDS)).select(
        F.col("page_id").try_cast("bigint").alias("page_id"),
        "url",
        F.col("date").try_cast("timestamp").alias("captured_at"),
        "http_headers",
        "payload",
        "record_type",
        "record_id",
        "stated_digest",
        "original_record_id",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the first response with the same ``stated_digest``, scanning the archives once.

    Returns one row per record: ``page_id``, the ``payload_bytes`` and ``payload_digest`` (SHA-256) computed from the
    stored payload, ``record_type``, the original's page id as ``refers_to``, ``url`` and ``record_id``. The payload
    columns are null for a revisit whose original is missing from the archives.
    """
    payload_metadata = F.struct(
        F.isnull("page_id").alias("unnumbered"),
        "page_id",
        F.length("payload").cast("bigint").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    is_response = F.col("record_type") == "response"
    header_columns = ["page_id", "url", "record_id", "record_type", "stated_digest"]
    headers = materialize(
        records.select(
            *header_columns, F.when(is_response, payload_metadata).alias("stored")
        )
    )
    originals = per_key(
        headers.where(is_response), ["stated_digest"], F.min("stored").alias("stored")
    )
    revisits = (
        headers.where(~is_response)
        .drop("stored")
        .join(originals, "stated_digest", "left")
    )
    return revisits.unionByName(headers.where(is_response)).select(
        "page_id",
        F.col("stored.bytes").alias("payload_bytes"),
        F.col("stored.digest").alias("payload_digest"),
        "record_type",
        F.when(~is_response, F.col("stored.page_id")).alias("refers_to"),
        "url",
        "record_id",
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert records back to captures with full payloads, so they can be merged with other archives and rewritten.

    Raises an error if a revisit's original is missing from the archives, to avoid silent data loss.
    """
    is_response = F.col("record_type") == "response"
    originals = per_key(
        records.where(is_response),
        ["stated_digest"],
        F.first("payload").alias("payload"),
    )
    revisits = (
        records.where(~is_response)
        .drop("payload")
        .join(originals, "stated_digest", "left")
    )
    missing_payload_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response holds the payload of"), "record_id")
    )
    restored = revisits.withColumn(
        "payload", F.coalesce("payload", missing_payload_error)
    ).unionByName(records.where(is_response))
    return restored.select("page_id", "url", "captured_at", "http_headers", "payload")


def _build_revisit_records(records: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Build revisit headers for records with duplicate payloads, each referencing the original record."""
    headers = materialize(
        records.where(F.length("payload") >= min_dedup_bytes).drop("payload")
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("unnumbered"), "page_id", "date", "record_id", "url"
    )
    originals = per_key(
        headers,
        ["stated_digest"],
        F.min(sort_key).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = headers.join(originals.where(F.col("copies") > 1), "stated_digest")
    return duplicates.where(F.col("record_id") != F.col("original.record_id")).select(
        *headers.columns,
        F.lit("revisit").alias("record_type"),
        F.lit(REVISIT_PROFILE).alias("profile"),
        *(
            F.col(f"original.{name}").alias(f"original_{name}")
            for name in ("record_id", "url", "date")
        ),
    )


def _with_warc_headers(captures: DataFrame) -> DataFrame:
    payload = F.coalesce("payload", F.lit(b""))
    epoch_seconds = F.zeroifnull(F.unix_seconds("captured_at"))
    utc_time = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    records = captures.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce("http_headers", F.lit(HTML_RESPONSE)).alias("http_headers"),
        payload.alias("payload"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("stated_digest"),
    )
    return records.withColumn(
        "record_id",
        _name_based_uuid(F.concat_ws(" ", "page_id", "date", "url", "stated_digest")),
    )


def _name_based_uuid(name: Column) -> Column:
    """Return a name-based (version 3) UUID, so that record ids are stable across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for file_index, first_record in enumerate(records):
        file_name = f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        manifest_entry = {"file": file_name, "records": 0, "revisits": 0, "bytes": 0}
        with create_file(f"{folder}/{file_name}") as stream:
            for record in chain([first_record], records):
                # Write one gzip member per record to allow indexed random access.
                manifest_entry["bytes"] += stream.write(
                    gzip.compress(_serialize_record(record), compresslevel=4, mtime=0)
                )
                manifest_entry["records"] += 1
                manifest_entry["revisits"] += record["record_type"] == "revisit"
                if manifest_entry["bytes"] >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _serialize_record(record: dict) -> bytes:
    block = record["http_headers"] + _BLANK_LINE + record["payload"]
    encoded_urls = {
        name: quote(record[name], "%/:?#[]@!$&'()*+,;=")
        for name in ("url", "original_url")
        if record[name]
    }
    values = record | encoded_urls
    lines = [
        "WARC/1.1",
        *(
            f"{field}: {values[name]}"
            for name, field in _FIELDS.items()
            if values[name] is not None
        ),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 2**20) as stream:
            for record in _parse_records(
                gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream, path
            ):
                buffer.append(record)
                buffered_bytes += len(record["payload"])
                if buffered_bytes >= SLICE_BYTES or len(buffer) >= 10_000:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORDS)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORDS)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise MalformedArchive(
                f"{path}: a record starts with {version_line[:40]!r}"
            )
        fields = {}
        while line := stream.readline().strip():
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise MalformedArchive(
                f"{path}: record {fields.get('warc-record-id')} is cut off"
            )
        if fields.get("warc-type") in ("response", "revisit"):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_headers, _, payload = (
                block.partition(_BLANK_LINE) if is_http else (None, None, block)
            )
            warc_headers = {
                name: fields.get(field.lower()) for name, field in _FIELDS.items()
            }
            yield warc_headers | {"http_headers": http_headers, "payload": payload}
