"""Read CSV files with different headers into one DataFrame, matching columns by name.

Spark's CSV reader maps columns by position, so a file with reordered columns silently swaps values. It also
does not expose a record's position in its file. This module reads files as text, numbers each line, pairs it
with its file's header, and parses both into fields.

Each file has a header and one record per non-empty line. Quotes in quoted fields are escaped by doubling,
backslashes are literal, a byte order mark (BOM) is ignored and whitespace is preserved. The output has
``file_name``, a 1-based ``record_no`` and the requested columns as strings. Empty and missing fields are null;
unknown columns are ignored.

Folders are read recursively, like object store prefixes, and ``file_name`` is the path relative to the folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakemart.operators.partitioning import spread
from lakemart.storage.files import Folder
from lakemart.storage.scratch import materialize, get_scratch_dir

# Matches a comma, then captures the field's optional leading quoted part and its unquoted remainder.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'
# Captures the header line, skipping any BOM and leading empty lines.
_HEADER_PATTERN = r"\A\uFEFF?(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"
# When unpacking, file names that are too long for the file system are split across subfolders.
_LONGEST_NAME, _CONTINUED = 200, "%/%"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``landed_at`` for each file in a folder, without opening the files.

    Spark skips hidden and zero-byte files, which is how in-progress uploads appear.
    """
    listing_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return listing_df.select(
        _relative_file_name(spark, folder), F.col("modificationTime").alias("landed_at")
    )


def scan_folder(
    spark: SparkSession, folder: str, file_filter: Column | None = None
) -> DataFrame:
    """Read a folder's files as raw lines. Files whose ``file_name`` fails ``file_filter`` are never opened."""
    lines_df = _with_file_metadata(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True), folder
    )
    return lines_df if file_filter is None else lines_df.filter(file_filter)


def stream_folder(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream a folder's files as raw lines. Each micro-batch contains only complete files."""
    return _with_file_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True), folder
    )


def parse_scanned_lines(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse raw lines into records. The lines must still be in scan order."""
    return parse_staged_lines(stage_lines(raw_df), columns)


def stage_lines(raw_df: DataFrame) -> DataFrame:
    """Scan the files once and materialize their non-empty lines, with consecutive IDs within each split.

    Splits and IDs depend on the scan plan, so all downstream reads must use the same scan.
    """
    non_empty_df = raw_df.select(
        "file_name", "split_start", _strip_carriage_return("value").alias("line")
    ).filter("line != ''")
    return materialize(
        non_empty_df.withColumn("line_id", F.monotonically_increasing_id())
    )


def parse_staged_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the output of :func:`stage_lines` into records. The input must contain complete files.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the line count
    of the preceding splits, which avoids processing an entire file in a single task.
    """
    split_keys = ["file_name", "split_start"]
    splits_df = lines_df.groupBy(split_keys).agg(
        F.count("*").alias("lines"), F.min("line_id").alias("line_id")
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    line_offset = F.sum("lines").over(file_window) - F.col("lines")
    split_headers_df = splits_df.join(
        lines_df.select("line_id", "line"), "line_id"
    ).select(
        *split_keys,
        (F.col("line_id") - line_offset).alias("header_id"),
        F.first("line").over(file_window).alias("header"),
    )
    joined_df = lines_df.join(
        materialize(_with_column_indices(split_headers_df, columns)), split_keys
    )
    records_df = joined_df.withColumn(
        "record_no", F.col("line_id") - F.col("header_id")
    ).filter("record_no > 0")
    return _parse_fields(records_df, columns)


def parse_file_contents(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV records from a DataFrame with ``file_name`` and ``content`` columns."""
    content = F.col("content")
    without_bom = F.when(
        content.startswith("\ufeff"), F.substr(content, F.lit(2))
    ).otherwise(content)
    lines = F.posexplode(
        F.array_remove(F.array_remove(F.split(without_bom, "\n"), ""), "\r")
    ).alias("index", "line")
    numbered_df = (
        _with_column_indices(_with_headers(files), columns)
        .select("file_name", "layout", lines)
        .filter("index > 0")
    )
    records_df = numbered_df.withColumns(
        {
            "record_no": F.col("index").cast("bigint"),
            "line": _strip_carriage_return("line"),
        }
    )
    return _parse_fields(spread(records_df), columns)


def parse_file_headers(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header``, an array of the non-empty column names in each file's header."""
    column_names = F.filter("header", lambda name: name != "")
    return _split(_with_headers(files).drop("content"), "header").withColumn(
        "header", column_names
    )


def unpack_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each (``file_name``, ``content``) row as a file in ``folder`` and return the folder path.

    ``folder`` defaults to a new scratch folder. Writes run on the executors and are idempotent across task
    retries. The readers in this module recover the original file names.
    """
    spark = files.sparkSession
    folder = folder or Folder(spark, get_scratch_dir(spark)).new_subfolder("drop")
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = quote(re.sub("^s3a:", "s3:", folder), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"], strict=True):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                path = f"{root}/{_encode_file_name(name.as_py())}"
                if _CONTINUED in path:
                    filesystem.create_dir(path.rpartition("/")[0])
                with filesystem.open_output_stream(temp_path) as stream:
                    # Spark skips zero-byte files, so write a newline for empty content. It adds no records.
                    stream.write(content.as_buffer() or b"\n")
                filesystem.move(temp_path, path)
            yield batch.select(["file_name"])

    written_df = files.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def _with_headers(files: DataFrame) -> DataFrame:
    return files.withColumn("header", F.regexp_extract("content", _HEADER_PATTERN, 1))


def _split(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an array of its CSV fields, using one expression for any number of fields."""
    quoted, unquoted = (
        F.regexp_extract_all(F.concat(F.lit(","), column), F.lit(_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    unescaped = F.zip_with(
        quoted,
        unquoted,
        lambda prefix, suffix: F.concat(
            F.replace(prefix, F.lit('""'), F.lit('"')), suffix
        ),
    )
    fields = F.when(F.col(column).contains('"'), unescaped).otherwise(
        F.split(column, ",")
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse the text again.
    return df.withColumn(column, F.explode(F.array(fields)))


def _with_column_indices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``header`` with ``layout``, an array of each column's index in the header (-1 if missing)."""
    indices = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    return _split(df, "header").withColumn("layout", indices).drop("header")


def _parse_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields_df = _split(
        lines_df.select("file_name", "record_no", "layout", "line"), "line"
    )
    column_exprs = (
        f"nullif(get(line, layout[{index}]), '') AS `{name}`"
        for index, name in enumerate(columns)
    )
    return fields_df.selectExpr("file_name", "record_no", *column_exprs)


def _strip_carriage_return(column: str) -> Column:
    return F.when(
        F.col(column).endswith("\r"), F.left(column, F.length(column) - 1)
    ).otherwise(F.col(column))


def _with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        _relative_file_name(text_df.sparkSession, folder), split_start, "value"
    )


def _encode_file_name(name: str) -> str:
    """Percent-encode a file name to prevent path traversal and stop Spark treating it as hidden or compressed."""
    encoded = re.sub(
        r"\A[_.]|\.(?!csv\Z)",
        lambda match: f"%{ord(match[0]):02X}",
        quote(name, safe=""),
    )
    return _CONTINUED.join(re.findall(f".{{1,{_LONGEST_NAME}}}", encoded)) or _CONTINUED


def _relative_file_name(spark: SparkSession, folder: str) -> Column:
    """Derive the relative ``file_name`` from Spark's file URI, reversing any :func:`_encode_file_name` encoding."""
    prefix_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{Folder(spark, folder).depth()}}}/"
    path = _percent_decode(F.regexp_replace("_metadata.file_path", prefix_pattern, ""))
    return _percent_decode(F.replace(path, F.lit(_CONTINUED))).alias("file_name")


def _percent_decode(text: Column) -> Column:
    decoded = F.when(
        text.contains("%"), F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    )
    return F.coalesce(decoded, text)
