"""Direct binary file I/O from Spark tasks, on a shared disk, HDFS or an object store.

Writes are idempotent: every task attempt produces the same file names and bytes, and files become visible only when
complete, so a retry after executor loss replaces them with identical copies. The manifest, which Spark commits last,
marks a folder as complete.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lakemart.storage.files import Folder

MANIFEST = "_manifest"


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's full path.

    Raises FileExistsError if it contains files, since existing files are never overwritten or deleted.
    """
    target = Folder(spark, folder)
    if target.names() or target.holds(MANIFEST):
        raise FileExistsError(f"{folder} is not empty")
    return target.full_path()


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Write the manifest describing a folder's files, then read it back and return it."""
    files.write.parquet(f"{folder}/{MANIFEST}/files")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}/files")


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` if the block exits without an error."""
    filesystem, path = _resolve_filesystem(location)
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow filesystem and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
