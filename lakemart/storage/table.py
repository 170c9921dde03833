"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be overwritten while it is being read, and a failed overwrite loses the old rows. Each change is
therefore written to a new directory under ``data/``, then committed with a numbered manifest under ``versions/``
that lists the table's paths. Files unaffected by a change are reused.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.session import create_local_dataframe
from lakemart.storage.files import Folder, unique_name

CommitMetadata = Mapping[str, Any]

# Every N versions, an append first compacts small files. Otherwise a stream's file count would grow without bound.
GATHER_EVERY = 64
COALESCE_MAX_BYTES = 32 * 2**20
# Used unless the session sets a codec. Spark's default, Snappy, compresses IDs and timestamps poorly.
COMPRESSION = "zstd"
# The v2 writer delta-encodes integers, such as increasing IDs and timestamps.
ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The change was not committed and can be retried."""


class MissingTableError(LookupError):
    """Raised when a table without a declared schema is read before its first write."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds writer-defined metadata, committed atomically with the data."""

    number: int = 0
    schema: StructType | None = None
    paths: tuple[str, ...] = ()
    notes: CommitMetadata = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()


def source_file_column() -> Column:
    """Return the source file of each :meth:`StoredTable.read` row, in the format used by ``TableVersion.paths``."""
    return F.substring_index("_metadata.file_path", "/", -2)


class StoredTable:
    """A versioned table stored in a directory. With a declared ``schema``, it reads as empty until the first write.

    With ``cluster_by``, appends, rewrites and compactions range-partition and sort their files by those columns, so
    that filters skip most files and later changes rewrite few. The clustering columns are saved in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/versions")
        self._data = Folder(spark, f"{path}/data")
        self._known = TableVersion(schema=schema, cluster_by=tuple(cluster_by))

    def current(self) -> TableVersion:
        """Return the latest committed version, or version 0 if there is none."""
        cached = self._known
        if (latest_number := self._newest_from(cached.number)) > cached.number:
            manifest = json.loads(
                self._versions.read_text(_version_file(latest_number))
            )
            schema = StructType.fromJson(manifest["schema"])
            cluster_by = manifest.get("cluster_by") or cached.cluster_by
            cached = self._known = TableVersion(
                latest_number,
                schema,
                tuple(manifest["paths"]),
                manifest["notes"],
                tuple(cluster_by),
            )
        return cached

    def read(
        self, version: TableVersion | None = None, paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally limited to ``paths``. Later writes are not visible."""
        version = version or self.current()
        if version.schema is None:
            raise MissingTableError(f"{self.path} has not been written yet")
        paths = version.paths if paths is None else paths
        if not paths:
            return create_local_dataframe(self.spark, [], version.schema)
        return self.spark.read.schema(version.schema).parquet(
            *map(self._data_path, paths)
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema with ``df``, preserving its partitioning. Returns the new table contents."""
        return self.read(self.replace(self.current(), df))

    def append(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Append rows without matching on a key. Returns the appended rows as stored."""
        base = self.current()
        if base.number % GATHER_EVERY == 0:
            base = self._gather_small_paths(base)
        version = self.rewrite(base, (), df, metadata)
        return self.read(version, version.paths[-1:])

    def replace(
        self, base: TableVersion, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> TableVersion:
        """Replace all data with ``df``, provided ``base`` is still the current version."""
        return self._publish(base, df.schema, [self._written(base, df)], metadata)

    def annotate(self, metadata: CommitMetadata) -> TableVersion:
        """Commit metadata without changing any data."""
        base = self.current()
        return self._publish(base, self.read(base).schema, base.paths, metadata)

    def rewrite(
        self,
        base: TableVersion,
        files: Collection[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> TableVersion:
        """Replace the given files or directories with ``df``, provided ``base`` is still the current version."""
        if base.schema is not None:
            if set(df.columns) != set(base.schema.names):
                raise ValueError(
                    f"{self.path} has the columns {base.schema.names}, not {df.columns}"
                )
            df = df.to(base.schema)
        dirs_to_expand = {_top_level_folder(file) for file in files} - set(files)
        existing_paths = []
        for path in base.paths:
            existing_paths += self._files_in(path) if path in dirs_to_expand else [path]
        new_path = self._written(base, _cluster_by_range(df, base.cluster_by))
        return self._publish(
            base,
            df.schema,
            [*sorted(set(existing_paths) - set(files)), new_path],
            metadata,
        )

    def compact(self, *keys: str) -> None:
        """Compact the table into files range-partitioned by its ``cluster_by`` columns, followed by ``keys``."""
        base = self.current()
        columns = [*base.cluster_by, *keys]
        df = self.read(base)
        self.replace(
            base, _cluster_by_range(df, columns) if columns else df.hint("rebalance")
        )

    def unused_paths(self) -> list[str]:
        """List the paths left over from earlier versions and failed writes, for a retention job to delete."""
        active_paths = set(self.current().paths)
        partially_used_dirs = {
            _top_level_folder(path) for path in active_paths
        } - active_paths
        stored_paths = set(self._data.names()) - partially_used_dirs
        stored_paths.update(
            file for folder in partially_used_dirs for file in self._files_in(folder)
        )
        return [self._data_path(path) for path in sorted(stored_paths - active_paths)]

    def _newest_from(self, known_number: int) -> int:
        """Find the latest version number by exponential search, which relies on version numbers having no gaps."""

        def is_missing(number: int) -> bool:
            return not self._versions.holds(_version_file(number))

        step = 1
        while not is_missing(known_number + step):
            step *= 2
        return (
            bisect_left(
                range(known_number + step),
                True,
                lo=known_number + step // 2 + 1,
                key=is_missing,
            )
            - 1
        )

    def _gather_small_paths(self, base: TableVersion) -> TableVersion:
        small_paths = [
            path
            for path in base.paths
            if self._data.size_of(path) <= COALESCE_MAX_BYTES
        ]
        return (
            self.rewrite(
                base, small_paths, self.read(base, small_paths).hint("rebalance")
            )
            if len(small_paths) > 1
            else base
        )

    def _data_path(self, path: str) -> str:
        return f"{self._data.path}/{path}"

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, self._data_path(folder)).names()
        ]

    def _written(self, base: TableVersion, df: DataFrame) -> str:
        folder = unique_name(str(base.number + 1))
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or COMPRESSION
        )
        df.write.options(**ENCODING_OPTIONS).parquet(
            self._data_path(folder), compression=codec
        )
        return folder

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        paths: Sequence[str],
        metadata: CommitMetadata | None,
    ) -> TableVersion:
        metadata = {**base.notes, **(metadata or {})}
        version = TableVersion(
            base.number + 1,
            schema.toNullable(),
            tuple(paths),
            metadata,
            base.cluster_by,
        )
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        try:
            self._versions.create_text(
                _version_file(version.number), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed after version {base.number} was read"
            ) from exc
        self._known = version
        return version


def _cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        if columns
        else df
    )


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _top_level_folder(path: str) -> str:
    return path.partition("/")[0]
