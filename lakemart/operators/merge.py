"""SQL MERGE (upsert) for stored tables.

Keys are compared with ``=``, so null keys never match. Matched rows are updated only in the columns present in the
batch, unmatched batch rows are inserted, and nothing is deleted.

A merge makes two passes. The first scans only the target's key columns, within the batch's key range, to find the
files that contain a match. The second rewrites those files. As long as the batch is small enough to broadcast,
neither pass shuffles the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.operators.batch import Batch
from lakemart.operators.bitmaps import split_by_key_bitmap
from lakemart.operators.groups import per_key
from lakemart.storage.table import (
    CommitMetadata,
    StoredTable,
    TableVersion,
    source_file_column,
)

# Larger batches may be too big to broadcast, so the target is prefiltered with a key bitmap to reduce the shuffle.
SIFT_ABOVE_ROWS = 100_000

_INCOMING = "_incoming"


class MergeConflict(ValueError):
    """Raised when multiple batch rows match the same target row, making the update ambiguous."""


@dataclass(frozen=True)
class OnMatch:
    """Update policy for matched rows. By default batch values overwrite target values, even if they are null.

    With ``if_newer``, a row is updated only if the batch row is greater in those columns (nulls sort first). With
    ``add``, batch values are added to the target values.
    """

    if_newer: tuple[str, ...] = ()
    add: bool = False

    def changes(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return the update expression for each column, to be evaluated on the target joined to the batch."""
        should_update = F.isnotnull(_INCOMING)
        if self.if_newer:
            should_update &= F.struct(*map(_incoming, self.if_newer)) > F.struct(
                *self.if_newer
            )
        new_values = {
            name: F.col(name) + _incoming(name) if self.add else _incoming(name)
            for name in columns
        }
        return {
            name: F.when(should_update, value).otherwise(F.col(name))
            for name, value in new_values.items()
        }


def merge_into(
    table: StoredTable,
    batch: Batch | DataFrame,
    keys: Sequence[str],
    *,
    on_match: OnMatch = OnMatch(),
    defaults: Mapping[str, Any] | None = None,
    notes: CommitMetadata | None = None,
) -> int:
    """Upsert a batch into a stored table and return the number of matched target rows.

    In inserted rows, columns missing from the batch are filled from ``defaults``, or with null. An empty batch
    commits only its ``notes``, and a :class:`MergeConflict` is raised before the table is written to. A plain
    DataFrame is staged first; a :class:`Batch` must have min/max statistics for the keys.
    """
    keys = list(keys)
    batch = batch if isinstance(batch, Batch) else Batch.staged(batch, keys)
    if not batch.size:
        if notes:
            table.annotate(notes)
        return 0
    base_version = table.current()
    num_matched, files = (
        _find_matches(table, base_version, batch, keys)
        if base_version.paths
        else (0, [])
    )
    table.rewrite(
        base_version,
        *_plan_merge(table, base_version, files, batch, keys, on_match, defaults),
        notes,
    )
    return num_matched


def replace_groups(
    table: StoredTable,
    groups: Batch | DataFrame,
    keys: Sequence[str],
    df: DataFrame,
    notes: CommitMetadata | None = None,
) -> None:
    """Atomically delete the target rows whose ``keys`` occur in ``groups`` and insert ``df``.

    Only the files that contain one of the groups are rewritten. ``groups`` may be read several times.
    """
    base_version, keys = table.current(), list(keys)
    groups = groups if isinstance(groups, Batch) else Batch.in_place(groups, keys)
    keys_to_delete = per_key(groups.rows, keys)
    files = []
    if base_version.paths and groups.size:
        matches = _read_candidate_keys(table, base_version, groups, keys).join(
            keys_to_delete, keys, "left_semi"
        )
        files = matches.agg(F.collect_set("_file")).first()[0]
    if files:
        df = (
            table.read(base_version, files)
            .join(keys_to_delete, keys, "left_anti")
            .unionByName(df)
        )
    table.rewrite(base_version, files, df, notes)


def find_duplicate_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate keys in a batch and how a merge would handle each.

    ``batch_rows`` is the key's row count and ``versions`` its distinct row count. ``outcome`` is ``conflict``
    if the key exists in the target, which fails the merge, and ``double_insert`` otherwise.
    """
    keys = list(keys)
    distinct_rows = batch.groupBy(batch.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(keys).agg(
        F.sum("_copies").alias("batch_rows"), F.count("*").alias("versions")
    )
    duplicates = key_counts.filter(F.col("batch_rows") > 1)
    conflicts = (
        target.join(duplicates, keys, "left_semi")
        .select(*keys, F.lit("conflict").alias("outcome"))
        .distinct()
    )
    return duplicates.join(conflicts, keys, "left").fillna({"outcome": "double_insert"})


def _find_matches(
    table: StoredTable, base_version: TableVersion, batch: Batch, keys: list[str]
) -> tuple[int, list[str]]:
    """Return the number of target rows that the batch matches and the files that contain them."""
    key_counts = per_key(batch.rows, keys, F.count("*").alias("_copies"))
    matches = _read_candidate_keys(table, base_version, batch, keys).join(
        key_counts, keys
    )
    num_matched, files, max_rows_per_key = matches.agg(
        F.count("*"), F.collect_set("_file"), F.max("_copies")
    ).first()
    if num_matched and max_rows_per_key > 1:
        raise MergeConflict(
            f"several batch rows match one row of {table.path} on {', '.join(keys)}"
        )
    return num_matched, files


def _read_candidate_keys(
    table: StoredTable, base_version: TableVersion, batch: Batch, keys: list[str]
) -> DataFrame:
    keys_in_range = (
        table.read(base_version)
        .filter(batch.covers(*keys))
        .select(*keys, source_file_column().alias("_file"))
    )
    return _split_match_candidates(keys_in_range, batch, keys)[0]


def _split_match_candidates(
    target: DataFrame, batch: Batch, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows that may match the batch and rows that cannot."""
    return (
        split_by_key_bitmap(target, batch.rows, keys)
        if batch.size > SIFT_ABOVE_ROWS
        else (target, target.limit(0))
    )


def _plan_merge(
    table: StoredTable,
    base_version: TableVersion,
    files: Sequence[str],
    batch: Batch,
    keys: list[str],
    on_match: OnMatch,
    defaults: Mapping[str, Any] | None,
) -> tuple[Sequence[str], DataFrame]:
    """Return the files to remove and the rows to write. ``files`` must contain every matched target row."""
    inserts = _fill_missing_columns(
        batch.rows, base_version.schema or batch.rows.schema, defaults
    )
    if not files:
        return (), inserts
    candidates, unchanged = _split_match_candidates(
        table.read(base_version, files), batch, keys
    )
    inserts = _find_unmatched_rows(inserts, candidates, keys)
    if set(batch.rows.columns) == set(keys):
        return (), inserts
    # Prefiltered rows are cheap to shuffle, and a sort-merge join avoids collecting a large batch on the driver.
    incoming = batch.rows.hint("merge") if batch.size > SIFT_ABOVE_ROWS else batch.rows
    return files, _apply_updates(candidates, incoming, keys, on_match).unionByName(
        unchanged
    ).unionByName(inserts)


def _apply_updates(
    target: DataFrame, batch: DataFrame, keys: list[str], on_match: OnMatch
) -> DataFrame:
    value_cols = [name for name in batch.columns if name not in keys]
    joined = target.join(
        batch.select(*keys, F.struct(*value_cols).alias(_INCOMING)), keys, "left"
    )
    return joined.withColumns(on_match.changes(value_cols)).drop(_INCOMING)


def _find_unmatched_rows(
    batch: DataFrame, target: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in the target. A semi join first reduces it to the batch's keys."""
    return batch.join(
        per_key(target.join(batch, keys, "left_semi"), keys), keys, "left_anti"
    )


def _incoming(column: str) -> Column:
    return F.col(f"{_INCOMING}.{column}")


def _fill_missing_columns(
    batch: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None
) -> DataFrame:
    if unknown_cols := [name for name in batch.columns if name not in schema.names]:
        raise ValueError(f"the target has no column(s) {', '.join(unknown_cols)}")
    missing_fields = (field for field in schema if field.name not in batch.columns)
    fill_values = {
        field.name: F.lit((defaults or {}).get(field.name)).cast(field.dataType)
        for field in missing_fields
    }
    return batch.withColumns(fill_values)
