"""Type 2 slowly changing dimensions (SCD2), maintained from full extracts of a source without change timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.batch import Batch
from lakemart.operators.diff import diff_tables
from lakemart.operators.merge import merge_into
from lakemart.storage.table import StoredTable

_LAST_EXTRACT_KEY = "last_pull"


def initialize_history(history: StoredTable, initial_extract: DataFrame) -> None:
    """Load every row as version 1 with a null (unbounded) ``valid_from``, unless the history is already initialized."""
    if not history.current().number:
        history.overwrite(_open_versions(initial_extract, F.lit(1), None))


def apply_scd2_extract(
    history: StoredTable, extract: DataFrame, key: str, extracted_at: datetime
) -> None:
    """Apply a full extract: close versions of changed and deleted rows, and open versions for changed and new rows.

    Afterwards the current versions equal the extract. Comparison is null-safe and exact for strings. Only changes are
    written, in a single commit, and an extract that is not newer than the last applied one is a no-op.
    """
    if is_extract_applied(history, extracted_at):
        return
    existing = history.read()
    changes = Batch.staged(
        diff_tables(extract, existing.filter("is_current"), key).select(
            key, "difference"
        ),
        [key],
    )
    affected = existing.filter(changes.covers(key)).join(changes.rows, key)

    ended_by = F.when(F.col("difference") == "surplus", "deleted").otherwise("changed")
    closed_versions = affected.filter("is_current").withColumns(
        {
            "valid_to": F.lit(extracted_at),
            "is_current": F.lit(False),
            "ended_by": ended_by,
        }
    )
    max_versions = affected.groupBy(key).agg(F.max("version_no").alias("version_no"))
    new_versions = _open_versions(
        changes.narrow(extract, key).join(max_versions, key, "left"),
        F.zeroifnull("version_no") + 1,
        extracted_at,
    )
    merge_into(
        history,
        new_versions.unionByName(closed_versions.drop("difference")),
        [key, "version_no"],
        notes=build_extract_metadata(extracted_at),
    )


def build_extract_metadata(extracted_at: datetime) -> dict[str, str]:
    """Build the metadata committed with an extract's rows, which prevents an older extract from overwriting them."""
    return {_LAST_EXTRACT_KEY: extracted_at.isoformat()}


def is_extract_applied(table: StoredTable, extracted_at: datetime) -> bool:
    """Return whether this extract or a later one has been applied to the table."""
    last_extracted_at = table.current().notes.get(_LAST_EXTRACT_KEY)
    return (
        last_extracted_at is not None
        and datetime.fromisoformat(last_extracted_at) >= extracted_at
    )


def _open_versions(
    df: DataFrame, version_no: Column, valid_from: datetime | None
) -> DataFrame:
    return df.withColumns(
        {
            "version_no": version_no.cast("bigint"),
            "valid_from": F.lit(valid_from).cast("timestamp"),
            "valid_to": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
            "ended_by": F.lit(None).cast("string"),
        }
    )
