"""Helpers for comparing job output with reference SQL or expected rows, and for inspecting plans and metrics."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as sorted tuples, with timezone-aware timestamps in UTC regardless of the local time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in (
            float(f"{cell:.7g}") if isinstance(cell, float) else cell for cell in row
        )
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan. This is the final adaptive plan if ``rows`` itself has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


def capture_shuffle_row_counts(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Capture the shuffle records written by each stage run in the block. The yielded list is populated on exit."""
    return stage_metric(spark, "shuffleWriteRecords")


@contextmanager
def stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Capture a Spark metric for each stage run in the block. The yielded list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        for stage_id in job.stageIds:
            # In a long session Spark evicts skipped stages immediately. They wrote nothing, so ignore them.
            with suppress(Py4JJavaError):
                values.append(
                    getattr(status_store.lastStageAttempt(stage_id), metric)()
                )
