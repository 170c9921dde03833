"""Listings of individual check failures across tables, so that they can be fixed at the source.

Rows are identified by ``row_id``, the value of the table's first column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.quality.checks import (
    AcceptedValues,
    Check,
    Relationships,
    RowCheck,
    Tables,
    Unique,
)
from lakemart.session import collect_concurrent_results


def list_failing_cells(
    checks: Iterable[RowCheck],
    tables: Tables,
    key_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per cell that fails its check, with its ``value`` if numeric.

    ``key_columns`` gives the columns that identify a row in tables without an ID. Each table is scanned once,
    with its check predicates pushed down to the scan.
    """
    checks_by_table: dict[str, list[RowCheck]] = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)

    def list_table_failures(table: str, table_checks: list[RowCheck]) -> DataFrame:
        failures = tables[table].filter(
            reduce(or_, (check.is_violated() for check in table_checks))
        )
        cells = F.array(
            *(
                F.when(check.is_violated(), _cell_struct(check))
                for check in table_checks
            )
        )
        return failures.select(
            *(key_columns or {}).get(table, [_row_id(failures)]),
            F.inline(F.array_compact(cells)),
        )

    return _union_listings(
        list_table_failures(table, table_checks)
        for table, table_checks in checks_by_table.items()
    )


def list_failing_values(
    checks: Sequence[Unique | AcceptedValues], tables: Tables
) -> DataFrame:
    """Return one row per column and failing ``value``, cast to string, with its row count."""
    spark = tables[checks[0].table].sparkSession
    # A uniqueness check on IDs starts with its own scan, so start the checks concurrently.
    results = collect_concurrent_results(
        spark, (partial(check.violations, tables) for check in checks)
    )
    return _union_listings(
        violations.select(
            *_label_columns(check), F.col("value").cast("string"), "row_count"
        )
        for check, violations in zip(checks, results, strict=True)
    )


def list_orphan_rows(checks: Iterable[Relationships], tables: Tables) -> DataFrame:
    """Return one row per orphan row and foreign key column, with the ``missing_id`` it references."""
    return _union_listings(
        check.violations(tables).select(
            *_label_columns(check),
            _row_id(tables[check.table]),
            F.col(check.column).alias("missing_id"),
        )
        for check in checks
    )


def _label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
    ]


def _cell_struct(check: Check) -> Column:
    return F.struct(
        *_label_columns(check),
        F.col(check.column).cast("string").try_cast("double").alias("value"),
    )


def _row_id(df: DataFrame) -> Column:
    return F.col(df.columns[0]).alias("row_id")


def _union_listings(listings: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), listings)
