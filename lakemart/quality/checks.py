"""Declarative data quality checks, and a runner that counts their failures and assigns a status.

Each check is a query for violations and passes if the query returns no rows.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakemart.operators.bitmaps import find_duplicate_candidates
from lakemart.session import create_local_dataframe, run_concurrently

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Severity:
    """Failure count thresholds for a check. With ``error_above=None``, failures only produce warnings."""

    warn_above: int = 0
    error_above: int | None = 0

    def status(self, failures: int) -> str:
        if self.error_above is not None and failures > self.error_above:
            return "error"
        return "warn" if failures > self.warn_above else "pass"


WARNING = Severity(error_above=None)


@dataclass(frozen=True)
class Check(ABC):
    name: ClassVar[str]
    table: str
    column: str | None
    severity: Severity = field(default=Severity(), kw_only=True)

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    def count(self, tables: Tables) -> int:
        return self.violations(tables).count()


class RowCheck(Check):
    """A row-level check. All row-level checks on a table share a single scan."""

    @abstractmethod
    def is_violated(self) -> Column: ...

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_violated())


class NotNull(RowCheck):
    name = "not_null"

    def is_violated(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """A range check with inclusive bounds. Null and NaN pass."""

    name = "accepted_range"
    least: float | None = None
    greatest: float | None = None

    def is_violated(self) -> Column:
        value = F.col(self.column)
        return (
            (value < F.lit(self.least)) | (value > F.lit(self.greatest))
        ) & ~F.isnan(value)


class Unique(Check):
    """A uniqueness check that reports each duplicated non-null ``value`` once, with its ``row_count``."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        values = tables[self.table].select(self.column)
        # Duplicate IDs are rare, and bitmaps find the candidates without shuffling the IDs themselves.
        if isinstance(values.schema[0].dataType, IntegralType):
            values = find_duplicate_candidates(values, self.column)
        return _value_counts(values, self.column).filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """A check that reports each non-null ``value`` outside the accepted list once, with its ``row_count``."""

    name = "accepted_values"
    values: tuple

    def violations(self, tables: Tables) -> DataFrame:
        return _value_counts(
            tables[self.table].filter(~F.col(self.column).isin(*self.values)),
            self.column,
        )


@dataclass(frozen=True)
class Relationships(Check):
    """A referential integrity check that reports each row whose non-null foreign key is missing from the parent.

    ``parent_column`` defaults to ``column``.
    """

    name = "relationships"
    parent: str
    parent_column: str | None = None

    def violations(self, tables: Tables) -> DataFrame:
        children = tables[self.table].filter(F.col(self.column).isNotNull())
        return children.join(
            self._parent_values(tables, self.column), self.column, "left_anti"
        )

    def count(self, tables: Tables) -> int:
        """Count orphan rows, pre-aggregating by value so that only distinct values are shuffled."""
        value_counts = _value_counts(tables[self.table], self.column)
        orphans = value_counts.join(
            self._parent_values(tables, "value"), "value", "left_anti"
        )
        return orphans.agg(F.sum("row_count")).first()[0] or 0

    def _parent_values(self, tables: Tables, alias: str) -> DataFrame:
        return tables[self.parent].select(
            F.col(self.parent_column or self.column).alias(alias)
        )


@dataclass(frozen=True)
class Rule(Check):
    """A check defined by a custom query and named by ``label``."""

    label: str
    query: Callable[[Tables], DataFrame]

    @property
    def name(self) -> str:
        return self.label

    def violations(self, tables: Tables) -> DataFrame:
        return self.query(tables)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. ``failures`` is None if it could not run, which is an error regardless of severity."""

    check: Check
    failures: int | None

    @property
    def status(self) -> str:
        return (
            "error"
            if self.failures is None
            else self.check.severity.status(self.failures)
        )


@dataclass(frozen=True)
class CheckReport:
    spark: SparkSession
    results: Sequence[CheckResult]

    @property
    def has_errors(self) -> bool:
        """Whether any check ended in an error. Warnings don't fail the run."""
        return any(result.status == "error" for result in self.results)

    def to_frame(self, table_column: str = "table_name") -> DataFrame:
        schema = f"{table_column} string, column_name string, check_name string, failures long, status string"
        rows = (
            (r.check.table, r.check.column, r.check.name, r.failures, r.status)
            for r in self.results
        )
        return create_local_dataframe(self.spark, rows, schema).coalesce(1)


def run_checks(
    spark: SparkSession, checks: Sequence[Check], tables: Tables
) -> CheckReport:
    """Run the checks concurrently and count their failures. An exception in one check doesn't stop the others."""
    scan_groups: dict[object, list[Check]] = defaultdict(list)
    for check in checks:
        scan_groups[check.table if isinstance(check, RowCheck) else check].append(check)
    failures = _run_check_scans(spark, scan_groups.values(), tables)

    report = CheckReport(
        spark, [CheckResult(check, failures.get(check)) for check in checks]
    )
    errors = sum(result.status == "error" for result in report.results)
    log.log(
        logging.WARNING if errors else logging.INFO,
        "%d of %d checks ended in an error",
        errors,
        len(checks),
    )
    return report


def _run_check_scans(
    spark: SparkSession, scan_groups: Iterable[Sequence[Check]], tables: Tables
) -> dict[Check, int]:
    """Return failure counts for the checks that ran. If a shared scan raises, retry its checks individually."""
    failures: dict[Check, int] = {}
    futures = run_concurrently(
        spark,
        {
            tuple(group): partial(_count_failures, group, tables)
            for group in scan_groups
        },
    )
    for group, future in futures.items():
        if not future.exception():
            failures.update(zip(group, future.result(), strict=True))
        elif len(group) > 1:
            failures.update(
                _run_check_scans(spark, ([check] for check in group), tables)
            )
        else:
            log.error("Could not run %s: %s", group[0], future.exception())
    return failures


def _count_failures(checks: Sequence[Check], tables: Tables) -> Sequence[int]:
    if len(checks) == 1:
        return [checks[0].count(tables)]
    return (
        tables[checks[0].table]
        .agg(*(F.count_if(check.is_violated()) for check in checks))
        .first()
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    return values.groupBy("value").agg(F.count("*").alias("row_count"))
