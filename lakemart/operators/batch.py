"""Batches of rows staged for a merge, with their statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lakemart.functions.dates import from_micros
from lakemart.operators.groups import per_key
from lakemart.storage.scratch import materialize


@dataclass(frozen=True)
class Batch:
    """A deterministic DataFrame with its row count and min/max statistics for selected columns."""

    rows: DataFrame
    measures: Mapping[str, Any]

    @classmethod
    def staged(cls, df: DataFrame, columns: Sequence[str]) -> Batch:
        """Materialize the DataFrame to scratch storage and compute statistics on the result."""
        return cls.in_place(materialize(df), columns)

    @classmethod
    def in_place(cls, df: DataFrame, columns: Sequence[str]) -> Batch:
        """Compute statistics on a DataFrame that is cheap to re-read, such as a filtered scan of immutable files."""
        agg_exprs = ["count(*) AS size"]
        for name in dict.fromkeys(columns):
            # Use epoch microseconds, since Spark collects timestamps as naive datetimes in the system time zone.
            value = f"unix_micros(`{name}`)" if _is_timestamp(df, name) else f"`{name}`"
            agg_exprs += [
                f"min({value}) AS `least_{name}`",
                f"max({value}) AS `greatest_{name}`",
            ]
        return cls(df, df.selectExpr(agg_exprs).first().asDict())

    @property
    def size(self) -> int:
        return self.measures["size"]

    def least(self, column: str) -> Any:
        return self._value("least", column)

    def greatest(self, column: str) -> Any:
        return self._value("greatest", column)

    def bound(self, stat: str, column: str) -> Column:
        """Return a column's ``least`` or ``greatest`` value as a literal, or null for an empty batch."""
        bound = F.lit(self.measures[f"{stat}_{column}"])
        return F.timestamp_micros(bound) if _is_timestamp(self.rows, column) else bound

    def covers(self, *columns: str) -> Column:
        """Build a range predicate on literals so that Parquet can skip row groups outside the batch's bounds."""
        bounds = {
            name: (self.bound("least", name), self.bound("greatest", name))
            for name in columns
        }
        return reduce(and_, (F.col(name).between(*bounds[name]) for name in columns))

    def narrow(self, table: DataFrame, key: str) -> DataFrame:
        """Filter ``table`` to rows whose ``key`` is in the batch. The table isn't shuffled if the batch is small."""
        return table.filter(self.covers(key)).join(
            per_key(self.rows, [key]), key, "left_semi"
        )

    def _value(self, stat: str, column: str) -> Any:
        bound = self.measures[f"{stat}_{column}"]
        return (
            from_micros(bound)
            if bound is not None and _is_timestamp(self.rows, column)
            else bound
        )


def get_referenced_rows(
    table: DataFrame, referencing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` appears in ``referencing_df``.

    An outer or anti join can't broadcast its left side, and so would shuffle a large table to look up a few rows.
    """
    return materialize(Batch.in_place(referencing_df, [key]).narrow(table, key))


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType == TimestampType()
