"""Running totals and ranks over a whole table, without shuffling it into a single partition."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import localcontext
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import create_local_dataframe
from lakemart.storage.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value``, with functions that combine two partial results in Python and in Spark."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine_values: Callable[[Any, Any], Any]
    combine_columns: Callable[[Column, Column], Column]

    def carried(self, partition_totals: Sequence[Any]) -> list[Any]:
        """Return the aggregate of all preceding partitions for each partition (an exclusive prefix scan)."""

        def combine(left: Any, right: Any) -> Any:
            return (
                right
                if left is None
                else left if right is None else self.combine_values(left, right)
            )

        with localcontext(prec=38):
            return [None, *accumulate(partition_totals, combine)][
                : len(partition_totals)
            ]


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        operator.add,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over all preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, max, F.greatest)


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[Column | str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all preceding rows. ``order_by`` must have no ties.

    The table is range-partitioned by ``order_by`` and scanned in parallel, with each partition offset by the totals
    of the preceding ones. Only one row per shuffle partition is collected, regardless of the table's size.
    """
    # Range boundaries are sampled, so materialize the result to give both passes the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )
    totals = partitioned.groupBy(_SLICE).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    sorted_totals = sorted(totals.collect(), key=lambda row: row[_SLICE])
    offset_values = (
        agg.carried([row[name] for row in sorted_totals])
        for name, agg in aggregates.items()
    )
    offsets = create_local_dataframe(
        df.sparkSession,
        zip([row[_SLICE] for row in sorted_totals], *offset_values),
        totals.schema.toNullable(),
    )

    preceding_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    results = {
        name: agg.combine_columns(
            F.col(name), agg.aggregate(agg.value).over(preceding_window)
        )
        for name, agg in aggregates.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), _SLICE).withColumns(results).drop(_SLICE)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with their 1-based ``position``.

    Spark applies the window group limit in every task before the shuffle, so a skewed group is never sorted in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(F.col("position") <= count)
    return top_rows.withColumn("position", F.col("position").cast("bigint"))
