"""Order version history, built from the initial extract and the incremental extracts.

Versions are ordered by ``updated_at``, with ties resolved in favour of the later extract. An extract contains one
version of an order, possibly duplicated, so after deduplication an order has at most one row per
extract, which bounds the size of the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import HOUR, to_micros
from lakemart.functions.text import tidy
from lakemart.operators.groups import keep_last, per_key

VERSION_ORDER = ("updated_at", "extracted_at")
ORDER_STATE = ("customer_id", "store_id", "order_date", "status")


def as_initial_extract(orders: DataFrame) -> DataFrame:
    """Add a null ``extracted_at`` so that these orders sort before any incremental extract."""
    return orders.withColumn("extracted_at", F.lit(None).cast("timestamp"))


def union_extracts(orders: DataFrame, incremental_extracts: DataFrame) -> DataFrame:
    return (
        as_initial_extract(orders)
        .select(incremental_extracts.columns)
        .unionByName(incremental_extracts)
    )


def get_reextracted_orders(
    orders: DataFrame, incremental_extracts: DataFrame
) -> DataFrame:
    """Return the initial orders that also appear in an incremental extract. All others have a single version."""
    return orders.join(
        per_key(incremental_extracts, ["order_id"]), "order_id", "left_semi"
    )


def get_latest_versions(extracts: DataFrame) -> DataFrame:
    """Return the latest version of each order, treating a null ``updated_at`` as the oldest."""
    return keep_last(extracts, ["order_id"], VERSION_ORDER)


def get_timestamped_versions(
    orders: DataFrame, incremental_extracts: DataFrame
) -> DataFrame:
    """Return one version per non-null ``updated_at`` for each order in the incremental extracts."""
    versions = union_extracts(
        get_reextracted_orders(orders, incremental_extracts),
        incremental_extracts.distinct(),
    ).filter(F.isnotnull("updated_at"))
    next_update = F.lead("updated_at").over(
        Window.partitionBy("order_id").orderBy(*VERSION_ORDER)
    )
    flagged = versions.withColumn(
        "_corrected", next_update.eqNullSafe(F.col("updated_at"))
    )
    return flagged.filter(~F.col("_corrected")).drop("_corrected")


def build_state_history(
    orders: DataFrame, incremental_extracts: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per order state and its validity interval.

    Most orders are never re-extracted, so their single version bypasses the window sort.
    """
    order_window = Window.partitionBy("order_id").orderBy("updated_at")
    state = F.struct(*ORDER_STATE)
    flagged = get_timestamped_versions(orders, incremental_extracts).withColumn(
        "_same", state.eqNullSafe(F.lag(state).over(order_window))
    )
    changes = flagged.filter(~F.col("_same")).withColumns(
        {
            "version_no": F.row_number().over(order_window),
            "valid_to": F.lead("updated_at").over(order_window),
        }
    )
    single_version_orders = orders.filter(F.isnotnull("updated_at")).join(
        per_key(incremental_extracts, ["order_id"]), "order_id", "left_anti"
    )
    return changes.unionByName(
        single_version_orders.withColumn("version_no", F.lit(1)),
        allowMissingColumns=True,
    ).select(
        "order_id",
        F.col("version_no").cast("bigint"),
        *ORDER_STATE,
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def summarize_status_transitions(
    orders: DataFrame, incremental_extracts: DataFrame
) -> DataFrame:
    """Aggregate transition counts and hours spent in the previous status for each pair of statuses."""
    order_window = Window.partitionBy("order_id").orderBy("updated_at")
    versions = get_timestamped_versions(orders, incremental_extracts)
    with_status = versions.withColumn("to_status", tidy("status")).filter(
        F.col("to_status").isNotNull()
    )
    status_changes = with_status.withColumn(
        "from_status", F.lag("to_status").over(order_window)
    ).filter(~F.col("to_status").eqNullSafe(F.col("from_status")))
    updated_micros = F.unix_micros("updated_at")
    transitions = status_changes.withColumn(
        "hours",
        (updated_micros - F.lag(updated_micros).over(order_window)) / to_micros(HOUR),
    )
    return (
        transitions.filter(F.col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
