"""Audit of the changes that an incremental load based on a high-water mark silently skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.running import max_before, with_running_aggregates
from lakemart.plans.history import union_extracts, get_reextracted_orders
from lakemart.sources.tables import ORDER_COLUMNS


def find_missed_changes(orders: DataFrame, later_extracts: DataFrame) -> DataFrame:
    """Return previously unseen order versions that are undated or older than the ``mark`` set by earlier extracts.

    ``kind`` is ``new_order`` if the order was unknown, ``outdated`` if a newer version had already arrived
    (so skipping it is correct), and ``lost_change`` otherwise.
    """
    maxima = (
        union_extracts(orders, later_extracts)
        .groupBy("extracted_at")
        .agg(F.max("updated_at").alias("newest"))
    )
    watermarks = with_running_aggregates(
        maxima, ["extracted_at"], mark=max_before(F.unix_micros("newest"))
    ).select("extracted_at", F.timestamp_micros("mark").alias("mark"))

    extracts = union_extracts(
        get_reextracted_orders(orders, later_extracts), later_extracts
    )
    first_extracted_at = F.when(
        F.every(F.col("extracted_at").isNotNull()), F.min("extracted_at")
    )
    versions = extracts.groupBy(*ORDER_COLUMNS).agg(
        first_extracted_at.alias("extracted_at")
    )

    # After deduplication, an order has at most one row per extract.
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy("extracted_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_type = (
        F.when(F.count("*").over(preceding_window) == 0, "new_order")
        .when(
            F.max("updated_at").over(preceding_window) > F.col("updated_at"), "outdated"
        )
        .otherwise("lost_change")
    )
    changes = versions.withColumn("kind", change_type).join(watermarks, "extracted_at")
    missed = changes.filter(
        F.col("updated_at").isNull() | (F.col("updated_at") < F.col("mark"))
    )
    return missed.select("order_id", "extracted_at", "updated_at", "mark", "kind")
