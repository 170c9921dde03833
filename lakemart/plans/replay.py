"""Quarantine unmatched order lines and release them to the fact table as incremental extracts arrive.

Each round writes the orders, then the facts, then the quarantine. The last two record the round number in their
commit metadata, so a run interrupted at any point can safely be restarted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.amounts import line_amount
from lakemart.operators.batch import get_referenced_rows
from lakemart.operators.merge import OnMatch, merge_into
from lakemart.plans.history import VERSION_ORDER, as_initial_extract
from lakemart.plans.sales import Shop, line_fact_columns
from lakemart.plans.upkeep import validate_order_lines
from lakemart.sources.pulls import split_pulls
from lakemart.sources.tables import SCHEMAS
from lakemart.storage.scratch import materialize, scratch_scope
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import Warehouse

_ROUND_KEY = "round"


@dataclass(frozen=True)
class LineQuarantine:
    """Quarantined lines with their ``reason`` (``held``), released lines (``facts``) and current order versions."""

    held: StoredTable
    facts: StoredTable
    orders: StoredTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> LineQuarantine:
        return cls(
            *map(
                warehouse.table,
                (
                    "quarantine.held_lines",
                    "marts.fct_released_lines",
                    "live.replayed_orders",
                ),
            )
        )

    def replay(self, shop: Shop, incremental_extracts: DataFrame) -> None:
        """Validate all lines against the shop's orders, then revalidate quarantined lines after each new extract."""
        with scratch_scope(self.held.spark):
            if not _is_round_applied(self.held, 0):
                self.orders.overwrite(as_initial_extract(shop.orders))
                unvalidated_lines = shop.order_items.withColumn(
                    "first_reason", F.lit(None).cast("string")
                )
                self._settle(replace(shop, order_items=unvalidated_lines), 0, None)
            for round_number, (extracted_at, extract) in enumerate(
                split_pulls(incremental_extracts), start=1
            ):
                if not _is_round_applied(self.held, round_number):
                    changes = extract.withColumn("extracted_at", F.lit(extracted_at))
                    merge_into(
                        self.orders,
                        changes,
                        ["order_id"],
                        on_match=OnMatch(if_newer=VERSION_ORDER),
                    )
                    quarantined = self.held.read().drop("reason")
                    orders = get_referenced_rows(
                        self.orders.read(), quarantined, "order_id"
                    )
                    self._settle(
                        replace(shop, orders=orders, order_items=quarantined),
                        round_number,
                        extracted_at,
                    )

    def fates(self) -> DataFrame:
        """Return each initially quarantined line's first reason, plus its last reason or release time and date key."""
        line_columns = ["order_item_id", "order_id", "sales_amount", "first_reason"]
        quarantined = self.held.read().withColumn("sales_amount", line_amount())
        released = (
            self.facts.read()
            .filter(F.isnotnull("first_reason"))
            .select(*line_columns, "released_at", "date_key")
        )
        return quarantined.select(
            *line_columns, F.col("reason").alias("last_reason")
        ).unionByName(released, allowMissingColumns=True)

    def _settle(
        self, shop: Shop, round_number: int, extracted_at: datetime | None
    ) -> None:
        validated_lines = materialize(validate_order_lines(shop, any_year=True))
        metadata = {_ROUND_KEY: round_number}
        if not _is_round_applied(self.facts, round_number):
            released = validated_lines.filter(F.isnull("fault")).select(
                *line_fact_columns(), "first_reason"
            )
            self.facts.append(
                released.withColumn(
                    "released_at", F.lit(extracted_at).cast("timestamp")
                ),
                metadata,
            )
        reason_columns = F.coalesce("first_reason", "fault").alias(
            "first_reason"
        ), F.col("fault").alias("reason")
        quarantined = validated_lines.filter(F.isnotnull("fault")).select(
            *SCHEMAS["shop_order_items"].names, *reason_columns
        )
        self.held.replace(self.held.current(), quarantined, metadata)


def _is_round_applied(table: StoredTable, round_number: int) -> bool:
    return table.current().notes.get(_ROUND_KEY, -1) >= round_number
