"""A warehouse: named tables and their control table under one root directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from lakemart.sources.tables import SCHEMAS
from lakemart.storage.files import Folder
from lakemart.storage.marks import ControlTable
from lakemart.storage.scratch import get_checkpoint_dir
from lakemart.storage.table import StoredTable

log = logging.getLogger(__name__)

INGESTED_AT = "ingested_at"
CONTROL_TABLE = "raw.load_marks"
RESULTS_SETTING = "spark.lakemart.results"

# The warehouse table that each feed is loaded into.
RAW_TABLES = {
    "shop_orders": "raw.orders",
    "shop_order_items": "raw.order_items",
    "shop_customers": "raw.customers",
    "shop_products": "raw.products",
    "shop_stores": "raw.stores",
    "marketing_campaigns": "raw.marketing_campaigns",
    "weather_hours": "raw.weather",
    "city_locations": "raw.locations",
}
# Weather updates cover a few days for all cities, so cluster by time first. Other feeds already arrive in ID order.
RAW_CLUSTER_COLUMNS = {"weather_hours": ("observed_at", "location")}


def with_ingested_at(schema: StructType) -> StructType:
    """Append ``ingested_at``, the time each row was first inserted, to the schema if it is missing."""
    if INGESTED_AT in schema.names:
        return schema
    return StructType([*schema.fields, StructField(INGESTED_AT, TimestampType())])


class Warehouse:
    """A collection of tables, named ``layer.table`` and stored in ``<root>/layer/table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.marks = ControlTable(self.table(CONTROL_TABLE, SCHEMAS["load_marks"]))

    @classmethod
    def fresh(cls, spark: SparkSession, *, keep: bool = False) -> Warehouse:
        """Create an empty warehouse in the checkpoint directory. It is deleted on exit unless ``keep`` is set."""
        root = Folder(spark, get_checkpoint_dir(spark)).new_subfolder(
            "warehouse", until_exit=not keep
        )
        log.info("Writing to a new warehouse in %s", root)
        return cls(spark, root)

    @classmethod
    def for_results(cls, spark: SparkSession) -> Warehouse:
        """Return the warehouse where jobs overwrite their models, reports and quarantine tables.

        Uses the root configured in the session, or creates a new warehouse if none is set.
        """
        root = spark.conf.get(RESULTS_SETTING, None)
        return cls(spark, root) if root else cls.fresh(spark, keep=True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        cluster_by: Sequence[str] = (),
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema, cluster_by)

    def raw(self, feed: str) -> StoredTable:
        """Return the raw table for a feed."""
        return self.table(
            RAW_TABLES[feed],
            with_ingested_at(SCHEMAS[feed]),
            RAW_CLUSTER_COLUMNS.get(feed, ()),
        )

    def read_feed(self, feed: str) -> DataFrame:
        """Read a feed's source columns from its raw table, so a warehouse can be used instead of a data directory."""
        return self.raw(feed).read().select(SCHEMAS[feed].names)
