"""The staging layer: one pass-through view per source, with a stable name. No data is copied."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import collect_concurrent_results
from lakemart.sources.tables import bind_table, require_columns
from lakemart.storage.warehouse import Warehouse

# Maps each staging view to its source table.
STAGING_VIEWS = {
    "stg_customers": "shop_customers",
    "stg_stores": "shop_stores",
    "stg_products": "shop_products",
    "stg_orders": "shop_orders",
    "stg_order_items": "shop_order_items",
    "stg_marketing_campaigns": "marketing_campaigns",
    "stg_weather": "weather_hours",
    "stg_locations": "city_locations",
}
SOURCES = tuple(STAGING_VIEWS.values())


def read_folder_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the source tables from a data directory, validating that each has its declared columns."""
    source_dfs = collect_concurrent_results(
        spark, (partial(bind_table, spark, data_dir, name) for name in SOURCES)
    )
    return dict(zip(SOURCES, source_dfs, strict=True))


def read_warehouse_sources(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current snapshot of each raw source table. Loads that commit later are not visible."""
    return {name: warehouse.raw(name).read() for name in SOURCES}


def register_staging_views(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the given sources as temporary views and return them keyed by view name."""
    staging_dfs = {
        view: sources[name] for view, name in STAGING_VIEWS.items() if name in sources
    }
    for view, df in staging_dfs.items():
        require_columns(df, STAGING_VIEWS[view])
        df.createOrReplaceTempView(view)
    return staging_dfs


def describe_views(
    spark: SparkSession, views: Iterable[str] = tuple(STAGING_VIEWS)
) -> DataFrame:
    """Return the position and non-null count of every column in the registered views, using one scan per view."""
    return reduce(
        DataFrame.unionByName,
        (_describe_view(view, spark.table(view)) for view in views),
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 10) -> DataFrame:
    """Return the first rows by ``order_by``, regardless of storage layout. Each task emits only its local top N."""
    return df.orderBy(order_by).limit(num_rows)


def _describe_view(view: str, df: DataFrame) -> DataFrame:
    non_null_counts = (
        F.struct(F.lit(name).alias("name"), F.count(name).alias("filled"))
        for name in df.columns
    )
    counts = df.agg(
        F.count("*").alias("row_count"), F.array(*non_null_counts).alias("columns")
    )
    return counts.select("row_count", F.posexplode("columns")).select(
        F.lit(view).alias("view_name"),
        F.col("col.name").alias("column_name"),
        (F.col("pos") + 1).cast("bigint").alias("position"),
        "row_count",
        F.col("col.filled").alias("filled_count"),
    )
