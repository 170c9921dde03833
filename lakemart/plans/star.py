"""Star schema model dependencies and the build that materializes the models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakemart.functions.dates import Calendar, get_session_calendar
from lakemart.functions.keys import KeyFunction, surrogate_key
from lakemart.operators.bitmaps import count_rows_and_distinct
from lakemart.plans import dimensions, facts
from lakemart.plans.staging import STAGING_VIEWS, register_staging_views
from lakemart.session import run_concurrently
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each model to the column that identifies its entities.
ENTITY_COLUMNS = {
    "dim_location": "city",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_date": "date_day",
    "dim_stores": "store_id",
    "dim_campaigns": "campaign_id",
    "fct_orders": "order_item_id",
    "fct_weather": "location_city",
}
MODELS = tuple(ENTITY_COLUMNS)
# Clustered by date so that date filters can skip files and row groups.
CLUSTERED_MODELS = {"fct_orders": ("date_key",)}


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes ``inputs`` in order; ``after`` lists models it references but doesn't read.

    For ``CLUSTERED_MODELS``, ``build`` also takes ``cluster_by`` to cluster the rows while they are still narrow.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    after: tuple[str, ...] = ()


@dataclass
class BuildReport:
    """The result of a build: tables written, errors by model, and models skipped after an upstream failure."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def raise_errors(self) -> BuildReport:
        if self.errors:
            raise ExceptionGroup(
                f"failed to build: {', '.join(self.errors)}", list(self.errors.values())
            )
        return self


class StarSchema:
    """The star schema models for a given calendar and surrogate key function."""

    def __init__(
        self,
        spark: SparkSession,
        calendar: Calendar | None = None,
        key: KeyFunction = surrogate_key,
    ):
        calendar = calendar or get_session_calendar(spark)
        self.models = {
            "dim_location": Model(
                partial(dimensions.location_dimension, key=key), ("stg_locations",)
            ),
            "dim_customers": Model(
                partial(dimensions.customer_dimension, key=key), ("stg_customers",)
            ),
            "dim_products": Model(
                partial(dimensions.product_dimension, key=key), ("stg_products",)
            ),
            "dim_date": Model(partial(dimensions.date_dimension, spark, calendar)),
            "dim_stores": Model(
                partial(dimensions.store_dimension, key=key),
                ("stg_stores", "dim_location"),
            ),
            "dim_campaigns": Model(
                partial(dimensions.campaign_dimension, key=key),
                ("stg_marketing_campaigns", "dim_location"),
            ),
            "fct_orders": Model(
                partial(facts.order_facts, calendar=calendar, key=key),
                (
                    "stg_order_items",
                    "stg_orders",
                    "dim_customers",
                    "dim_products",
                    "dim_stores",
                ),
                after=("dim_date",),
            ),
            "fct_weather": Model(facts.weather_facts, ("stg_weather", "dim_location")),
        }

    def derive(
        self, names: Collection[str], read_source: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Return models or views as lazy DataFrames without writing them. Each required source is requested once."""

        @cache
        def build_plan(relation: str) -> DataFrame:
            model = self.models.get(relation)
            return (
                model.build(*map(build_plan, model.inputs))
                if model
                else read_source(STAGING_VIEWS[relation])
            )

        return {name: build_plan(name) for name in names}

    def store(
        self, warehouse: Warehouse, name: str, relations: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Build one model from its inputs in ``relations``, overwrite its table and return the new contents."""
        model = self.models[name]
        cluster_kwargs = (
            {"cluster_by": CLUSTERED_MODELS[name]} if name in CLUSTERED_MODELS else {}
        )
        df = model.build(
            *(relations[input_name] for input_name in model.inputs), **cluster_kwargs
        )
        return get_model_table(warehouse, name).overwrite(df)

    def build(
        self,
        warehouse: Warehouse,
        sources: Mapping[str, DataFrame],
        only: Collection[str] = MODELS,
    ) -> BuildReport:
        """Rebuild the selected models and their upstream dependencies, and register them and the staging views.

        Models whose inputs are materialized are written concurrently and read those inputs from storage. A failed
        model keeps its previous table, and its downstream models are skipped.
        """
        relations = register_staging_views(sources)
        report, pending = BuildReport(), self._with_upstream(only)

        while ready := [
            name for name in pending if self._upstream(name) <= report.tables.keys()
        ]:
            pending = [name for name in pending if name not in ready]
            writes = {
                name: partial(self.store, warehouse, name, relations) for name in ready
            }
            for name, future in run_concurrently(warehouse.spark, writes).items():
                if error := future.exception():
                    log.error(
                        "Model %s failed and keeps its earlier table: %s", name, error
                    )
                    report.errors[name] = error
                else:
                    report.tables[name] = relations[name] = future.result()
                    report.tables[name].createOrReplaceTempView(name)
        report.skipped = pending
        return report

    def _upstream(self, name: str) -> set[str]:
        model = self.models[name]
        return {*model.inputs, *model.after} & self.models.keys()

    def _with_upstream(self, names: Collection[str]) -> list[str]:
        required = set(names)
        for name in names:
            required.update(self._with_upstream(self._upstream(name)))
        return [name for name in self.models if name in required]


def get_model_table(warehouse: Warehouse, name: str) -> StoredTable:
    return warehouse.table(f"marts.{name}", cluster_by=CLUSTERED_MODELS.get(name, ()))


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the models that have been built, keyed by name."""
    tables = {name: get_model_table(warehouse, name) for name in MODELS}
    return {
        name: table.read() for name, table in tables.items() if table.current().number
    }


def register_marts(warehouse: Warehouse) -> list[str]:
    """Register each model's latest complete build as a temp view in the warehouse's session."""
    models = read_stored_models(warehouse)
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return list(models)


def count_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's ``row_count`` and ``entity_count``, the distinct count of its entity column."""

    def count_model(name: str) -> DataFrame:
        df, column = tables[name], ENTITY_COLUMNS[name]
        is_integral = isinstance(df.schema[column].dataType, IntegralType)
        entity_count = (
            count_rows_and_distinct(df, column).drop("row_count")
            if is_integral
            else df.agg(F.count_distinct(column))
        )
        # A scalar subquery lets Spark prune the distinct count and its shuffle if the caller drops that column.
        counts = df.agg(F.count("*")).select(F.lit(name), "*", entity_count.scalar())
        return counts.toDF("model", "row_count", "entity_count")

    return reduce(DataFrame.unionByName, map(count_model, tables))
