"""Data quality check suites for each warehouse layer."""

from __future__ import annotations

from datetime import datetime

from lakemart.quality import rules
from lakemart.quality.checks import (
    WARNING,
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Rule,
    Unique,
)
from lakemart.sources.tables import WEATHER_MEASURES

# Accepted values for the retail chain's cities and marketing channels.
CITIES = ("Niš", "Belgrade", "Novi Sad")
CHANNELS = ("Email", "Social Media", "Google Ads", "Facebook", "Instagram", "TV")


def not_null_checks(table: str, *columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns]


def required_unique_checks(table: str, *columns: str) -> list[Check]:
    """Return a not-null check and a uniqueness check for each column."""
    return [
        check_cls(table, column)
        for column in columns
        for check_cls in (NotNull, Unique)
    ]


def quantity_range_check(table: str) -> Check:
    return AcceptedRange(table, "quantity", least=1)


def humidity_range_check(table: str) -> Check:
    return AcceptedRange(table, "relative_humidity_2m", least=0, greatest=100)


def amount_range_checks(table: str) -> list[Check]:
    return [AcceptedRange(table, column, least=0) for column in ("budget", "spend")]


STAGING_CHECKS = (
    *not_null_checks("city_locations", "city", "country"),
    *required_unique_checks("shop_orders", "order_id"),
    *not_null_checks("shop_orders", "customer_id", "store_id", "order_date", "status"),
    Relationships("shop_orders", "customer_id", "shop_customers"),
    Relationships("shop_orders", "store_id", "shop_stores"),
    *required_unique_checks("shop_customers", "customer_id", "email"),
    *not_null_checks("shop_customers", "first_name", "last_name", "city", "country"),
    *required_unique_checks("shop_products", "product_id", "product_name"),
    *not_null_checks("shop_products", "category", "unit_price"),
    *required_unique_checks("shop_order_items", "order_item_id"),
    *not_null_checks(
        "shop_order_items", "order_id", "product_id", "quantity", "unit_price"
    ),
    Relationships("shop_order_items", "order_id", "shop_orders"),
    Relationships("shop_order_items", "product_id", "shop_products"),
    *required_unique_checks("shop_stores", "store_id", "store_name"),
    *not_null_checks("shop_stores", "city", "country", "opened_at"),
    AcceptedValues("shop_stores", "city", CITIES),
    *required_unique_checks("marketing_campaigns", "campaign_id"),
    *not_null_checks(
        "marketing_campaigns",
        "campaign_name",
        "channel",
        "city",
        "start_date",
        "end_date",
        "budget",
        "spend",
    ),
    AcceptedValues("marketing_campaigns", "channel", CHANNELS),
    *not_null_checks("weather_hours", "location", "observed_at", *WEATHER_MEASURES),
    AcceptedValues("weather_hours", "location", CITIES),
)

DIMENSION_CHECKS = (
    *required_unique_checks("dim_location", "location_key", "city"),
    *not_null_checks("dim_location", "country"),
    *required_unique_checks("dim_campaigns", "campaign_key", "campaign_id"),
    *not_null_checks(
        "dim_campaigns",
        "campaign_name",
        "channel",
        "location_key",
        "start_date",
        "end_date",
        "budget",
        "spend",
    ),
    AcceptedValues("dim_campaigns", "channel", CHANNELS),
    *amount_range_checks("dim_campaigns"),
    *required_unique_checks("dim_date", "date_key", "date_day"),
    *not_null_checks("dim_date", "year", "month", "day_of_month", "day_of_week"),
    *required_unique_checks("dim_stores", "store_key", "store_id", "store_name"),
    *not_null_checks("dim_stores", "location_key", "opened_at"),
    *required_unique_checks("dim_products", "product_key", "product_id"),
    *not_null_checks("dim_products", "product_name", "category", "unit_price"),
    *required_unique_checks("dim_customers", "customer_key", "customer_id", "email"),
    *not_null_checks("dim_customers", "first_name", "last_name", "city", "country"),
)

FACT_CHECKS = (
    *not_null_checks("fct_weather", "location_key", "observed_at", *WEATHER_MEASURES),
    humidity_range_check("fct_weather"),
    *required_unique_checks("fct_orders", "order_item_id"),
    *not_null_checks(
        "fct_orders", "order_id", "customer_key", "product_key", "store_key", "date_key"
    ),
    *not_null_checks("fct_orders", "quantity", "unit_price", "sales_amount"),
    Relationships("fct_orders", "customer_key", "dim_customers"),
    Relationships("fct_orders", "product_key", "dim_products"),
    Relationships("fct_orders", "store_key", "dim_stores"),
    Relationships("fct_orders", "date_key", "dim_date"),
    quantity_range_check("fct_orders"),
)

# Checks whose violations are reported individually so they can be fixed at the source.
SOURCE_UNIQUENESS_CHECKS = (
    Unique("shop_customers", "email"),
    Unique("shop_products", "product_name"),
    Unique("shop_stores", "store_name"),
    Unique("city_locations", "city"),
    Unique("shop_order_items", "order_item_id"),
)
SOURCE_RANGE_CHECKS = (
    quantity_range_check("shop_order_items"),
    *amount_range_checks("marketing_campaigns"),
    humidity_range_check("weather_hours"),
)


def build_business_checks(as_of: datetime | None = None) -> tuple[Check, ...]:
    """Build checks for the custom business rules. Orders after ``as_of`` (default: now) count as future-dated."""

    def build_campaign_check(name: str) -> Check:
        violation_condition = rules.CAMPAIGN_RULES[name]
        return Rule(
            "dim_campaigns",
            None,
            name,
            lambda tables: tables["dim_campaigns"].filter(violation_condition()),
        )

    return (
        *map(build_campaign_check, rules.CAMPAIGN_RULES),
        Rule(
            "fct_orders",
            "order_date",
            "order_before_customer",
            lambda tables: rules.find_orders_before_signup(
                tables["fct_orders"], tables["dim_customers"]
            ),
        ),
        Rule(
            "fct_orders",
            "order_date",
            "orders_in_future",
            lambda tables: rules.orders_in_future(tables["fct_orders"], as_of),
        ),
        Rule(
            "dim_products",
            "unit_price",
            "price_outliers",
            lambda tables: rules.price_outliers(tables["dim_products"]),
            severity=WARNING,
        ),
    )


SUITES = ("staging", "dimensions", "facts", "business_rules")


def get_suite_checks(suite: str, as_of: datetime | None = None) -> tuple[Check, ...]:
    """Return the checks for ``suite``, which must be one of ``SUITES``."""
    checks_by_suite = {
        "staging": STAGING_CHECKS,
        "dimensions": DIMENSION_CHECKS,
        "facts": FACT_CHECKS,
    }
    return (
        build_business_checks(as_of)
        if suite == "business_rules"
        else checks_by_suite[suite]
    )
