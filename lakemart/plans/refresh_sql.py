"""Reference DuckDB SQL that computes the expected end-to-end refresh report from the input tables."""

from lakemart.ingest.sql import (
    LOADED_CAMPAIGNS_SQL,
    LOADED_ORDERS_SQL,
    LOADED_WEATHER_SQL,
)
from lakemart.plans.sql import MODEL_COUNTS, STAR
from lakemart.quality.sql import DIMENSION_RESULTS, FACT_RESULTS

# In the inner query, CTEs over the loaded tables shadow the source tables.
REFRESHED_MODELS_SQL = f"""
WITH loaded_orders AS MATERIALIZED ({LOADED_ORDERS_SQL}),
loaded_campaigns AS MATERIALIZED ({LOADED_CAMPAIGNS_SQL}),
loaded_weather AS MATERIALIZED ({LOADED_WEATHER_SQL}),
loaded_customers AS MATERIALIZED (FROM shop_customers WHERE created_at IS NOT NULL),
loaded_products AS MATERIALIZED (FROM shop_products WHERE created_at IS NOT NULL),
loaded_stores AS MATERIALIZED (FROM shop_stores WHERE opened_at IS NOT NULL),
loaded_items AS MATERIALIZED (FROM shop_order_items WHERE order_item_id >= 0)
SELECT * FROM (
    WITH shop_orders AS (FROM loaded_orders), marketing_campaigns AS (FROM loaded_campaigns),
    weather_hours AS (FROM loaded_weather), shop_customers AS (FROM loaded_customers),
    shop_products AS (FROM loaded_products), shop_stores AS (FROM loaded_stores),
    shop_order_items AS (FROM loaded_items), {STAR}
    SELECT model, row_count, count(*) AS checks, count(*) FILTER (status = 'error') AS failed_checks
    FROM ({MODEL_COUNTS}) JOIN ({DIMENSION_RESULTS} UNION ALL {FACT_RESULTS}) USING (model)
    GROUP BY ALL
)
"""
