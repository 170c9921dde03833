"""DuckDB reference queries that tests compare with each streaming job's output once all input is processed."""

from lakemart.ingest.sql import (
    CAMPAIGN_RECORDS,
    IS_VALID_CAMPAIGN,
    IS_LATEST_READING,
    WEATHER_READINGS,
)
from lakemart.plans.sql import CURRENT_ORDERS, LINE_FACTS, SALES_LINES

LATEST_CAMPAIGNS_SQL = f"""
WITH {CAMPAIGN_RECORDS},
survivors AS (
    FROM typed WHERE file_date IS NOT NULL
    QUALIFY NOT bool_or(bad_budget) OVER (PARTITION BY file_name)
        AND record_no = min(record_no) OVER (PARTITION BY file_name, campaign_id) AND {IS_VALID_CAMPAIGN}
)
SELECT campaign_id, campaign_name, channel, city, start_date, end_date, budget, spend, file_name FROM survivors
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY file_date DESC, file_name DESC) = 1
"""

LATEST_READINGS_SQL = f"""
WITH {WEATHER_READINGS}
SELECT location, observed_at, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m,
       response_id, fetched_at
FROM readings QUALIFY {IS_LATEST_READING}
"""

CURRENT_ORDERS_SQL = f"WITH {CURRENT_ORDERS} SELECT * FROM current_orders"

ORDER_VERSIONS_SQL = "SELECT DISTINCT * EXCLUDE (extracted_at) FROM order_extracts"

STALLED_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT order_id, store_id, lower(trim(status, ' ')) AS status, updated_at FROM current_orders
WHERE lower(trim(status, ' ')) IN ('pending', 'paid', 'shipped')
  AND updated_at < (SELECT max(extracted_at) FROM order_extracts) - INTERVAL 168 HOUR
"""

ORDER_SESSIONS_SQL = """
WITH marked AS (
    SELECT customer_id, order_date,
           order_date - INTERVAL 30 MINUTE > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS opens
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_date) AS session FROM marked
)
SELECT customer_id, min(order_date) AS first_order_at, max(order_date) AS last_order_at, count(*) AS order_count
FROM numbered GROUP BY customer_id, session HAVING count(*) > 1
"""

PULL_QUALITY_METRICS_SQL = """
SELECT extracted_at, count(*) AS row_count,
       count(*) FILTER (
           x.customer_id IS NULL OR x.store_id IS NULL OR order_date IS NULL OR x.status IS NULL
       ) AS null_rows,
       count(x.customer_id) - count(c.customer_id) AS unknown_customers,
       count(x.store_id) - count(s.store_id) AS unknown_stores,
       count(*) FILTER (created_at > order_date) AS before_customer,
       count(*) FILTER (order_date > extracted_at) AS in_future,
       if(null_rows + unknown_customers + unknown_stores + before_customer + in_future = 0, 'pass', 'error') AS status
FROM order_extracts x
LEFT JOIN shop_customers c ON c.customer_id = x.customer_id
LEFT JOIN shop_stores s ON s.store_id = x.store_id
GROUP BY extracted_at
"""

LINE_FACTS_SQL = f"WITH {SALES_LINES} {LINE_FACTS}"

HOURLY_STORE_SALES_SQL = """
SELECT store_id, date_trunc('hour', order_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0) AS revenue
FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
"""
