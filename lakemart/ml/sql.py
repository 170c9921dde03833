"""DuckDB reference queries for models expressible in SQL, and baselines that the other models must outperform."""

from lakemart.plans.sql import SALES_LINES

CATEGORY_ELASTICITY_SQL = """
WITH centred AS (
    SELECT category, product_id, ln(i.unit_price) - avg(ln(i.unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           min(i.unit_price) OVER product < max(i.unit_price) OVER product AS varies
    FROM shop_order_items i JOIN shop_products USING (product_id) WHERE quantity > 0 AND i.unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
"""

# Actual demand per city over the four-week horizon, with a seasonal naive forecast repeating the last training week.
WEEKLY_REPEAT_FORECAST_SQL = """
WITH demand AS (
    SELECT city, (order_date AT TIME ZONE 'UTC')::DATE - DATE '2026-10-01' AS day_no, count(*) AS orders
    FROM shop_orders JOIN shop_stores USING (store_id) GROUP BY ALL
),
grid AS (SELECT city, unnest(range(28)) AS day_no FROM shop_stores WHERE city IS NOT NULL GROUP BY city)
SELECT grid.city, DATE '2026-10-01' + grid.day_no::INTEGER AS date_day, coalesce(demand.orders, 0) AS actual,
       coalesce(last_week.orders, 0) AS repeated
FROM grid LEFT JOIN demand USING (city, day_no)
LEFT JOIN demand last_week ON last_week.city = grid.city AND last_week.day_no = grid.day_no % 7 - 7
"""

REPEAT_OUTCOMES_SQL = """
SELECT customer_id, bool_or(day BETWEEN '2026-10-01' AND '2026-11-29') AS ordered_again,
       max(epoch(order_date)) FILTER (day < '2026-10-01') AS last_order
FROM (SELECT *, (order_date AT TIME ZONE 'UTC')::DATE AS day FROM shop_orders WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING last_order IS NOT NULL
"""

PURCHASES_SQL = f"""
WITH {SALES_LINES}
SELECT DISTINCT customer_id, product_id, date_day < '2026-10-01' AS is_history FROM sales_lines
"""
