"""Reference DuckDB SQL over the input tables. Tests compare its results with the modelling jobs' output.

DuckDB has no XXH64, so these queries omit the surrogate keys, which are tested separately.
"""

from lakemart.plans.star import MODELS

IN_CALENDAR = "year(order_date AT TIME ZONE 'UTC') = 2026"


def sales_lines(orders_table: str = "shop_orders") -> str:
    return f"""sales_lines AS (
    SELECT order_item_id, order_id, customer_id, product_id, store_id,
           strftime(order_date AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS date_key, order_date, status, quantity,
           i.unit_price, (quantity::DECIMAL(20, 0) * i.unit_price)::DECIMAL(38, 2) AS sales_amount,
           coalesce(sales_amount, 0) AS amount, (order_date AT TIME ZONE 'UTC')::DATE AS date_day, s.city, category
    FROM shop_order_items i
    JOIN {orders_table} USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_stores s USING (store_id)
    WHERE {IN_CALENDAR}
)"""


SALES_LINES = sales_lines()
LINE_FACTS = (
    "SELECT sales_lines.* EXCLUDE (amount, date_day, city, category) FROM sales_lines"
)
PULLS = "pulls AS (SELECT *, NULL::TIMESTAMPTZ AS extracted_at FROM shop_orders UNION ALL FROM order_extracts)"
CURRENT_ORDERS = f"""{PULLS},
current_orders AS (
    SELECT * EXCLUDE (extracted_at) FROM pulls
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST
    ) = 1
)"""

LOCATION_DIMENSION_SQL = "SELECT * FROM city_locations"
CUSTOMER_DIMENSION_SQL = "SELECT * FROM shop_customers"
PRODUCT_DIMENSION_SQL = "SELECT * FROM shop_products"

STORE_DIMENSION_SQL = """
SELECT store_id, store_name, l.city AS location_city, opened_at
FROM shop_stores s LEFT JOIN city_locations l ON s.city = l.city
"""

CAMPAIGN_DIMENSION_SQL = """
SELECT campaign_id, campaign_name, channel, city AS location_city, start_date, end_date, budget, spend
FROM marketing_campaigns JOIN city_locations USING (city)
"""


def _date_dimension(years_query: str) -> str:
    return f"""
    SELECT strftime(date_day, '%Y%m%d')::BIGINT AS date_key, date_day, year(date_day) AS year,
           quarter(date_day) AS quarter, month(date_day) AS month, monthname(date_day) AS month_name,
           strftime(date_day, '%U')::BIGINT AS week_of_year, day(date_day) AS day_of_month,
           dayofweek(date_day) + 1 AS day_of_week, dayname(date_day) AS day_name,
           day_name IN ('Saturday', 'Sunday') AS is_weekend, day_name <> 'Monday' AS is_working_day
    FROM (
        SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS date_day
        FROM ({years_query}) AS years(y)
    )"""


DATE_DIMENSION_SQL = _date_dimension("SELECT 2026")
ORDER_YEARS_CALENDAR_SQL = _date_dimension(
    "SELECT DISTINCT year(order_date AT TIME ZONE 'UTC') FROM shop_orders"
)

ORDER_FACTS_SQL = f"""
WITH {SALES_LINES}
SELECT order_item_id, order_id, date_key, customer_id, product_id, store_id, order_date, status,
       quantity, unit_price, sales_amount
FROM sales_lines LEFT JOIN city_locations USING (city)
"""

WEATHER_FACTS_SQL = """
SELECT city AS location_city, observed_at, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
FROM weather_hours JOIN city_locations ON location = city
"""

# Model CTEs that use natural keys in place of hashed surrogate keys, which is sufficient for counts and checks.
STAR = f"""
dim_location AS (SELECT city AS location_key, * FROM ({LOCATION_DIMENSION_SQL})),
dim_customers AS (SELECT customer_id AS customer_key, * FROM ({CUSTOMER_DIMENSION_SQL})),
dim_products AS (SELECT product_id AS product_key, * FROM ({PRODUCT_DIMENSION_SQL})),
dim_date AS ({DATE_DIMENSION_SQL}),
dim_stores AS (SELECT store_id AS store_key, location_city AS location_key, * FROM ({STORE_DIMENSION_SQL})),
dim_campaigns AS (
    SELECT campaign_id AS campaign_key, location_city AS location_key, * FROM ({CAMPAIGN_DIMENSION_SQL})
),
fct_orders AS (
    SELECT customer_id AS customer_key, product_id AS product_key, store_id AS store_key, * FROM ({ORDER_FACTS_SQL})
),
fct_weather AS (SELECT location_city AS location_key, * FROM ({WEATHER_FACTS_SQL}))"""

MODEL_COUNTS = """
SELECT 'dim_location' AS model, count(*) AS row_count, count(DISTINCT city) AS entity_count FROM dim_location
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_id) FROM dim_products
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_day) FROM dim_date
UNION ALL SELECT 'dim_stores', count(*), count(DISTINCT store_id) FROM dim_stores
UNION ALL SELECT 'dim_campaigns', count(*), count(DISTINCT campaign_id) FROM dim_campaigns
UNION ALL SELECT 'fct_orders', count(*), count(DISTINCT order_item_id) FROM fct_orders
UNION ALL SELECT 'fct_weather', count(*), count(DISTINCT location_city) FROM fct_weather
"""
MODEL_COUNTS_SQL = f"WITH {STAR} {MODEL_COUNTS}"


def _view_columns(view: str, source: str) -> str:
    return f"""
    SELECT '{view}' AS view_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position,
           row_count, unnest(filled) AS filled_count
    FROM (
        SELECT row_count, list_value(*COLUMNS(* EXCLUDE (row_count))) AS filled,
               json_keys(to_json(counts))[2:] AS names
        FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {source}) AS counts
    )
    """


VIEW_COLUMNS_SQL = "UNION ALL".join(
    [
        *(
            _view_columns(f"stg_{name}", f"shop_{name}")
            for name in ("customers", "stores", "products", "orders")
        ),
        _view_columns("stg_order_items", "shop_order_items"),
        _view_columns("stg_marketing_campaigns", "marketing_campaigns"),
        _view_columns("stg_weather", "weather_hours"),
        _view_columns("stg_locations", "city_locations"),
    ]
)

FIRST_CUSTOMERS_SQL = "SELECT * FROM shop_customers ORDER BY customer_id LIMIT 10"

CURRENT_LINE_FACTS_SQL = (
    f"WITH {CURRENT_ORDERS}, {sales_lines('current_orders')} {LINE_FACTS}"
)

LINE_VALIDATION_SQL = f"""
WITH judged AS (
    SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS order_month,
           coalesce(quantity::DECIMAL(20, 0) * i.unit_price, 0) AS amount,
           CASE WHEN o.order_id IS NULL THEN 'no_order'
                WHEN c.customer_id IS NULL THEN 'no_customer'
                WHEN p.product_id IS NULL THEN 'no_product'
                WHEN s.store_id IS NULL THEN 'no_store'
                WHEN ({IN_CALENDAR}) IS NOT TRUE THEN 'outside_calendar'
                WHEN listings > 1 THEN 'repeated'
                ELSE 'kept' END AS verdict,
           CASE verdict WHEN 'kept' THEN 1 WHEN 'repeated' THEN listings ELSE 0 END AS copies
    FROM shop_order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN shop_products p ON p.product_id = i.product_id
    LEFT JOIN shop_stores s ON s.store_id = o.store_id
    LEFT JOIN (SELECT city, count(*) AS listings FROM city_locations GROUP BY city) l ON l.city = s.city
)
SELECT verdict, order_month, count(*) AS source_lines, sum(amount) AS source_amount,
       sum(copies)::BIGINT AS fact_rows, sum(amount * copies) AS fact_amount
FROM judged GROUP BY ALL
"""

_VERSIONS = f"""{PULLS},
versions AS (
    FROM pulls WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY extracted_at DESC NULLS LAST) = 1
)"""
_TIMELINE_WINDOW = "WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_at)"

ORDER_HISTORY_SQL = f"""
WITH {_VERSIONS},
changes AS (
    SELECT *, json_array(customer_id, store_id, order_date, status)::VARCHAR AS state
    FROM versions {_TIMELINE_WINDOW} QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT order_id, row_number() OVER timeline AS version_no, customer_id, store_id, order_date, status,
       updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes {_TIMELINE_WINDOW}
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {_VERSIONS},
stays AS (
    SELECT order_id, updated_at, lower(trim(status, ' ')) AS stay FROM versions WHERE stay <> ''
    {_TIMELINE_WINDOW} QUALIFY stay IS DISTINCT FROM lag(stay) OVER timeline
),
moves AS (
    SELECT order_id, stay AS from_status, lead(stay) OVER timeline AS to_status,
           (epoch_us(lead(updated_at) OVER timeline) - epoch_us(updated_at)) / 3600e6 AS hours
    FROM stays {_TIMELINE_WINDOW}
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

CUSTOMER_VERSIONS_SQL = """
WITH pulls AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at NULLS FIRST) AS pull
    FROM (SELECT extracted_at FROM customer_snapshots UNION SELECT NULL)
),
seen AS (
    SELECT * EXCLUDE (extracted_at) FROM (SELECT DISTINCT * FROM customer_snapshots) JOIN pulls USING (extracted_at)
    UNION ALL SELECT *, 1 FROM shop_customers
),
runs AS (
    SELECT * EXCLUDE (pull), min(pull) AS first_pull, max(pull) + 1 AS next_pull
    FROM (SELECT *, pull - row_number() OVER (
        PARTITION BY customer_id, first_name, last_name, email, city, country, created_at ORDER BY pull) AS run
        FROM seen)
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY first_pull) AS version_no, first_name,
       last_name, email, city, country, created_at, opening.extracted_at AS valid_from,
       closing.extracted_at AS valid_to, valid_to IS NULL AS is_current,
       CASE WHEN is_current THEN NULL
            WHEN lead(first_pull) OVER (PARTITION BY customer_id ORDER BY first_pull) = next_pull THEN 'changed'
            ELSE 'deleted' END AS ended_by
FROM runs JOIN pulls opening ON opening.pull = first_pull LEFT JOIN pulls closing ON closing.pull = next_pull
"""

QUARANTINE_OUTCOMES_SQL = f"""
WITH {PULLS},
rounds AS (
    SELECT round_at, row_number() OVER (ORDER BY round_at NULLS FIRST) AS round_no
    FROM (SELECT extracted_at AS round_at FROM order_extracts UNION SELECT NULL)
),
versions AS (
    SELECT round_no, pulls.* FROM rounds JOIN pulls ON extracted_at IS NULL OR extracted_at <= round_at
    QUALIFY row_number() OVER (
        PARTITION BY round_no, order_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST) = 1
),
judged AS (
    SELECT order_item_id, i.order_id, (quantity::DECIMAL(20, 0) * i.unit_price)::DECIMAL(38, 2) AS sales_amount,
           r.round_no, round_at, strftime(order_date AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS day_key,
           CASE WHEN v.order_id IS NULL THEN 'no_order' WHEN c.customer_id IS NULL THEN 'no_customer'
                WHEN p.product_id IS NULL THEN 'no_product' WHEN s.store_id IS NULL THEN 'no_store'
                WHEN order_date IS NULL THEN 'no_date' END AS reason
    FROM shop_order_items i CROSS JOIN rounds r
    LEFT JOIN versions v ON v.round_no = r.round_no AND v.order_id = i.order_id
    LEFT JOIN shop_customers c ON c.customer_id = v.customer_id
    LEFT JOIN shop_products p ON p.product_id = i.product_id
    LEFT JOIN shop_stores s ON s.store_id = v.store_id
)
SELECT order_item_id, order_id, sales_amount, first(reason ORDER BY round_no) AS first_reason,
       if(count(reason) = count(*), last(reason ORDER BY round_no), NULL) AS last_reason,
       first(round_at ORDER BY round_no) FILTER (reason IS NULL) AS released_at,
       first(day_key ORDER BY round_no) FILTER (reason IS NULL) AS date_key
FROM judged GROUP BY order_item_id, order_id, sales_amount HAVING first_reason IS NOT NULL
"""

_WIDENED_STAR = STAR.replace(
    IN_CALENDAR, "year(order_date AT TIME ZONE 'UTC') BETWEEN 2025 AND 2027"
).replace(DATE_DIMENSION_SQL, _date_dimension("FROM range(2025, 2028)"))
_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, name AS column_name, (SELECT count(*) FROM {model}) AS row_count,
               value AS filled_count FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {model}) ON COLUMNS(*))"""
    for model in MODELS
)
PUBLISHED_COLUMNS_SQL = f"""
SELECT 'first' AS stage, * FROM (WITH {STAR} {_NON_NULL_COUNTS})
UNION ALL SELECT 'widened', * FROM (WITH {_WIDENED_STAR} {_NON_NULL_COUNTS})
"""
