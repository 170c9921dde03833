"""DuckDB reference queries over the input tables. The tests compare each report against its query.

The queries are deliberately naive: they use all-pairs comparisons where the reports avoid them.
"""

from lakemart.plans.sql import CURRENT_ORDERS, SALES_LINES

_DAYS = "generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)"
_MONTHS = "generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)"
_VALID_CAMPAIGNS = "placed AS (FROM marketing_campaigns WHERE city IS NOT NULL AND start_date <= end_date)"
_CITY_DAYS = f"""{SALES_LINES},
city_days AS (
    SELECT city, date_day, count(DISTINCT order_id) AS orders, sum(amount) AS amount FROM sales_lines GROUP BY ALL
)"""
_BASKETS = """members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)"""
_DATED_LINES = """dated_lines AS (
    SELECT customer_id, product_id, status, unit_price, (order_date AT TIME ZONE 'UTC')::DATE AS date_day,
           coalesce(quantity::DECIMAL(20, 0) * unit_price, 0)::DECIMAL(38, 2) AS amount, order_item_id
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id) WHERE order_date IS NOT NULL
)"""
_AS_OF = "DATE '2026-12-20'"
_CITY_ORDERS = """city_orders AS (
    SELECT city, customer_id, (order_date AT TIME ZONE 'UTC')::DATE AS date_day
    FROM shop_orders JOIN shop_stores USING (store_id) WHERE customer_id IS NOT NULL AND city IS NOT NULL
)"""

MONTHLY_SALES_SQL = f"""
WITH {SALES_LINES},
totals AS (
    SELECT year(first_day) AS year, month(first_day) AS month, monthname(first_day) AS month_name,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue,
           coalesce(sum(amount) FILTER (isodow(date_day) >= 6), 0) AS weekend_revenue
    FROM {_MONTHS} AS months(first_day) LEFT JOIN sales_lines ON date_trunc('month', date_day) = first_day
    GROUP BY first_day
)
SELECT *, (revenue - lag(revenue) OVER months)::DOUBLE / nullif(lag(revenue) OVER months, 0) AS growth
FROM totals WINDOW months AS (ORDER BY month)
"""

SALES_SUBTOTALS_SQL = f"""
WITH {SALES_LINES}
SELECT grouping(city, category, quarter)::BIGINT AS rolled_up, city, category, quarter,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
FROM (SELECT *, quarter(date_day) AS quarter FROM sales_lines)
GROUP BY CUBE (city, category, quarter) HAVING count(*) > 0
"""

NET_REVENUE_SQL = f"""
WITH {_DATED_LINES}
SELECT category, date_trunc('month', date_day)::DATE AS month_start, sum(amount) AS gross_revenue,
       sum(if(outcome = 'cancelled', amount, 0)) AS cancelled_revenue,
       sum(if(outcome = 'returned', amount, 0)) AS returned_revenue,
       sum(if(outcome IN ('cancelled', 'returned'), 0, amount)) AS net_revenue,
       returned_revenue::DOUBLE / nullif(net_revenue + returned_revenue, 0) AS return_rate
FROM (SELECT *, lower(trim(status, ' ')) AS outcome FROM dated_lines WHERE order_item_id IS NOT NULL)
LEFT JOIN shop_products USING (product_id) GROUP BY category, month_start
"""

BEST_SELLERS_SQL = f"""
WITH {SALES_LINES}
SELECT city, month, row_number() OVER (PARTITION BY city, month ORDER BY sum(amount) DESC, product_id) AS position,
       product_id, product_name, coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount) AS revenue
FROM (SELECT *, month(date_day) AS month FROM sales_lines) JOIN shop_products USING (product_id)
GROUP BY city, month, product_id, product_name QUALIFY position <= 5
"""

ROLLING_STORE_REVENUE_SQL = f"""
WITH {SALES_LINES},
grid AS (
    SELECT store_id, unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day
    FROM sales_lines GROUP BY store_id
),
daily AS (
    SELECT store_id, date_day, coalesce(sum(amount), 0) AS revenue
    FROM grid LEFT JOIN sales_lines USING (store_id, date_day) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (store ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (store ROWS 27 PRECEDING) AS revenue_28d, sum(revenue) OVER store AS revenue_ytd
FROM daily WINDOW store AS (PARTITION BY store_id ORDER BY date_day)
"""

ORDER_SPIKES_SQL = """
WITH daily AS (
    SELECT store_id, (order_date AT TIME ZONE 'UTC')::DATE AS date_day, count(*) AS order_count
    FROM shop_orders WHERE store_id IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT d.store_id, d.date_day, d.order_count, avg(coalesce(b.order_count, 0)) AS mean_before,
           stddev_samp(coalesce(b.order_count, 0)) AS stddev_before,
           (d.order_count - mean_before) / stddev_before AS z_score
    FROM (SELECT *, unnest(generate_series(1, 28))::INTEGER AS back FROM daily WHERE year(date_day) = 2026) d
    LEFT JOIN daily b ON b.store_id = d.store_id AND b.date_day = d.date_day - back
    GROUP BY d.store_id, d.date_day, d.order_count
)
SELECT *, if(z_score > 10 + 1e-11, 'EXTREME', if(z_score > 5 + 1e-11, 'SEVERE', 'MODERATE')) AS severity
FROM scored WHERE stddev_before > 0 AND z_score > 3 + 1e-11
"""

ABC_CLASSES_SQL = f"""
WITH {SALES_LINES},
earners AS (SELECT product_id, sum(amount) AS revenue FROM sales_lines GROUP BY ALL HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM earners WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, position, revenue, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.8 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

BUYER_TOTALS_SQL = f"""
WITH {SALES_LINES}
SELECT customer_id, DATE '2027-01-01' - max(date_day) AS recency_days, count(DISTINCT order_id) AS order_count,
       sum(amount) AS revenue
FROM sales_lines GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM ({BUYER_TOTALS_SQL})
"""

COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort_month,
           unnest({_MONTHS})::DATE AS activity_month
    FROM shop_customers
),
activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS activity_month,
           true AS is_active
    FROM shop_orders
)
SELECT cohort_month, activity_month, date_diff('month', cohort_month, activity_month) AS months_since,
       count(*) AS cohort_size, count(is_active) AS active_customers, active_customers / cohort_size AS retention
FROM members LEFT JOIN activity USING (customer_id, activity_month)
WHERE activity_month >= cohort_month GROUP BY cohort_month, activity_month
"""

MARKET_REACH_SQL = f"""
WITH towns AS (
    SELECT city, country, max(population) AS population, max(avg_income) FILTER (isfinite(avg_income)) AS avg_income
    FROM city_locations WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT towns.*, count(customer_id) AS customer_count, count(order_count) AS buyer_count,
       coalesce(sum(revenue), 0) AS revenue,
       CASE WHEN population > 0 THEN 1000 * buyer_count / population END AS buyers_per_thousand
FROM towns LEFT JOIN shop_customers USING (city, country) LEFT JOIN ({BUYER_TOTALS_SQL}) USING (customer_id)
GROUP BY towns.city, towns.country, population, avg_income
"""

PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS}, support AS (SELECT product_id, count(*) AS baskets FROM members GROUP BY ALL)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b, together / a.baskets AS confidence,
       together * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
WHERE product_a < product_b AND together >= 3
"""

PRODUCT_BUNDLES_SQL = f"""
WITH RECURSIVE {_BASKETS},
needed AS (SELECT greatest(10, (count(DISTINCT order_id) + 4999) // 5000) FROM members),
frequent_pairs AS (FROM pairs WHERE product_a < product_b AND together >= (FROM needed)),
held(order_id, products) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM held JOIN members USING (order_id)
    JOIN frequent_pairs ON product_a = products[-1] AND product_b = product_id
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (FROM needed)
)
SELECT array_to_string(products, ',') AS product_ids, len(products) AS set_size, count(*) AS basket_count
FROM held WHERE len(products) > 1 GROUP BY products
"""

PRODUCT_CENTRALITY_SQL = f"""
WITH RECURSIVE {_BASKETS},
links AS (SELECT *, together / sum(together) OVER (PARTITION BY product_a) AS share FROM pairs),
nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbours, 1 / count(*) OVER () AS even FROM pairs GROUP BY product_a
),
scores(step, product_id, score) AS (
    SELECT 0, product_id, even FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 * (SELECT min(even) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_a = product_id WHERE step < 10 GROUP BY step, product_b
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH {_CITY_DAYS}, {_VALID_CAMPAIGNS}
SELECT campaign_id, channel, spend,
       coalesce(sum(orders) FILTER (date_day >= start_date), 0)::BIGINT AS order_count,
       coalesce(sum(amount) FILTER (date_day >= start_date), 0) AS revenue,
       coalesce(sum(amount) FILTER (date_day < start_date), 0) AS revenue_before,
       CASE WHEN revenue_before > 0 THEN (revenue - revenue_before)::DOUBLE / revenue_before END AS uplift,
       CASE WHEN spend > 0 THEN revenue::DOUBLE / spend END AS revenue_per_spend
FROM placed LEFT JOIN city_days
  ON city_days.city = placed.city AND date_day <= end_date AND start_date - date_day <= end_date - start_date + 1
GROUP BY campaign_id, channel, spend
"""

ATTRIBUTED_REVENUE_SQL = f"""
WITH {_CITY_DAYS}, {_VALID_CAMPAIGNS},
shares AS (
    SELECT campaign_id, amount::DOUBLE / count(*) OVER same_day AS even,
           if(row_number() OVER (same_day ORDER BY start_date DESC, campaign_id DESC) = 1, amount, 0) AS latest
    FROM city_days LEFT JOIN placed ON city_days.city = placed.city AND date_day BETWEEN start_date AND end_date
    WINDOW same_day AS (PARTITION BY city_days.city, date_day)
    UNION ALL SELECT campaign_id, 0, 0 FROM placed
    UNION ALL SELECT NULL, 0, 0
)
SELECT campaign_id, sum(even) AS even_revenue, sum(latest) AS latest_revenue FROM shares GROUP BY campaign_id
"""

CAMPAIGN_OVERLAPS_SQL = f"""
WITH {_VALID_CAMPAIGNS},
crowds AS (
    SELECT a.campaign_id, a.city, a.start_date AS date_day, count(*) - 1 AS overlapping,
           count(*) FILTER (a.channel = b.channel AND a.campaign_id <> b.campaign_id) AS same_channel,
           count(*) FILTER (b.start_date <= a.start_date) AS running_at_start
    FROM placed a JOIN placed b ON a.city = b.city AND a.start_date <= b.end_date AND b.start_date <= a.end_date
    GROUP BY ALL
)
SELECT placed.campaign_id, own.overlapping, own.same_channel, max(other.running_at_start) AS peak_running
FROM placed JOIN crowds own USING (campaign_id)
JOIN crowds other ON other.city = placed.city AND other.date_day BETWEEN start_date AND end_date
GROUP BY ALL
"""


def _prorated_cents(amount: str, days: str) -> str:
    return f"sign({amount}) * ((200 * abs({amount})::DECIMAL(38, 2) * {days})::HUGEINT + n) // (2 * n)"


def _month_share(amount: str) -> str:
    return f"sum({_prorated_cents(amount, 'through')} - {_prorated_cents(amount, 'before')})::DECIMAL(36, 0) * 0.01"


MONTHLY_CHANNEL_SPEND_SQL = f"""
WITH months AS (
    SELECT *, end_date - start_date + 1 AS n,
           unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS month_start
    FROM marketing_campaigns WHERE start_date <= end_date AND budget IS NOT NULL AND spend IS NOT NULL
)
SELECT channel, month_start, count(*) AS campaign_count,
       {_month_share("spend")} AS spend, {_month_share("budget")} AS budget
FROM (
    SELECT *, greatest(month_start - start_date, 0) AS before,
           least(last_day(month_start), end_date) - start_date + 1 AS through
    FROM months
) GROUP BY channel, month_start
"""

_HOUR = "floor(epoch(date_trunc('second', observed_at)) / 3600)::BIGINT"

WEATHER_GAPS_SQL = f"""
WITH covered AS (
    SELECT DISTINCT location, {_HOUR} AS hour FROM weather_hours
    WHERE observed_at IS NOT NULL AND NOT isnan(temperature_2m)
)
SELECT a.location, to_timestamp((a.hour + 1) * 3600) AS gap_start, to_timestamp((b.hour - 1) * 3600) AS gap_end,
       b.hour - a.hour - 1 AS missing_hours
FROM covered a ASOF JOIN covered b ON a.location = b.location AND a.hour < b.hour
WHERE missing_hours > 0
"""

REFETCH_REQUESTS_SQL = f"""
WITH missing AS (
    SELECT location AS city, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AT TIME ZONE 'UTC' AS hour
    FROM ({WEATHER_GAPS_SQL})
),
runs AS (
    SELECT city, hour::DATE AS day, day - (dense_rank() OVER (PARTITION BY city ORDER BY day))::INTEGER AS run
    FROM missing
)
SELECT city, latitude, longitude, min(day)::VARCHAR AS start_date, max(day)::VARCHAR AS end_date,
       count(*) AS missing_hours
FROM runs JOIN (SELECT DISTINCT city, latitude, longitude FROM city_locations) USING (city)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY city, latitude, longitude, run
"""

HOURLY_TEMPERATURES_SQL = f"""
WITH observed AS (
    SELECT location, {_HOUR} AS hour, avg(temperature_2m) AS degrees FROM weather_hours
    WHERE year(observed_at AT TIME ZONE 'UTC') = 2026 AND isfinite(temperature_2m) GROUP BY ALL
),
grid AS (SELECT location, unnest(generate_series(min(hour), max(hour))) AS hour FROM observed GROUP BY location)
SELECT g.location, to_timestamp(g.hour * 3600) AS hour_start,
       CASE WHEN a.hour = b.hour THEN a.degrees
            WHEN b.hour - a.hour <= 7
            THEN (a.degrees * (b.hour - g.hour) + b.degrees * (g.hour - a.hour)) / (b.hour - a.hour)
       END AS temperature_2m,
       if(a.hour = b.hour, 'observed', if(b.hour - a.hour <= 7, 'interpolated', 'missing')) AS origin
FROM grid g
ASOF JOIN observed a ON a.location = g.location AND g.hour >= a.hour
ASOF JOIN observed b ON b.location = g.location AND g.hour <= b.hour
"""

ORDERS_WITH_WEATHER_SQL = """
WITH readings AS (
    SELECT location, observed_at, max(temperature_2m) AS degrees,
           max(precipitation) FILTER (isfinite(precipitation)) AS rain
    FROM weather_hours WHERE observed_at IS NOT NULL AND isfinite(temperature_2m) GROUP BY ALL
),
located AS (SELECT order_id, city, order_date FROM shop_orders LEFT JOIN shop_stores USING (store_id)),
latest AS (
    SELECT order_id, observed_at, degrees AS temperature_2m, rain AS precipitation
    FROM located ASOF JOIN readings ON city = location AND order_date >= observed_at
    WHERE order_date <= observed_at + INTERVAL 3 HOUR
)
SELECT * FROM located LEFT JOIN latest USING (order_id)
"""

WEATHER_SALES_SQL = f"""
WITH {SALES_LINES},
hours AS (
    SELECT location, {_HOUR} AS hour, max(precipitation) FILTER (isfinite(precipitation)) AS rain,
           max(temperature_2m) FILTER (isfinite(temperature_2m)) AS degrees
    FROM weather_hours GROUP BY ALL
),
totals AS (
    SELECT CASE WHEN rain IS NULL THEN 'unknown' WHEN rain > 0 THEN 'wet' ELSE 'dry' END AS sky,
           CASE WHEN degrees IS NULL THEN 'unknown' WHEN degrees < 10 THEN 'cold' WHEN degrees < 20 THEN 'mild'
                ELSE 'warm' END AS warmth,
           category, count(*) AS line_count, sum(amount) AS revenue
    FROM sales_lines LEFT JOIN hours ON location = city AND hour = floor(epoch(date_trunc('second', order_date)) / 3600)
    GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY sky, warmth) AS line_share FROM totals
"""

NEAREST_WEATHER_SQL = """
WITH places AS (
    SELECT DISTINCT city, latitude, longitude, city IN (SELECT location FROM weather_hours) AS has_weather
    FROM city_locations WHERE city IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
distances AS (
    SELECT a.city, a.latitude, a.longitude, b.city AS other,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
           ))) AS km
    FROM places a LEFT JOIN places b ON b.has_weather WHERE NOT a.has_weather
)
SELECT city, latitude, longitude, if(km <= 100, other, NULL) AS weather_city, if(km <= 100, km, NULL) AS distance_km
FROM distances QUALIFY row_number() OVER (PARTITION BY city, latitude, longitude ORDER BY round(km, 9), other) = 1
"""

CITY_DAYS_SQL = f"""
WITH {_CITY_DAYS},
grid AS (SELECT city, unnest({_DAYS})::DATE AS date_day FROM shop_stores WHERE city IS NOT NULL GROUP BY city),
moments AS (
    SELECT location AS city, observed_at, (observed_at AT TIME ZONE 'UTC')::DATE AS date_day,
           min(temperature_2m) FILTER (NOT isnan(temperature_2m)) AS low,
           max(temperature_2m) FILTER (NOT isnan(temperature_2m)) AS high,
           avg(precipitation) FILTER (NOT isnan(precipitation)) AS rain
    FROM weather_hours GROUP BY ALL
)
SELECT city, date_day, coalesce(orders, 0) AS order_count, coalesce(amount, 0) AS revenue,
       (SELECT count(*) FROM marketing_campaigns c
        WHERE c.city = grid.city AND grid.date_day BETWEEN start_date AND end_date) AS campaign_count,
       min(low) AS min_temperature, max(high) AS max_temperature, sum(rain) AS precipitation
FROM grid LEFT JOIN city_days USING (city, date_day) LEFT JOIN moments USING (city, date_day)
GROUP BY grid.city, grid.date_day, orders, amount
"""

# Exact results used to validate the sketch-based estimates.

EXACT_DISTINCT_BUYERS_SQL = f"""
WITH {_CITY_ORDERS}, dated AS (FROM city_orders WHERE year(date_day) = 2026)
SELECT d.city, d.date_day, count(*) FILTER (o.date_day = d.date_day) AS order_count,
       count(DISTINCT customer_id) FILTER (o.date_day = d.date_day) AS buyers,
       count(DISTINCT customer_id) AS buyers_28d
FROM (SELECT DISTINCT city, date_day FROM dated) d
JOIN dated o ON o.city = d.city AND o.date_day BETWEEN d.date_day - 27 AND d.date_day
GROUP BY ALL
"""

EXACT_CAMPAIGN_REACH_SQL = f"""
WITH {_CITY_ORDERS}, {_VALID_CAMPAIGNS}
SELECT campaign_id, count(customer_id) AS order_count, count(DISTINCT customer_id) AS buyers
FROM placed LEFT JOIN city_orders ON city_orders.city = placed.city AND date_day BETWEEN start_date AND end_date
GROUP BY campaign_id
"""

SORTED_ORDER_VALUES_SQL = f"""
WITH {SALES_LINES}
SELECT city, month, list(value ORDER BY value) AS order_values
FROM (SELECT city, month(date_day) AS month, order_id, sum(amount) AS value FROM sales_lines GROUP BY ALL)
GROUP BY ALL
"""

EXACT_PRODUCT_LINES_SQL = """
SELECT product_id, count(*) AS lines FROM shop_order_items WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRICE_PERIODS_SQL = f"""
WITH {_DATED_LINES},
going AS (
    SELECT product_id, date_trunc('week', date_day)::DATE AS week, unit_price, count(*) AS lines
    FROM dated_lines WHERE unit_price > 0 AND product_id IS NOT NULL GROUP BY product_id, week, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, week ORDER BY lines DESC, unit_price DESC) = 1
),
changes AS (
    FROM going QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY week)
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY changes.week) AS period_no, changes.unit_price,
       changes.week AS first_week, max(going.week) AS last_week, sum(going.lines)::BIGINT AS line_count
FROM going ASOF JOIN changes USING (product_id, week) GROUP BY product_id, changes.week, changes.unit_price
"""

MONTHLY_GROWTH_ACCOUNTING_SQL = f"""
WITH {_DATED_LINES},
active AS (
    SELECT customer_id, date_trunc('month', date_day)::DATE AS month_start, sum(amount) AS amount
    FROM dated_lines WHERE customer_id IS NOT NULL GROUP BY ALL
),
carried AS (SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, amount AS earlier FROM active),
firsts AS (SELECT customer_id, min(month_start) AS first_month FROM active GROUP BY ALL)
SELECT month_start,
       CASE WHEN amount IS NULL THEN 'lapsed' WHEN earlier IS NOT NULL THEN 'retained'
            WHEN month_start = first_month THEN 'new' ELSE 'reactivated' END AS flow,
       count(*) AS customer_count, sum(coalesce(amount, earlier)) AS revenue
FROM active FULL JOIN carried USING (customer_id, month_start) JOIN firsts USING (customer_id)
WHERE amount IS NOT NULL OR month_start <= {_AS_OF} GROUP BY ALL
"""

REPEAT_PURCHASE_CURVE_SQL = f"""
WITH visits AS (
    SELECT list_sort(list(DISTINCT (order_date AT TIME ZONE 'UTC')::DATE)) AS dates FROM shop_orders
    WHERE customer_id IS NOT NULL AND (order_date AT TIME ZONE 'UTC')::DATE <= {_AS_OF} GROUP BY customer_id
),
customers AS (
    SELECT date_trunc('quarter', dates[1])::DATE AS cohort_quarter, len(dates) > 1 AS has_returned,
           coalesce(dates[2], {_AS_OF}) - dates[1] AS days
    FROM visits
),
returns AS (SELECT cohort_quarter, days, count(*) AS returned FROM customers WHERE has_returned GROUP BY ALL),
steps AS (
    SELECT cohort_quarter, r.days, count(*) AS waiting, returned
    FROM returns r JOIN customers c USING (cohort_quarter) WHERE c.days >= r.days GROUP BY ALL
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY cohort_quarter ORDER BY days) AS returned_share
FROM steps
"""

SAME_STORE_GROWTH_SQL = f"""
WITH {CURRENT_ORDERS},
store_days AS (
    SELECT store_id, (order_date AT TIME ZONE 'UTC')::DATE AS sold_on,
           sum(coalesce(quantity::DECIMAL(20, 0) * unit_price, 0)) AS amount
    FROM shop_order_items JOIN current_orders USING (order_id) JOIN shop_stores USING (store_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
),
days AS (SELECT sold_on AS sales_day, sum(amount) AS revenue FROM store_days GROUP BY ALL)
SELECT sales_day, revenue, count(s.store_id) AS comparable_stores, coalesce(sum(now.amount), 0) AS same_store_revenue,
       coalesce(sum(earlier.amount), 0) AS prior_revenue,
       CASE WHEN prior_revenue > 0 THEN (same_store_revenue - prior_revenue)::DOUBLE / prior_revenue END AS growth
FROM days LEFT JOIN shop_stores s ON opened_at AT TIME ZONE 'UTC' < (sales_day - 364)::TIMESTAMP
LEFT JOIN store_days now ON now.store_id = s.store_id AND now.sold_on = sales_day
LEFT JOIN store_days earlier ON earlier.store_id = s.store_id AND earlier.sold_on = sales_day - 364
GROUP BY sales_day, revenue
"""
