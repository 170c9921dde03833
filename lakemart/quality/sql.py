"""DuckDB reference queries over the input tables. Tests compare their results with the data quality jobs' output.

The checks are deliberately redefined here, grouped by type instead of table, to expose mistakes in either list.
"""

from lakemart.ingest.sql import WEATHER_READINGS
from lakemart.plans.sql import PULLS, STAR

_CITIES = "('Niš', 'Belgrade', 'Novi Sad')"
_CHANNELS = "('Email', 'Social Media', 'Google Ads', 'Facebook', 'Instagram', 'TV')"
_CHECKED_AT = "TIMESTAMPTZ '2026-12-20 00:00:00+00'"
_MEASURES = "temperature_2m relative_humidity_2m precipitation wind_speed_10m"

_REQUIRED_WITH_ID = {
    "shop_orders": "order_id customer_id store_id order_date status",
    "shop_order_items": "order_item_id order_id product_id quantity unit_price",
    "shop_customers": "customer_id first_name last_name email city country",
    "shop_products": "product_id product_name category unit_price",
    "shop_stores": "store_id store_name city country opened_at",
    "marketing_campaigns": "campaign_id campaign_name channel city start_date end_date budget spend",
}
_FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "store_id", "shop_stores"),
    ("shop_order_items", "order_id", "shop_orders"),
    ("shop_order_items", "product_id", "shop_products"),
]
_ACCEPTED_VALUES = [
    ("shop_stores", "city", _CITIES),
    ("weather_hours", "location", _CITIES),
    ("marketing_campaigns", "channel", _CHANNELS),
]

_VIOLATIONS = {
    "not_null": "FROM {0} WHERE {1} IS NULL",
    "unique": "FROM {0} WHERE {1} IS NOT NULL GROUP BY {1} HAVING count(*) > 1",
    "relationships": "FROM {0} ANTI JOIN {2} USING ({1}) WHERE {1} IS NOT NULL",
    "accepted_values": "FROM {0} WHERE {1} NOT IN {2} GROUP BY {1}",
    "accepted_range": "FROM {0} WHERE {1} {2} AND NOT isnan({1})",
}


def _table_column_pairs(**tables: str) -> list[tuple[str, str]]:
    return [
        (table, column)
        for table, columns in tables.items()
        for column in columns.split()
    ]


def _build_violations_sql(
    check_type: str, select_list: str, checks: list[tuple]
) -> str:
    """Build the violations query for one check type. In ``select_list``, ``{id}`` is the table's first column."""
    template = f"SELECT '{{0}}' AS table_name, '{{1}}' AS column_name, {select_list} {_VIOLATIONS[check_type]}"
    return "\nUNION ALL\n".join(
        template.format(*check, id=_REQUIRED_WITH_ID.get(check[0], "NULL").split()[0])
        for check in checks
    )


def _build_results_sql(table_column: str, **checks_by_type: list[tuple]) -> str:
    counts_sql = "\nUNION ALL\n".join(
        f"SELECT '{check[0]}' AS {table_column}, '{check[1]}' AS column_name, '{check_type}' AS check_name,"
        f" count(*) AS failures FROM (SELECT 1 {_VIOLATIONS[check_type].format(*check)})"
        for check_type, checks in checks_by_type.items()
        for check in checks
    )
    return f"SELECT *, CASE failures WHEN 0 THEN 'pass' ELSE 'error' END AS status FROM ({counts_sql})"


STAGING_RESULTS_SQL = _build_results_sql(
    "table_name",
    not_null=_table_column_pairs(
        **_REQUIRED_WITH_ID,
        city_locations="city country",
        weather_hours=f"location observed_at {_MEASURES}",
    ),
    unique=_table_column_pairs(
        shop_orders="order_id",
        shop_order_items="order_item_id",
        shop_customers="customer_id email",
        shop_products="product_id product_name",
        shop_stores="store_id store_name",
        marketing_campaigns="campaign_id",
    ),
    relationships=_FOREIGN_KEYS,
    accepted_values=_ACCEPTED_VALUES,
)

DIMENSION_RESULTS = _build_results_sql(
    "model",
    not_null=_table_column_pairs(
        dim_location="location_key city country",
        dim_date="date_key date_day year month day_of_month day_of_week",
        dim_campaigns="campaign_key campaign_id campaign_name channel location_key start_date end_date budget spend",
        dim_stores="store_key store_id store_name location_key opened_at",
        dim_products="product_key product_id product_name category unit_price",
        dim_customers="customer_key customer_id first_name last_name email city country",
    ),
    unique=_table_column_pairs(
        dim_location="location_key city",
        dim_date="date_key date_day",
        dim_campaigns="campaign_key campaign_id",
        dim_stores="store_key store_id store_name",
        dim_products="product_key product_id",
        dim_customers="customer_key customer_id email",
    ),
    accepted_values=[("dim_campaigns", "channel", _CHANNELS)],
    accepted_range=[
        ("dim_campaigns", "budget", "< 0"),
        ("dim_campaigns", "spend", "< 0"),
    ],
)
DIMENSION_RESULTS_SQL = f"WITH {STAR} {DIMENSION_RESULTS}"

FACT_RESULTS = _build_results_sql(
    "model",
    not_null=_table_column_pairs(
        fct_weather=f"location_key observed_at {_MEASURES}",
        fct_orders="order_item_id order_id customer_key product_key store_key date_key"
        " quantity unit_price sales_amount",
    ),
    unique=_table_column_pairs(fct_orders="order_item_id"),
    relationships=[
        ("fct_orders", "customer_key", "dim_customers"),
        ("fct_orders", "product_key", "dim_products"),
        ("fct_orders", "store_key", "dim_stores"),
        ("fct_orders", "date_key", "dim_date"),
    ],
    accepted_range=[
        ("fct_weather", "relative_humidity_2m", "NOT BETWEEN 0 AND 100"),
        ("fct_orders", "quantity", "< 1"),
    ],
)
FACT_RESULTS_SQL = f"WITH {STAR} {FACT_RESULTS}"

CAMPAIGN_RULE_VIOLATIONS_SQL = f"""
WITH {STAR},
checked AS (SELECT campaign_id, campaign_name, channel, start_date, end_date, budget, spend FROM dim_campaigns)
SELECT 'campaign_dates_valid' AS check_name, * FROM checked WHERE end_date < start_date
UNION ALL SELECT 'campaign_spend_within_budget', * FROM checked WHERE budget < spend
UNION ALL SELECT 'campaign_max_duration', * FROM checked WHERE start_date + 90 < end_date
"""

PRICE_OUTLIERS_SQL = """
WITH scored AS (
    SELECT product_id, unit_price,
           avg(unit_price::DOUBLE) FILTER (unit_price > 0) OVER () AS avg_price,
           stddev_samp(unit_price::DOUBLE) FILTER (unit_price > 0) OVER () AS stddev_price,
           (unit_price - avg_price) / stddev_price AS z
    FROM shop_products
)
SELECT * EXCLUDE (z), round(z, 2) AS z_score, if(z > 10, 'EXTREME', if(z > 5, 'SEVERE', 'MODERATE')) AS severity
FROM scored WHERE stddev_price > 0 AND z > 3
"""

ORDERS_BEFORE_SIGNUP_SQL = f"""
WITH {STAR}
SELECT order_item_id, order_id, customer_id, order_date, created_at
FROM fct_orders JOIN shop_customers USING (customer_id) WHERE order_date < created_at
"""

FUTURE_ORDERS_SQL = f"""
WITH {STAR} SELECT order_item_id, order_id, order_date FROM fct_orders WHERE order_date > {_CHECKED_AT}
"""

BUSINESS_RULE_RESULTS_SQL = f"""
WITH violations AS (
    SELECT check_name AS broken FROM ({CAMPAIGN_RULE_VIOLATIONS_SQL})
    UNION ALL SELECT 'order_before_customer' FROM ({ORDERS_BEFORE_SIGNUP_SQL})
    UNION ALL SELECT 'orders_in_future' FROM ({FUTURE_ORDERS_SQL})
    UNION ALL SELECT 'price_outliers' FROM ({PRICE_OUTLIERS_SQL})
),
rules(check_name, if_broken) AS (
    VALUES ('campaign_dates_valid', 'error'), ('campaign_spend_within_budget', 'error'),
           ('campaign_max_duration', 'error'), ('order_before_customer', 'error'),
           ('orders_in_future', 'error'), ('price_outliers', 'warn')
)
SELECT check_name, count(broken) AS failures, if(failures = 0, 'pass', if_broken) AS status
FROM rules LEFT JOIN violations ON broken = check_name GROUP BY check_name, if_broken
"""

MISSING_VALUES_SQL = f"""
SELECT table_name, row_id, column_name
FROM ({_build_violations_sql("not_null", "{id} AS row_id", _table_column_pairs(**_REQUIRED_WITH_ID))})
"""

_VALUE_COUNT = "{1}::VARCHAR AS value, count(*) AS row_count"
DUPLICATE_VALUES_SQL = _build_violations_sql(
    "unique",
    _VALUE_COUNT,
    _table_column_pairs(
        shop_customers="email",
        shop_products="product_name",
        shop_stores="store_name",
        city_locations="city",
        shop_order_items="order_item_id",
    ),
)
UNACCEPTED_VALUES_SQL = _build_violations_sql(
    "accepted_values", _VALUE_COUNT, _ACCEPTED_VALUES
)
ORPHANS_SQL = _build_violations_sql(
    "relationships", "{id} AS row_id, {1} AS missing_id", _FOREIGN_KEYS
)

OUT_OF_RANGE_SQL = """
SELECT 'weather_hours' AS table_name, 'relative_humidity_2m' AS column_name, NULL::BIGINT AS row_id,
       location, observed_at, relative_humidity_2m AS value
FROM weather_hours WHERE value NOT BETWEEN 0 AND 100 AND NOT isnan(value)
UNION ALL
SELECT 'shop_order_items', 'quantity', order_item_id, NULL, NULL, quantity FROM shop_order_items WHERE quantity < 1
UNION ALL
SELECT 'marketing_campaigns', 'budget', campaign_id, NULL, NULL, budget FROM marketing_campaigns WHERE budget < 0
UNION ALL
SELECT 'marketing_campaigns', 'spend', campaign_id, NULL, NULL, spend FROM marketing_campaigns WHERE spend < 0
"""

DUPLICATE_LINES_SQL = """
SELECT order_id, product_id, quantity, unit_price, first_item_id, count(*) AS repeats,
       sum(quantity::DECIMAL(20, 0) * unit_price) AS excess_amount
FROM (
    SELECT *, min(order_item_id) OVER (PARTITION BY order_id, product_id, quantity, unit_price) AS first_item_id
    FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
WHERE order_item_id > first_item_id GROUP BY ALL
"""

ORDERS_WITHOUT_LINES_SQL = "SELECT * EXCLUDE (updated_at) FROM shop_orders ANTI JOIN shop_order_items USING (order_id)"

SOURCE_FRESHNESS_SQL = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, max({column}) FILTER ({column} <= '2027-01-05 00:00:00+00') AS newest,
           count(*) FILTER ({column} > '2027-01-05 00:00:00+00') AS future_rows,
           (epoch_us(TIMESTAMPTZ '2027-01-05 00:00:00+00') - epoch_us(newest)) / 3600e6 AS age_hours,
           if(age_hours <= 24 * {warn_days}, 'pass', if(age_hours <= 24 * {error_days}, 'warn', 'error')) AS status
    FROM {table}
    """
    for table, column, warn_days, error_days in [
        ("order_extracts", "extracted_at", 4, 7),
        ("shop_customers", "created_at", 2, 7),
        ("shop_products", "created_at", 14, 60),
        ("campaign_files", "landed_at", 3, 14),
        ("weather_responses", "fetched_at", 2, 7),
        ("marketing_campaigns", "ingested_at", 7, 30),
        ("weather_hours", "ingested_at", 3, 14),
    ]
)

_PROFILED_COLUMNS = [
    *_table_column_pairs(
        **{
            table: columns
            for table, columns in _REQUIRED_WITH_ID.items()
            if table.startswith("shop_")
        }
    ),
    *_table_column_pairs(
        shop_orders="updated_at",
        shop_customers="created_at",
        shop_products="created_at",
    ),
]
COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           coalesce(max(copies), 0) AS top_count,
           max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR') AS max_length
    FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS copies FROM {table})
    """ for table, column in _PROFILED_COLUMNS)

MISSED_CHANGES_SQL = f"""
WITH {PULLS},
earlier AS (SELECT * REPLACE (coalesce(extracted_at, '-infinity') AS extracted_at) FROM pulls),
marked AS (
    SELECT DISTINCT *, (SELECT max(updated_at) FROM earlier WHERE extracted_at < x.extracted_at) AS mark
    FROM order_extracts x
)
SELECT x.order_id, x.extracted_at, x.updated_at, mark,
       CASE WHEN count(e.order_id) = 0 THEN 'new_order'
            WHEN bool_or(e.updated_at > x.updated_at) THEN 'outdated' ELSE 'lost_change' END AS kind
FROM marked x LEFT JOIN earlier e ON e.order_id = x.order_id AND e.extracted_at < x.extracted_at
WHERE x.updated_at IS NULL OR x.updated_at < mark
GROUP BY x.order_id, x.extracted_at, x.updated_at, mark
HAVING NOT bool_or(
    e.order_id IS NOT NULL AND e.customer_id IS NOT DISTINCT FROM x.customer_id
    AND e.store_id IS NOT DISTINCT FROM x.store_id AND e.order_date IS NOT DISTINCT FROM x.order_date
    AND e.status IS NOT DISTINCT FROM x.status AND e.updated_at IS NOT DISTINCT FROM x.updated_at
)
"""

# DuckDB's levenshtein operates on bytes, so compute the edit distance in code points explicitly.
CITY_REPAIRS_SQL = """
WITH mentions AS (
    SELECT city FROM shop_customers UNION ALL SELECT city FROM shop_stores
    UNION ALL SELECT city FROM marketing_campaigns
),
spellings AS (
    SELECT city AS spelling, count(*) AS row_count, lower(strip_accents(trim(city, ' '))) AS a
    FROM mentions ANTI JOIN city_locations USING (city) WHERE city IS NOT NULL GROUP BY city
),
listed AS (SELECT DISTINCT city, lower(strip_accents(trim(city, ' '))) AS b FROM city_locations),
nearest AS (
    SELECT spelling, row_count, city, (a <> b)::BIGINT AS distance
    FROM spellings LEFT JOIN listed ON abs(length(a) - length(b)) <= 1 AND list_bool_or([
        a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
        FOR i IN generate_series(0, least(length(a), length(b)))
    ])
    QUALIFY rank() OVER (PARTITION BY spelling ORDER BY distance) = 1
)
SELECT spelling, row_count, distance, count(city) AS candidates, if(candidates = 1, min(city), NULL) AS repaired_city
FROM nearest GROUP BY spelling, row_count, distance
"""

IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(lower(trim(COLUMNS(['email', 'first_name', 'last_name', 'city']), ' ')), '') AS "\\0"
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (first_name, last_name, city)
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
"""

_CONFLICTS = (
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _MEASURES.split()
)
DUPLICATE_HOURS_SQL = f"""
SELECT location, observed_at, count(*) AS row_count, concat_ws(',', {", ".join(_CONFLICTS)}) AS conflicts
FROM weather_hours WHERE observed_at IS NOT NULL GROUP BY location, observed_at HAVING count(*) > 1
"""

REVISION_SIZES_SQL = f"""
WITH {WEATHER_READINGS},
cells AS (
    SELECT location, observed_at, unnest({_MEASURES.split()}) AS measure,
           unnest([{_MEASURES.replace(" ", ", ")}]) AS reading
    FROM readings
),
hours AS (
    SELECT location, measure, max(reading) - min(reading) AS revision
    FROM cells WHERE isfinite(reading) GROUP BY location, measure, observed_at HAVING count(*) > 1
)
SELECT location, measure, count(*) AS repeated_hours, count(*) FILTER (revision > 0) AS revised_hours,
       avg(revision) AS mean_revision, max(revision) AS max_revision
FROM hours GROUP BY ALL
"""
