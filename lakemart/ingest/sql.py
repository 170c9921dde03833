"""DuckDB reference queries over the input tables, used by the tests to verify the ingestion jobs' output."""

from lakemart.plans.sql import CURRENT_ORDERS

_RUN_AT = "TIMESTAMPTZ '2027-01-05 00:00:00+00'"
_PULLED_AT = "TIMESTAMPTZ '2026-12-20 00:00:00+00'"
_ORDER = "order_id, customer_id, store_id, order_date, status, updated_at"
_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)
_CAMPAIGN = (
    "campaign_id",
    "campaign_name",
    "channel",
    "city",
    "start_date",
    "end_date",
    "budget",
    "spend",
)


def _stored_watermark(table: str, sql_type: str) -> str:
    return f"(SELECT try_cast(watermark_value AS {sql_type}) FROM load_marks WHERE table_name = '{table}')"


def _format_watermark(expr: str, sql_type: str) -> str:
    if sql_type == "BIGINT":
        return f"({expr})::VARCHAR"
    return f"replace(strftime(({expr}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '+00:00'"


def _day(expr: str, regex: str, date_format: str) -> str:
    parsed = f"try_strptime({expr}, '{date_format}')"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') AND year({parsed}) > 0 THEN {parsed}::DATE END"


def _parse_iso_date(expr: str) -> str:
    return _day(expr, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def _is_plain_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?\d+(\.\d+)?')"


CAMPAIGN_RECORDS = rf"""
files AS (
    SELECT file_name, landed_at, nullif(regexp_extract(file_name, '_(\d{{8}})\.csv$', 1), '') AS file_date,
           [line FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') IF line <> ''] AS lines
    FROM campaign_files
),
split_lines AS (
    SELECT file_name, file_date, line_no - 1 AS record_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
),
headers AS (SELECT file_name, fields AS header FROM split_lines WHERE record_no = 0),
records AS (
    SELECT file_name, file_date, record_no,
           {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in _CAMPAIGN)}
    FROM split_lines JOIN headers USING (file_name)
    WHERE record_no > 0
),
typed AS (
    SELECT file_name, file_date, record_no, coalesce(NOT {_is_plain_decimal("budget")}, false) AS bad_budget,
           try_cast(regexp_extract(campaign_id, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS campaign_id,
           campaign_name, channel, CASE city WHEN 'Belgrad' THEN 'Belgrade' ELSE city END AS city,
           {_parse_iso_date("start_date")} AS start_date, {_parse_iso_date("end_date")} AS end_date,
           CASE WHEN {_is_plain_decimal("budget")} THEN try_cast(budget AS DECIMAL(18, 2)) END AS budget,
           CASE WHEN {_is_plain_decimal("spend")} THEN try_cast(spend AS DECIMAL(18, 2)) END AS spend
    FROM records
)"""
IS_VALID_CAMPAIGN = f"spend >= 0 AND end_date >= start_date AND {' AND '.join(f'{c} IS NOT NULL' for c in _CAMPAIGN)}"

WEATHER_READINGS = rf"""
bodies AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM weather_responses),
answers AS (
    SELECT response_id, location, fetched_at,
           try_cast(document ->> '$.utc_offset_seconds' AS BIGINT) AS utc_offset,
           try_cast(document -> '$.hourly.time' AS VARCHAR[]) AS times,
           {", ".join(f"try_cast(document -> '$.hourly.{name}' AS DOUBLE[]) AS {name}" for name in _MEASURES)}
    FROM bodies
),
entries AS (
    SELECT response_id, location, fetched_at, utc_offset, generate_subscripts(times, 1) AS position,
           unnest(times) AS time_text, {", ".join(f"unnest({name}) AS {name}" for name in _MEASURES)}
    FROM answers
    WHERE {" AND ".join(f"coalesce(len({name}), len(times)) = len(times)" for name in _MEASURES)}
),
readings AS (
    SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS observed_at
    FROM entries
    WHERE regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d') AND observed_at IS NOT NULL
)"""
IS_LATEST_READING = (
    "row_number() OVER (PARTITION BY location, observed_at"
    " ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1"
)

LOADED_ORDERS_SQL = f"""
WITH offers AS (
    SELECT {_ORDER}, {_PULLED_AT} AS run_at, 0 AS run FROM shop_orders
    UNION
    SELECT {_ORDER}, extracted_at, dense_rank() OVER (ORDER BY extracted_at) FROM order_extracts
),
marks AS (
    SELECT run, max(max(updated_at)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM offers GROUP BY run
)
SELECT {_ORDER}, first_value(run_at) OVER (PARTITION BY order_id ORDER BY run) AS ingested_at
FROM offers JOIN marks USING (run)
WHERE updated_at >= coalesce(mark, updated_at)
QUALIFY run = max(run) OVER (PARTITION BY order_id)
"""

LOADED_ORDER_ITEMS_SQL = f"""
SELECT *, CASE WHEN order_item_id <= {_stored_watermark("raw.order_items", "BIGINT")}
               THEN (SELECT completed_at FROM load_marks WHERE table_name = 'raw.order_items')
               ELSE {_RUN_AT} END AS ingested_at
FROM shop_order_items
WHERE {_stored_watermark("raw.order_items", "BIGINT")} IS NOT NULL OR order_item_id >= 0
"""


def _table_load_sql(table: str, column: str, sql_type: str) -> str:
    return f"""
    SELECT 'raw.{table}' AS table_name,
           count(*) FILTER (value >= coalesce(mark, value)) AS rows_extracted,
           count(*) FILTER (value = mark) AS rows_updated,
           rows_extracted - rows_updated AS rows_inserted,
           count(value) AS rows_stored,
           rows_inserted > 0 AS advanced,
           CASE WHEN advanced THEN {_format_watermark("max(value)", sql_type)}
                ELSE {_stored_watermark(f"raw.{table}", "VARCHAR")} END AS new_mark
    FROM (SELECT {column} AS value, {_stored_watermark(f"raw.{table}", sql_type)} AS mark FROM shop_{table})
    """


def _landed_table_sql(table: str, column: str, sql_type: str) -> str:
    watermark = _stored_watermark(f"raw.{table}", sql_type)
    return f"""
    SELECT 'raw.{table}' AS table_name, 1 AS landing_version, count(*) AS rows_extracted,
           {_format_watermark(watermark, sql_type)} AS from_mark, {_format_watermark(f"max({column})", sql_type)} AS to_mark
    FROM shop_{table} WHERE {column} >= coalesce({watermark}, {column})
    """


_WATERMARK_COLUMNS = [
    ("orders", "updated_at", "TIMESTAMPTZ"),
    ("customers", "created_at", "TIMESTAMPTZ"),
    ("stores", "opened_at", "TIMESTAMPTZ"),
    ("products", "created_at", "TIMESTAMPTZ"),
    ("order_items", "order_item_id", "BIGINT"),
]
TABLE_LOADS_SQL = "UNION ALL".join(
    _table_load_sql(*spec) for spec in _WATERMARK_COLUMNS
)
LANDED_SNAPSHOT_SQL = "UNION ALL".join(
    _landed_table_sql(*spec) for spec in _WATERMARK_COLUMNS
)

_FILE_WATERMARK = r"""coalesce((
    SELECT watermark_value FROM load_marks
    WHERE table_name = 'raw.marketing_campaigns' AND regexp_full_match(watermark_value, '\d{8}')
), '19990101')"""
_IS_FIRST_OCCURRENCE = (
    "row_number() OVER (PARTITION BY campaign_id ORDER BY file_name, record_no) = 1"
)
_CAMPAIGN_BATCH = f"""{CAMPAIGN_RECORDS},
due AS (SELECT * FROM typed WHERE file_date >= {_FILE_WATERMARK}),
campaign_batch AS (
    SELECT {", ".join(_CAMPAIGN)} FROM due
    WHERE NOT EXISTS (FROM due WHERE bad_budget)
    QUALIFY {_IS_FIRST_OCCURRENCE} AND {IS_VALID_CAMPAIGN}
)"""

LOADED_CAMPAIGNS_SQL = f"""
WITH {_CAMPAIGN_BATCH}
SELECT campaign_batch.*, coalesce(ingested_at, {_RUN_AT}) AS ingested_at
FROM campaign_batch LEFT JOIN marketing_campaigns USING (campaign_id)
UNION ALL
SELECT * FROM marketing_campaigns ANTI JOIN campaign_batch USING (campaign_id)
"""

_ORDER_WINDOW = f"""order_window AS (
    SELECT min(order_date AT TIME ZONE 'UTC')::DATE AS first_day, max(order_date AT TIME ZONE 'UTC')::DATE AS last_day,
           max(order_id) AS max_order_id
    FROM shop_orders WHERE order_id >= coalesce({_stored_watermark("raw.weather", "BIGINT")}, 0)
)"""
_WEATHER_BATCH = f"""{WEATHER_READINGS}, {_ORDER_WINDOW},
weather_batch AS (
    SELECT location, observed_at, {", ".join(_MEASURES)} FROM readings
    WHERE EXISTS (FROM order_window WHERE (observed_at AT TIME ZONE 'UTC')::DATE BETWEEN first_day AND last_day)
    QUALIFY {IS_LATEST_READING}
)"""

LOADED_WEATHER_SQL = f"""
WITH {_WEATHER_BATCH}
SELECT weather_batch.*, coalesce(ingested_at, {_RUN_AT}) AS ingested_at
FROM weather_batch LEFT JOIN weather_hours USING (location, observed_at)
UNION ALL
SELECT * FROM weather_hours ANTI JOIN weather_batch USING (location, observed_at)
"""

ADVANCED_WATERMARKS_SQL = f"""
WITH {_CAMPAIGN_BATCH}, {_WEATHER_BATCH},
advanced_marks AS (
    SELECT table_name, new_mark FROM ({TABLE_LOADS_SQL}) WHERE advanced
    UNION ALL
    SELECT 'raw.marketing_campaigns', max(file_date) FROM files
    HAVING EXISTS (FROM campaign_batch)
       AND coalesce(max(file_date)::BIGINT > {_stored_watermark("raw.marketing_campaigns", "BIGINT")}, true)
    UNION ALL
    SELECT 'raw.weather', max_order_id::VARCHAR FROM order_window
    WHERE EXISTS (FROM weather_batch) AND coalesce(max_order_id > {_stored_watermark("raw.weather", "BIGINT")}, true)
)
SELECT * FROM load_marks ANTI JOIN advanced_marks USING (table_name)
UNION ALL
SELECT table_name, new_mark, {_RUN_AT} FROM advanced_marks
"""

FULL_LOADS_SQL = f"""
SELECT *, unnest([{_RUN_AT} - INTERVAL 24 HOUR, {_RUN_AT}]) AS ingested_at
FROM shop_orders WHERE updated_at IS NOT NULL
"""

MERGED_STATUSES_SQL = """
WITH batch AS (
    FROM order_extracts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
)
SELECT order_id, o.customer_id, o.store_id, o.order_date, batch.status, batch.updated_at
FROM batch LEFT JOIN shop_orders o USING (order_id)
UNION ALL
SELECT * FROM shop_orders ANTI JOIN batch USING (order_id)
"""

CUSTOMER_STORE_LINKS_SQL = f"""
SELECT DISTINCT customer_id, store_id, {_PULLED_AT} AS ingested_at FROM shop_orders
UNION ALL
SELECT DISTINCT customer_id, store_id, {_RUN_AT} - INTERVAL 24 HOUR
FROM order_extracts ANTI JOIN shop_orders USING (customer_id, store_id)
UNION ALL
SELECT DISTINCT customer_id, store_id, {_RUN_AT} FROM order_extracts WHERE customer_id IS NULL OR store_id IS NULL
"""

DUPLICATE_ORDER_KEYS_SQL = f"""
SELECT order_id, count(*) AS batch_rows, count(DISTINCT ({_ORDER})) AS versions,
       CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'conflict' ELSE 'double_insert' END AS outcome
FROM order_extracts GROUP BY order_id HAVING count(*) > 1
"""

CAMPAIGN_RECORDS_SQL = (
    f"WITH {CAMPAIGN_RECORDS} SELECT * EXCLUDE (file_date) FROM records"
)

CAMPAIGN_FILE_AUDIT_SQL = f"""
WITH {CAMPAIGN_RECORDS},
decided AS (
    SELECT *, CASE WHEN file_date IS NULL THEN 'misnamed' WHEN file_date >= {_FILE_WATERMARK} THEN 'read'
                   ELSE 'skipped' END AS decision
    FROM files
)
SELECT file_name, file_date, decision,
       decision = 'skipped' AND EXISTS (
           FROM load_marks WHERE table_name = 'raw.marketing_campaigns' AND completed_at < landed_at
       ) AS is_late,
       (SELECT count(*) FROM typed WHERE file_name = decided.file_name) AS record_count,
       8 - coalesce(len(list_intersect(header, {list(_CAMPAIGN)})), 0) AS missing_columns,
       (SELECT count(*) FROM typed WHERE file_name = decided.file_name AND bad_budget) AS bad_budgets
FROM decided LEFT JOIN headers USING (file_name)
"""

HEADER_LAYOUTS_SQL = f"""
WITH {CAMPAIGN_RECORDS},
named AS (
    SELECT landed_at, [name FOR name IN coalesce(header, []) IF name <> ''] AS names
    FROM files LEFT JOIN headers USING (file_name)
)
SELECT array_to_string(names, ',') AS header, count(*) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       array_to_string([name FOR name IN {list(_CAMPAIGN)} IF NOT list_contains(names, name)], ',') AS missing_columns,
       array_to_string([name FOR name IN names IF name NOT IN {_CAMPAIGN}], ',') AS unknown_columns
FROM named GROUP BY names
"""


def _changed_columns(columns: str, left: str, right: str) -> str:
    """Build a SQL expression for the comma-separated names of the columns that differ between two rows."""
    cases = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in columns.split()
    )
    return f"concat_ws(',', {', '.join(cases)})"


PENDING_CAMPAIGN_CHANGES_SQL = f"""
WITH {_CAMPAIGN_BATCH}
SELECT campaign_id, 'update' AS action, {_changed_columns(" ".join(_CAMPAIGN), "b", "m")} AS changed_columns
FROM campaign_batch b JOIN marketing_campaigns m USING (campaign_id) WHERE changed_columns <> ''
UNION ALL
SELECT campaign_id, 'insert', NULL FROM campaign_batch ANTI JOIN marketing_campaigns USING (campaign_id)
"""

CLEAN_CAMPAIGNS_SQL = f"""
WITH {CAMPAIGN_RECORDS}
SELECT {", ".join(_CAMPAIGN)} FROM typed WHERE file_date IS NOT NULL
QUALIFY {_IS_FIRST_OCCURRENCE} AND {IS_VALID_CAMPAIGN}
"""

REJECTED_CAMPAIGNS_SQL = f"""
WITH {CAMPAIGN_RECORDS}
SELECT file_name, record_no, campaign_id,
       CASE WHEN campaign_id IS NULL THEN 'bad_id'
            WHEN NOT {_IS_FIRST_OCCURRENCE} THEN 'duplicate'
            WHEN spend IS NULL THEN 'no_spend'
            WHEN spend < 0 THEN 'negative_spend'
            WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN 'bad_dates'
            WHEN NOT ({IS_VALID_CAMPAIGN}) THEN 'missing_value' END AS reason
FROM typed WHERE file_date IS NOT NULL
QUALIFY reason IS NOT NULL
"""

_FALLBACK_DATE_EXPRESSIONS = {
    "yyyy-MM-dd HH:mm:ss": _day(
        "raw_text",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
        "%Y-%m-%d %H:%M:%S",
    ),
    "yyyy/MM/dd": _day("raw_text", r"\d{4}/\d\d/\d\d", "%Y/%m/%d"),
    "dd.MM.yyyy": _day("raw_text", r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y"),
    "MM/dd/yyyy": _day("raw_text", r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
}
REPAIRED_DATES_SQL = f"""
WITH {CAMPAIGN_RECORDS},
fields AS (
    SELECT file_name, record_no, unnest(['start_date', 'end_date']) AS column_name,
           unnest([start_date, end_date]) AS raw_text
    FROM records
)
SELECT *,
       CASE {" ".join(f"WHEN {expr} IS NOT NULL THEN '{fmt}'" for fmt, expr in _FALLBACK_DATE_EXPRESSIONS.items())}
       END AS matched_format,
       coalesce({", ".join(_FALLBACK_DATE_EXPRESSIONS.values())}) AS parsed_date
FROM fields WHERE raw_text IS NOT NULL AND {_parse_iso_date("raw_text")} IS NULL
"""

WEATHER_REQUESTS_SQL = f"""
WITH {_ORDER_WINDOW}
SELECT DISTINCT city, latitude, longitude, first_day::VARCHAR AS start_date, last_day::VARCHAR AS end_date,
       max_order_id
FROM city_locations JOIN order_window ON first_day IS NOT NULL
WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

WEATHER_READINGS_SQL = f"""
WITH {WEATHER_READINGS}
SELECT response_id, position, location, observed_at, observed_at - to_seconds(utc_offset) AS true_utc,
       {", ".join(_MEASURES)}
FROM readings
"""

# DuckDB resolves a local time made ambiguous by DST to the later offset. Look back an hour to get the earlier one.
NORMALIZED_EVENTS_SQL = """
SELECT event_id, ts AT TIME ZONE 'UTC' AS ts_utc,
       least(ts AT TIME ZONE 'Europe/Belgrade',
             (ts - INTERVAL 1 HOUR) AT TIME ZONE 'Europe/Belgrade' + INTERVAL 1 HOUR) AS ts_from_zone,
       try_cast(value::VARCHAR AS DECIMAL(18, 2)) AS amount
FROM events
"""


def _load_differences_sql(
    table: str, source: str, watermark_column: str, columns: str
) -> str:
    key = columns.split()[0]
    return f"""
    SELECT 'raw.{table}' AS table_name, s.{key} AS row_id, if(w.{key} IS NULL, 'missing', 'changed') AS difference,
           CASE WHEN w.{key} IS NOT NULL THEN {_changed_columns(columns, "s", "w")} END AS changed_columns
    FROM {source} s LEFT JOIN shop_{table} w ON w.{key} = s.{key} AND w.{watermark_column} IS NOT NULL
    WHERE changed_columns IS DISTINCT FROM ''
    """


# Only orders are re-extracted, so the other tables differ only by rows that are never loaded (null watermark column).
LOAD_DIFFERENCES_SQL = f"WITH {CURRENT_ORDERS}" + "UNION ALL".join(
    [
        _load_differences_sql(
            "orders", "current_orders", "updated_at", _ORDER.replace(",", "")
        ),
        _load_differences_sql(
            "customers", "shop_customers", "created_at", "customer_id"
        ),
        _load_differences_sql("stores", "shop_stores", "opened_at", "store_id"),
        _load_differences_sql("products", "shop_products", "created_at", "product_id"),
    ]
)


def _sync_counts_sql(entity: str) -> str:
    return f"""(
    WITH pulls AS (
        SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS pull
        FROM (SELECT DISTINCT extracted_at FROM {entity}_snapshots)
    ),
    seen AS (
        SELECT DISTINCT pull, {entity}_id AS id, struct_pack(*COLUMNS(* EXCLUDE (extracted_at, pull))) AS state
        FROM {entity}_snapshots JOIN pulls USING (extracted_at)
        UNION ALL SELECT 0, {entity}_id, struct_pack(*COLUMNS(*)) FROM shop_{entity}s
    ),
    outcomes AS (
        SELECT p.pull, CASE WHEN first_pull = p.pull THEN 'inserted'
                            WHEN now.id IS NULL THEN if(earlier.id IS NULL, 'gone', 'deleted')
                            WHEN earlier.id IS NULL THEN 'restored'
                            WHEN now.state IS DISTINCT FROM earlier.state THEN 'updated' ELSE 'unchanged' END AS outcome
        FROM pulls p JOIN (SELECT id, min(pull) AS first_pull FROM seen GROUP BY id) ids ON first_pull <= p.pull
        LEFT JOIN seen now ON now.id = ids.id AND now.pull = p.pull
        LEFT JOIN seen earlier ON earlier.id = ids.id AND earlier.pull = p.pull - 1
    )
    SELECT 'raw.{entity}s' AS table_name, extracted_at, count(*) FILTER (outcome = 'inserted') AS rows_inserted,
           count(*) FILTER (outcome = 'restored') AS rows_restored,
           count(*) FILTER (outcome = 'updated') AS rows_updated,
           count(*) FILTER (outcome = 'unchanged') AS rows_unchanged,
           count(*) FILTER (outcome = 'deleted') AS rows_deleted, count(outcome) AS rows_stored
    FROM pulls LEFT JOIN outcomes USING (pull) GROUP BY extracted_at)"""


SYNCED_PULLS_SQL = " UNION ALL ".join(
    map(_sync_counts_sql, ("customer", "product", "store"))
)
