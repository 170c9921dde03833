"""Compare each job expressible in SQL against DuckDB on realistic, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from lakemart.analytics import sql as analytics
from lakemart.ingest import sql as ingest
from lakemart.ml import sql as ml
from lakemart.plans import refresh_sql
from lakemart.plans import sql as plans
from lakemart.quality import sql as quality
from lakemart.registry import get_jobs
from lakemart.streaming import sql as streaming
from tests.compare import to_sorted_rows, assert_same_rows, run_sql
from tests.folders import EdgeCaseShop, write_data_folder

SQL_BY_JOB = {
    "ingest_orders": ingest.LOADED_ORDERS_SQL,
    "ingest_order_items": ingest.LOADED_ORDER_ITEMS_SQL,
    "ingest_source_tables": ingest.TABLE_LOADS_SQL,
    "ingest_campaign_files": ingest.LOADED_CAMPAIGNS_SQL,
    "ingest_weather": ingest.LOADED_WEATHER_SQL,
    "ingest_all_sources": ingest.ADVANCED_WATERMARKS_SQL,
    "extract_from_database": ingest.LANDED_SNAPSHOT_SQL,
    "load_reconciliation": ingest.LOAD_DIFFERENCES_SQL,
    "sync_master_data": ingest.SYNCED_PULLS_SQL,
    "full_load": ingest.FULL_LOADS_SQL,
    "merge_partial_columns": ingest.MERGED_STATUSES_SQL,
    "merge_insert_only": ingest.CUSTOMER_STORE_LINKS_SQL,
    "merge_conflicts": ingest.DUPLICATE_ORDER_KEYS_SQL,
    "campaign_csv_records": ingest.CAMPAIGN_RECORDS_SQL,
    "campaign_file_audit": ingest.CAMPAIGN_FILE_AUDIT_SQL,
    "campaign_header_drift": ingest.HEADER_LAYOUTS_SQL,
    "campaign_load_preview": ingest.PENDING_CAMPAIGN_CHANGES_SQL,
    "campaign_clean": ingest.CLEAN_CAMPAIGNS_SQL,
    "campaign_rejects": ingest.REJECTED_CAMPAIGNS_SQL,
    "campaign_date_repair": ingest.REPAIRED_DATES_SQL,
    "weather_fetch_plan": ingest.WEATHER_REQUESTS_SQL,
    "weather_flatten": ingest.WEATHER_READINGS_SQL,
    "normalize_extract_types": ingest.NORMALIZED_EVENTS_SQL,
    "staging_views": plans.VIEW_COLUMNS_SQL,
    "dim_location": plans.LOCATION_DIMENSION_SQL,
    "dim_customers": plans.CUSTOMER_DIMENSION_SQL,
    "dim_products": plans.PRODUCT_DIMENSION_SQL,
    "dim_stores": plans.STORE_DIMENSION_SQL,
    "dim_campaigns": plans.CAMPAIGN_DIMENSION_SQL,
    "dim_date_for_orders": plans.ORDER_YEARS_CALENDAR_SQL,
    "fct_orders": plans.ORDER_FACTS_SQL,
    "fct_weather": plans.WEATHER_FACTS_SQL,
    "build_star_schema": plans.MODEL_COUNTS_SQL,
    "warehouse_refresh": refresh_sql.REFRESHED_MODELS_SQL,
    "fct_orders_refresh": plans.CURRENT_LINE_FACTS_SQL,
    "fct_orders_reconciliation": plans.LINE_VALIDATION_SQL,
    "publish_marts": plans.PUBLISHED_COLUMNS_SQL,
    "quarantine_replay": plans.QUARANTINE_OUTCOMES_SQL,
    "customer_history": plans.CUSTOMER_VERSIONS_SQL,
    "order_history": plans.ORDER_HISTORY_SQL,
    "order_status_transitions": plans.STATUS_TRANSITIONS_SQL,
    "table_preview": plans.FIRST_CUSTOMERS_SQL,
    "quality_suite_staging": quality.STAGING_RESULTS_SQL,
    "quality_suite_dimensions": quality.DIMENSION_RESULTS_SQL,
    "quality_suite_facts": quality.FACT_RESULTS_SQL,
    "quality_suite_business_rules": quality.BUSINESS_RULE_RESULTS_SQL,
    "dq_campaign_rules": quality.CAMPAIGN_RULE_VIOLATIONS_SQL,
    "dq_price_outliers": quality.PRICE_OUTLIERS_SQL,
    "dq_order_before_customer": quality.ORDERS_BEFORE_SIGNUP_SQL,
    "dq_orders_in_future": quality.FUTURE_ORDERS_SQL,
    "dq_not_null": quality.MISSING_VALUES_SQL,
    "dq_unique": quality.DUPLICATE_VALUES_SQL,
    "dq_relationships": quality.ORPHANS_SQL,
    "dq_accepted_values": quality.UNACCEPTED_VALUES_SQL,
    "dq_accepted_range": quality.OUT_OF_RANGE_SQL,
    "dq_repeated_lines": quality.DUPLICATE_LINES_SQL,
    "dq_orders_without_lines": quality.ORDERS_WITHOUT_LINES_SQL,
    "dq_repeated_hours": quality.DUPLICATE_HOURS_SQL,
    "weather_revisions": quality.REVISION_SIZES_SQL,
    "source_freshness": quality.SOURCE_FRESHNESS_SQL,
    "column_profile": quality.COLUMN_PROFILE_SQL,
    "orders_missed_by_mark": quality.MISSED_CHANGES_SQL,
    "city_name_repair": quality.CITY_REPAIRS_SQL,
    "customer_identity_clusters": quality.IDENTITY_CLUSTERS_SQL,
    "sales_by_month": analytics.MONTHLY_SALES_SQL,
    "sales_cube": analytics.SALES_SUBTOTALS_SQL,
    "net_revenue_by_category": analytics.NET_REVENUE_SQL,
    "same_store_sales": analytics.SAME_STORE_GROWTH_SQL,
    "top_products_by_city": analytics.BEST_SELLERS_SQL,
    "store_rolling_revenue": analytics.ROLLING_STORE_REVENUE_SQL,
    "daily_order_anomalies": analytics.ORDER_SPIKES_SQL,
    "product_abc": analytics.ABC_CLASSES_SQL,
    "product_price_history": analytics.PRICE_PERIODS_SQL,
    "customer_rfm": analytics.RFM_SCORES_SQL,
    "cohort_retention": analytics.COHORT_RETENTION_SQL,
    "customer_flows": analytics.MONTHLY_GROWTH_ACCOUNTING_SQL,
    "repurchase_curve": analytics.REPEAT_PURCHASE_CURVE_SQL,
    "city_market_reach": analytics.MARKET_REACH_SQL,
    "basket_pairs": analytics.PRODUCT_PAIRS_SQL,
    "frequent_itemsets": analytics.PRODUCT_BUNDLES_SQL,
    "product_copurchase_rank": analytics.PRODUCT_CENTRALITY_SQL,
    "campaign_performance": analytics.CAMPAIGN_PERFORMANCE_SQL,
    "campaign_attribution": analytics.ATTRIBUTED_REVENUE_SQL,
    "campaign_overlaps": analytics.CAMPAIGN_OVERLAPS_SQL,
    "channel_monthly_spend": analytics.MONTHLY_CHANNEL_SPEND_SQL,
    "weather_gaps": analytics.WEATHER_GAPS_SQL,
    "weather_refetch_plan": analytics.REFETCH_REQUESTS_SQL,
    "weather_gap_fill": analytics.HOURLY_TEMPERATURES_SQL,
    "orders_with_weather": analytics.ORDERS_WITH_WEATHER_SQL,
    "sales_by_weather": analytics.WEATHER_SALES_SQL,
    "nearest_weather_city": analytics.NEAREST_WEATHER_SQL,
    "city_day_mart": analytics.CITY_DAYS_SQL,
    "price_elasticity": ml.CATEGORY_ELASTICITY_SQL,
    "stream_campaign_files": streaming.LATEST_CAMPAIGNS_SQL,
    "stream_weather_responses": streaming.LATEST_READINGS_SQL,
    "stream_order_upserts": streaming.CURRENT_ORDERS_SQL,
    "stream_order_dedup": streaming.ORDER_VERSIONS_SQL,
    "stream_stalled_orders": streaming.STALLED_ORDERS_SQL,
    "stream_order_bursts": streaming.ORDER_SESSIONS_SQL,
    "stream_quality_monitor": streaming.PULL_QUALITY_METRICS_SQL,
    "stream_fct_orders": streaming.LINE_FACTS_SQL,
    "stream_hourly_store_sales": streaming.HOURLY_STORE_SALES_SQL,
}
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir", "seemingly_large_dir")
# Disable automatic broadcast joins so that jobs use the same plans as they would at cluster scale.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# DuckDB has no XXH64. These columns are covered by the star schema tests.
SURROGATE_KEYS = {
    "location_key",
    "customer_key",
    "product_key",
    "store_key",
    "campaign_key",
}

JOBS = get_jobs()


@pytest.fixture(scope="module")
def seemingly_large_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a second edge-case dataset, on which jobs run with ``NO_BROADCAST_SETTINGS``."""
    return write_data_folder(
        tmp_path_factory.mktemp("seemingly_large"), **EdgeCaseShop(seed=5).tables()
    )


@pytest.fixture(scope="module")
def results(
    request, spark, seemingly_large_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since small jobs spend most of their time in single-threaded planning."""

    def run_job(name: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        if data_dir == seemingly_large_dir:
            for setting, value in NO_BROADCAST_SETTINGS.items():
                session.conf.set(setting, value)
        return JOBS[name](session, data_dir).toArrow()

    tests = (
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), SQL_BY_JOB[name])
    actual = results[name, folder].result()
    assert [
        column for column in actual.column_names if column not in SURROGATE_KEYS
    ] == expected.column_names
    assert_same_rows(
        to_sorted_rows(actual.select(expected.column_names)), to_sorted_rows(expected)
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_BY_JOB.keys()))
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_job_without_reference_sql_returns_rows_iff_input_is_nonempty(
    results, name, folder
):
    assert (results[name, folder].result().num_rows > 0) == (folder == "awkward_dir")
