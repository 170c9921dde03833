"""Tests that streams match their batch results in any arrival order, even when micro-batches crash and are replayed."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from lakemart.ingest.tables import load_full
from lakemart.sources.tables import read_table, table_path
from lakemart.storage.scratch import CHECKPOINT_SETTING
from lakemart.storage.table import StoredTable
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming import feeds, orders, sales, sql
from lakemart.streaming.batches import run_available_now, read_landing_stream
from lakemart.streaming.streams import STREAMS, StreamDefinition
from tests.compare import to_sorted_rows, assert_same_rows, physical_plan, run_sql
from tests.folders import CAMPAIGN_HEADER, at, make_dataframe


class Crash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """Warehouse that injects a crash right after a micro-batch's first table commit when ``is_armed`` is set."""

    is_armed = False

    def table(self, name, schema=None, cluster_by=()) -> StoredTable:
        table = super().table(name, schema, cluster_by)
        original_publish = table._publish

        def publish_and_crash(*args):
            version = original_publish(*args)
            if self.is_armed:
                raise Crash
            return version

        table._publish = publish_and_crash
        return table


SQL_BY_STREAM = {
    "weather": sql.LATEST_READINGS_SQL,
    "orders": sql.CURRENT_ORDERS_SQL,
    "order_versions": sql.ORDER_VERSIONS_SQL,
    "stalled_orders": sql.STALLED_ORDERS_SQL,
    "order_sessions": sql.ORDER_SESSIONS_SQL,
    "pull_counts": sql.PULL_QUALITY_METRICS_SQL,
    "line_facts": sql.LINE_FACTS_SQL,
    "hourly_store_sales": sql.HOURLY_STORE_SALES_SQL,
}


def run_with_crashes(
    spark: SparkSession, stream: StreamDefinition, data_dir: str, root: Path
) -> Warehouse:
    """Land the feeds in three uneven chunks of randomly ordered rows. Crash and restart the stream after each chunk."""
    shuffled_tables = {}
    for name in stream.feeds:
        table = pq.read_table(table_path(data_dir, name))
        shuffled_tables[name] = table.take(
            random.Random(name).sample(range(table.num_rows), table.num_rows)
        )
        (root / name).mkdir()

    def run_stream(warehouse: CrashingWarehouse, *, crash: bool) -> None:
        writer = stream.follow(str(root), data_dir, warehouse, files_per_batch=9)
        warehouse.is_armed = crash
        run_available_now(writer)

    for start_fraction, end_fraction in ((0.0, 0.3), (0.3, 0.9), (0.9, 1.0)):
        for name, table in shuffled_tables.items():
            chunk = table[
                round(start_fraction * table.num_rows) : round(
                    end_fraction * table.num_rows
                )
            ]
            pq.write_table(chunk, root / name / f"{start_fraction}.parquet")
        with pytest.raises(StreamingQueryException, match="Crash"):
            run_stream(CrashingWarehouse(spark, str(root / "warehouse")), crash=True)
        run_stream(CrashingWarehouse(spark, str(root / "warehouse")), crash=False)
    return Warehouse(spark, str(root / "warehouse"))


@pytest.fixture(scope="module")
def crashed(spark, awkward_dir, tmp_path_factory):
    """Return a future for each stream's final warehouse. The runs are slow and independent, so they run in parallel."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_with_crashes,
                spark,
                STREAMS[name],
                awkward_dir,
                tmp_path_factory.mktemp("stream"),
            )
            for name in SQL_BY_STREAM
        }


@pytest.mark.parametrize("name", SQL_BY_STREAM)
def test_stream_matches_batch_result_despite_crashes_and_out_of_order_data(
    crashed, awkward_dir, name
):
    result_df = STREAMS[name].result(crashed[name].result())
    assert_same_rows(
        to_sorted_rows(result_df),
        to_sorted_rows(run_sql(awkward_dir, SQL_BY_STREAM[name])),
    )


def test_accepted_and_quarantined_lines_add_up_to_all_lines(
    spark, crashed, awkward_dir
):
    warehouse = crashed["line_facts"].result()
    tables = (sales.live_line_facts(warehouse), sales.unmatched_lines(warehouse))
    written_ids = sorted(
        row
        for table in tables
        for row in to_sorted_rows(table.read().select("order_item_id"))
    )
    assert written_ids == to_sorted_rows(
        read_table(spark, awkward_dir, "shop_order_items").select("order_item_id")
    )


def test_fact_and_quarantine_outputs_reuse_materialized_join(
    warehouse, awkward_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        sales,
        "append_once",
        lambda outputs, _: plans.extend(map(physical_plan, outputs.values())),
    )
    STREAMS["line_facts"].backfill(awkward_dir, warehouse)
    assert plans and not any("Join" in plan for plan in plans)


def test_only_lines_without_matching_order_remain_buffered(crashed):
    warehouse = crashed["hourly_store_sales"].result()
    buffered_lines_df, placed_orders_df = (
        warehouse.table(f"live.{name}").read()
        for name in ("early_lines", "placed_orders")
    )
    assert (
        buffered_lines_df.count() > 0
        and buffered_lines_df.join(placed_orders_df, "order_id").isEmpty()
    )


def test_micro_batch_reads_orders_loaded_after_stream_setup(spark, warehouse, tmp_path):
    make_dataframe(spark, "shop_order_items", [(1, 1, 1, 1, None)]).write.parquet(
        str(tmp_path / "shop_order_items")
    )
    writer = STREAMS["line_facts"].follow(
        str(tmp_path), warehouse, warehouse, files_per_batch=9
    )
    timestamp = at("2026-05-01 00:00")
    values_by_table = {
        "orders": (1, 1, timestamp, "paid", timestamp),
        "customers": [None] * 6,
        "products": [None] * 4,
        "stores": [None] * 4,
    }
    for name, values in values_by_table.items():
        load_full(
            warehouse.raw(f"shop_{name}"),
            make_dataframe(spark, f"shop_{name}", [(1, *values)]),
            timestamp,
        )
    run_available_now(writer)
    assert to_sorted_rows(
        sales.live_line_facts(warehouse).read().select("date_key")
    ) == [(20260501,)]


@pytest.mark.parametrize("name", ["campaigns", "pull_counts"])
def test_interrupted_backfill_resumes_without_double_counting(
    spark, warehouse, awkward_dir, name
):
    crashing_warehouse = CrashingWarehouse(spark, warehouse.root)
    crashing_warehouse.is_armed = True
    with pytest.raises(StreamingQueryException, match="Crash"):
        STREAMS[name].backfill(awkward_dir, crashing_warehouse)
    expected = run_sql(
        awkward_dir, {**SQL_BY_STREAM, "campaigns": sql.LATEST_CAMPAIGNS_SQL}[name]
    )
    assert_same_rows(
        to_sorted_rows(STREAMS[name].backfill(awkward_dir, warehouse)),
        to_sorted_rows(expected),
    )


def test_order_is_flagged_stalled_as_event_time_advances_and_cleared_on_delivery(
    spark, warehouse, tmp_path
):
    initial_orders_df = make_dataframe(
        spark, "shop_orders", [(1, 1, 1, None, "Paid ", at("2026-12-10 00:00"))]
    )
    landing_dir = tmp_path / "pulls"

    def deliver_and_get_stalled_orders(order_id: int, extracted_at: str) -> list[tuple]:
        extract_rows = [
            (order_id, 1, 1, None, "delivered", at(extracted_at), at(extracted_at))
        ]
        make_dataframe(spark, "order_extracts", extract_rows).write.mode(
            "append"
        ).parquet(str(landing_dir))
        extracts_df = read_landing_stream(
            spark, str(landing_dir), "order_extracts", files_per_batch=9
        )
        run_available_now(
            orders.track_stalled_orders(extracts_df, initial_orders_df, warehouse)
        )
        return to_sorted_rows(
            orders.stalled_orders(warehouse).read().select("order_id", "status")
        )

    assert deliver_and_get_stalled_orders(2, "2026-12-17 00:00") == []
    assert deliver_and_get_stalled_orders(3, "2026-12-17 00:01") == [(1, "paid")]
    assert deliver_and_get_stalled_orders(1, "2026-12-16 00:00") == []


def test_late_or_invalid_campaign_files_do_not_overwrite_rows_and_no_file_is_reprocessed(
    spark, warehouse, tmp_path
):
    """The campaign files in this test are synthetic."""
    landing_dir = tmp_path / "landing"
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    landing_dir.mkdir()

    def write_campaign_file(file_name: str, *records: tuple) -> None:
        lines = (
            f"{campaign_id},{campaign_name},TV,Niš,2026-11-01,2026-11-02,{budget},1"
            for campaign_id, campaign_name, budget in records
        )
        (landing_dir / file_name).write_text(
            "\n".join([CAMPAIGN_HEADER, *lines]), encoding="utf-8"
        )

    def run_stream() -> None:
        scratch_before = set(checkpoint_dir.glob("scratch-*"))
        lines_df = read_landing_stream(
            spark, str(landing_dir), "campaign_files", files_per_batch=9
        )
        run_available_now(feeds.upsert_campaign_files(lines_df, warehouse))
        assert set(checkpoint_dir.glob("scratch-*")) == scratch_before

    write_campaign_file("a_20261201.csv", (1, "newest", 5))
    run_stream()
    write_campaign_file("a_20261201.csv", (3, "edited after it was read", 5))
    write_campaign_file("z_20261101.csv", (1, "late", 5), (2, "late", 5))
    write_campaign_file("a_20261224.csv", (1, "refused", 5), (4, "refused", "n/a"))
    write_campaign_file("notes.csv", (5, "misnamed", 5))
    run_stream()
    campaigns_df = (
        feeds.live_campaigns(warehouse).read().select("campaign_id", "campaign_name")
    )
    assert to_sorted_rows(campaigns_df) == [(1, "newest"), (2, "late")]
    skipped_df = feeds.skipped_campaign_files(warehouse).read()
    assert to_sorted_rows(skipped_df) == [
        ("a_20261224.csv", "bad_budget"),
        ("notes.csv", "misnamed"),
    ]
