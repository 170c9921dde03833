"""Tests for order database loads: watermark advancement, reruns and JDBC extraction."""

from __future__ import annotations

import uuid
from dataclasses import replace
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from lakemart.functions.dates import DAY
from lakemart.ingest.tables import (
    DATABASE_LOADS,
    ORDERS,
    LoadReport,
    land_snapshot,
    load_database,
    load_full,
    load_incremental,
)
from lakemart.ingest.tasks import Feeds, adopt, ingest
from lakemart.operators.merge import MergeConflict
from lakemart.session import create_local_dataframe
from lakemart.sources.database import (
    SETTINGS_PREFIX,
    ExportedShopSource,
    Increment,
    JdbcShopSource,
    get_shop_source,
)
from lakemart.sources.normalize import conform_to_schema
from lakemart.sources.tables import SCHEMAS, SHOP_TABLES, read_table
from lakemart.storage.marks import ControlTable
from lakemart.storage.warehouse import RAW_TABLES, Warehouse
from tests.compare import to_sorted_rows, physical_plan
from tests.folders import EdgeCaseShop, at, make_dataframe

NINE, TEN, ELEVEN = (at(f"2026-08-21 {hour:02}:00") for hour in (9, 10, 11))
RUN_AT = at("2026-08-22 00:00")


@pytest.fixture
def offer(spark, warehouse):
    """Return an incremental loader for ``(order_id, status, updated_at)`` rows. Calls share only persisted state."""

    def load_orders(*order_rows: tuple, run_at=RUN_AT) -> LoadReport:
        orders_df = make_dataframe(
            spark,
            "shop_orders",
            [(order_id, 1, 1, NINE, *rest) for order_id, *rest in order_rows],
        )
        return load_incremental(
            Warehouse(spark, warehouse.root), ORDERS, orders_df, run_at
        )

    return load_orders


def mark(warehouse: Warehouse):
    return warehouse.marks.get(ORDERS.table, ORDERS.parse_mark)


def orders(warehouse: Warehouse) -> list[tuple]:
    return to_sorted_rows(
        warehouse.raw("shop_orders").read().select("order_id", "status", "ingested_at")
    )


def test_initial_load_inserts_all_timestamped_rows_and_creates_watermark(
    offer, warehouse
):
    report = offer((1, "paid", TEN), (2, "paid", ELEVEN), (3, "paid", None))
    assert report == LoadReport(
        "raw.orders", rows_extracted=2, rows_updated=0, rows_inserted=2, advanced=True
    )
    assert to_sorted_rows(warehouse.marks.read()) == [
        ("raw.orders", "2026-08-21 11:00:00+00:00", RUN_AT)
    ]


def test_incremental_load_upserts_rows_at_or_after_watermark_and_preserves_ingested_at(
    offer, warehouse
):
    offer((1, "paid", TEN), (2, "paid", TEN))
    offer(
        (1, "too old", NINE),
        (2, "on the mark", TEN),
        (3, "new", ELEVEN),
        run_at=RUN_AT + DAY,
    )
    assert orders(warehouse) == [
        (1, "paid", RUN_AT),
        (2, "on the mark", RUN_AT),
        (3, "new", RUN_AT + DAY),
    ]
    assert mark(warehouse) == ELEVEN


def test_watermark_is_not_rewritten_without_newer_rows(offer, warehouse):
    offer((1, "paid", NINE))
    assert not offer((1, "paid", NINE), (2, "paid", NINE)).advanced
    assert warehouse.marks.table.current().number == 1


def test_empty_extract_writes_nothing(offer, warehouse):
    assert offer().rows_extracted == 0
    assert (
        warehouse.raw("shop_orders").current().number
        == warehouse.marks.table.current().number
        == 0
    )


def test_merge_conflict_propagates_and_leaves_watermark_unchanged(offer, warehouse):
    offer((1, "paid", NINE))
    with pytest.raises(MergeConflict):
        offer((1, "shipped", TEN), (1, "returned", ELEVEN))
    assert (mark(warehouse), orders(warehouse)) == (NINE, [(1, "paid", RUN_AT)])


def test_load_can_be_retried_after_failing_before_watermark_update(
    offer, warehouse, monkeypatch
):
    offer((1, "paid", NINE))
    changes = [(1, "shipped", TEN), (2, "paid", ELEVEN)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ControlTable, "advance", lambda *_: 1 / 0)
        offer(*changes)
    assert mark(warehouse) == NINE
    offer(*changes, run_at=RUN_AT + DAY)
    assert (mark(warehouse), orders(warehouse)) == (
        ELEVEN,
        [(1, "shipped", RUN_AT), (2, "paid", RUN_AT)],
    )


def test_full_load_appends_or_overwrites_and_returns_row_count(spark, warehouse):
    table = warehouse.table("raw.numbers")
    extract_df = spark.range(3)
    assert [load_full(table, extract_df, RUN_AT) for _ in range(2)] == [3, 3]
    assert table.read().count() == 6
    assert (
        load_full(table, extract_df, RUN_AT, replace=True) == table.read().count() == 3
    )


def test_watermark_filter_is_pushed_down_to_exported_files(spark, awkward_dir):
    extracts = ExportedShopSource(spark, awkward_dir).extract(
        [Increment("shop_orders", "updated_at", NINE)]
    )
    assert "GreaterThanOrEqual(updated_at" in physical_plan(extracts["shop_orders"])


def test_rerunning_ingestion_leaves_rows_and_watermarks_unchanged(
    spark, warehouse, awkward_dir
):
    def collect_contents() -> list:
        raw_dfs = (
            warehouse.raw(feed).read()
            for feed in RAW_TABLES
            if feed != "city_locations"
        )
        return [
            list(map(repr, to_sorted_rows(df)))
            for df in (warehouse.marks.read(), *raw_dfs)
        ]

    feeds = Feeds(spark, awkward_dir)
    assert ingest(warehouse, feeds, RUN_AT, ["database", "weather"]).succeeded
    initial_contents = collect_contents()
    assert ingest(warehouse, feeds, RUN_AT + DAY, ["database", "weather"]).succeeded
    assert collect_contents() == initial_contents


def test_failed_task_is_reported_and_does_not_stop_other_tasks(
    spark, warehouse, awkward_dir, tmp_path
):
    report = ingest(
        warehouse,
        Feeds(spark, awkward_dir, drop_folder=str(tmp_path / "missing")),
        RUN_AT,
    )
    assert (list(report.errors), report.succeeded) == (["campaigns"], False)
    assert warehouse.marks.read().count() == 6
    with pytest.raises(ExceptionGroup, match="campaigns"):
        report.raise_errors()


def test_adopt_rejects_non_empty_warehouse(spark, offer, warehouse, awkward_dir):
    offer((1, "paid", NINE))
    with pytest.raises(FileExistsError):
        adopt(warehouse, Feeds(spark, awkward_dir))


def test_extract_is_cast_to_declared_schema(spark):
    source_schema = "created_at date, unit_price double, category string, product_name string, product_id int, extra int"
    extract_df = create_local_dataframe(
        spark, [(NINE.date(), 2.675, "Tea", "Green", 1, 0)], source_schema
    )
    conformed_df = conform_to_schema(
        extract_df, SCHEMAS["shop_products"], "Europe/Belgrade"
    )
    assert conformed_df.dtypes == make_dataframe(spark, "shop_products", []).dtypes
    assert to_sorted_rows(conformed_df) == [
        (1, "Green", "Tea", Decimal("2.68"), at("2026-08-20 22:00"))
    ]


def test_postgresql_connections_share_one_snapshot_until_extract_ends(
    spark, monkeypatch
):
    connection = MagicMock()
    connection.createStatement().executeQuery().getString.return_value = "0003-1B"
    monkeypatch.setattr(JdbcShopSource, "_connect", lambda *_: connection)
    with JdbcShopSource(
        spark, {"url": "jdbc:postgresql://db.example/shop"}
    )._shared_snapshot() as options:
        assert "SET TRANSACTION SNAPSHOT '0003-1B'" in options["sessionInitStatement"]
        connection.close.assert_not_called()
    connection.close.assert_called_once()


class TestLiveDatabase:
    """JDBC tests against an in-memory Derby database embedded in the Spark JVM, so no port is opened."""

    @pytest.fixture(scope="class")
    @classmethod
    def url(cls, spark, awkward_dir, tmp_path_factory) -> str:
        log_file = tmp_path_factory.mktemp("derby") / "derby.log"
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", str(log_file)
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        for feed in SHOP_TABLES:
            cls.insert(url, feed, read_table(spark, awkward_dir, feed))
        return url

    @staticmethod
    def insert(url: str, feed: str, df) -> None:
        """Append ``df`` to a Derby table. Derby stores timestamps without a time zone and uppercases unquoted names."""
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        utc_exprs = {
            name: F.convert_timezone(F.current_timezone(), F.lit("UTC"), name)
            for name in timestamp_cols
        }
        derby_df = df.withColumns(utc_exprs).toDF(*map(str.upper, df.columns))
        varchar_ddl = ", ".join(
            f"{name} VARCHAR(9000)"
            for name, dtype in derby_df.dtypes
            if dtype == "string"
        )
        options = {"createTableColumnTypes": varchar_ddl} if varchar_ddl else {}
        # Spark can't write nulls to Derby VARCHAR columns.
        derby_df.fillna("(none)").coalesce(1).write.options(**options).jdbc(
            url, feed.removeprefix("shop_"), "append"
        )

    @pytest.mark.parametrize("since", [None, EdgeCaseShop.MARK, at("2090-01-01 00:00")])
    def test_jdbc_extract_matches_file_export(self, spark, url, awkward_dir, since):
        increments = [
            Increment(
                load.feed,
                load.mark_column,
                since and (700 if load.mark_column == load.key else since),
            )
            for load in DATABASE_LOADS
        ]
        jdbc_extracts = JdbcShopSource(
            spark, {"url": url, "numPartitions": "3"}
        ).extract(increments)
        for feed, exported_df in (
            ExportedShopSource(spark, awkward_dir).extract(increments).items()
        ):
            assert to_sorted_rows(jdbc_extracts[feed]) == to_sorted_rows(
                exported_df.fillna("(none)")
            )

    @pytest.mark.parametrize("old_id", [-(2**60), 7])
    def test_outlier_id_does_not_skew_jdbc_partitions(self, spark, url, old_id):
        isolated_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        ids = [old_id, *range(10**9, 10**9 + 4000)]
        self.insert(
            isolated_url,
            "shop_orders",
            make_dataframe(
                spark, "shop_orders", [(n, 1, 1, NINE, "paid", NINE) for n in ids]
            ),
        )
        extract_df = JdbcShopSource(spark, {"url": isolated_url}).extract(
            [Increment("shop_orders", "updated_at")]
        )["shop_orders"]
        partition_sizes = [
            size
            for _, size in to_sorted_rows(
                extract_df.groupBy("_metadata.file_path").count()
            )
        ]
        assert (sum(partition_sizes), len(partition_sizes)) == (len(ids), 8) and max(
            partition_sizes
        ) <= 1.3 * len(ids) / 8

    def test_direct_connection_uses_configured_driver_class(self, spark, url):
        options = {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
        connection = JdbcShopSource(spark, options)._connect(options)
        assert connection.createStatement().executeQuery("SELECT 1 FROM stores").next()
        connection.close()

    def test_loads_use_jdbc_source_from_session_config(
        self, spark, url, warehouse, awkward_dir
    ):
        session = spark.newSession()
        session.conf.set(f"{SETTINGS_PREFIX}url", url)
        source = get_shop_source(session, "no folder is needed")
        snapshot_counts_df = land_snapshot(warehouse, source).select(
            "table_name", "rows_extracted"
        )
        reports = load_database(warehouse, source, RUN_AT)
        assert to_sorted_rows(snapshot_counts_df) == sorted(
            (report.table_name, report.rows_extracted) for report in reports
        )
        assert reports == load_database(
            Warehouse.fresh(spark), ExportedShopSource(spark, awkward_dir), RUN_AT
        )

    def test_rows_inserted_during_extract_are_deferred_to_next_extract(
        self, spark, url, monkeypatch
    ):
        increment = Increment("shop_stores", "opened_at")
        source = JdbcShopSource(spark, {"url": url})
        original_land = JdbcShopSource._land
        initial_count = source.extract([increment])["shop_stores"].count()

        def insert_store_then_land(*args):
            new_store_df = make_dataframe(
                spark,
                "shop_stores",
                [(5000, "Late", "Niš", "Serbia", at("2080-01-01 00:00"))],
            )
            self.insert(url, "shop_stores", new_store_df)
            return original_land(*args)

        with monkeypatch.context() as patch:
            patch.setattr(JdbcShopSource, "_land", insert_store_then_land)
            assert source.extract([increment])["shop_stores"].count() == initial_count
        assert (
            source.extract([replace(increment, since=at("2080-01-01 00:00"))])[
                "shop_stores"
            ].count()
            == 1
        )
