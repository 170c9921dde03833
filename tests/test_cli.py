"""End-to-end CLI tests, from an empty warehouse to validated marts."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from lakemart import cli
from lakemart.analytics.sql import MONTHLY_SALES_SQL
from lakemart.plans.star import MODELS, read_stored_models
from lakemart.registry import get_jobs
from lakemart.sources.tables import read_table
from tests.compare import to_sorted_rows, assert_same_rows, run_sql
from tests.folders import at, make_dataframe


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test SparkSession and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main(args), capsys.readouterr().out)


def test_adopt_ingest_build_check_show_and_compact(run, warehouse, awkward_dir):
    warehouse_args = ("--warehouse", warehouse.root)
    data_args = ("--data", awkward_dir)
    assert run("adopt", *warehouse_args, *data_args)[0] == 0
    exit_code, ingest_output = run(
        "ingest", *warehouse_args, *data_args, "--task", "database"
    )
    assert exit_code == 0 and "raw.stores" in ingest_output

    assert (
        run(
            "build",
            *warehouse_args,
            "--model",
            "dim_date",
            "--first-day",
            "2027-01-01",
            "--last-day",
            "2027-01-31",
        )[0]
        == 0
    )
    assert read_stored_models(warehouse)["dim_date"].count() == 31
    exit_code, check_output = run("check", *warehouse_args, "--suite", "staging")
    assert exit_code == 1 and "accepted_values" in check_output
    assert (
        warehouse.table("checks.history")
        .read()
        .filter("checked_at IS NOT NULL")
        .count()
        == 57
    )

    assert run("compact", *warehouse_args, "raw.orders", "order_id")[1].startswith(
        warehouse.path("raw.orders")
    )
    assert (
        "20270102" in run("show", *warehouse_args, "marts.dim_date", "--rows", "2")[1]
    )
    assert (
        "20270131"
        in run(
            "sql",
            *warehouse_args,
            "SELECT max(date_key), (SELECT count(*) FROM stg_orders) FROM dim_date",
        )[1]
    )


def test_refresh_exits_nonzero_on_failed_check_but_keeps_tables(
    run, warehouse, empty_dir, awkward_dir
):
    assert run("refresh", "--warehouse", warehouse.root, "--data", empty_dir)[0] == 0
    assert run("refresh", "--warehouse", warehouse.root, "--data", awkward_dir)[0] == 1
    # Without a watermark, the load reads the old campaign files with invalid budgets and rejects the batch.
    has_rows = {
        name: not df.isEmpty() for name, df in read_stored_models(warehouse).items()
    }
    assert has_rows == {name: name != "dim_campaigns" for name in MODELS}


def test_reconcile_fails_until_repaired_then_report_matches_source(
    run, warehouse, awkward_dir
):
    common_args = ("--warehouse", warehouse.root, "--data", awkward_dir)
    run("ingest", *common_args, "--task", "database")
    watermarks = to_sorted_rows(warehouse.marks.read())
    exit_code, reconcile_output = run("reconcile", *common_args)
    assert exit_code == 1 and "missing" in reconcile_output
    assert [
        run("reconcile", *common_args, *flags)[0] for flags in (["--repair"], [])
    ] == [0, 0]
    assert to_sorted_rows(warehouse.marks.read()) == watermarks

    assert run("report", "sales_by_month", "--warehouse", warehouse.root)[0] == 0
    report = warehouse.table("reports.sales_by_month").read()
    assert_same_rows(
        to_sorted_rows(report), to_sorted_rows(run_sql(awkward_dir, MONTHLY_SALES_SQL))
    )


def test_reports_and_streams_respect_calendar_range(
    spark, run, warehouse, awkward_dir, tmp_path
):
    warehouse_args = ("--warehouse", warehouse.root)
    args_2027 = (
        *warehouse_args,
        "--first-day",
        "2027-01-01",
        "--last-day",
        "2027-12-31",
    )
    run("ingest", *warehouse_args, "--data", awkward_dir, "--task", "database")
    read_table(spark, awkward_dir, "shop_order_items").write.parquet(
        str(tmp_path / "shop_order_items")
    )
    assert run("report", "sales_by_month", *args_2027)[0] == 0
    assert run("stream", "line_facts", *args_2027, "--landing", str(tmp_path))[0] == 0
    facts = warehouse.table("live.line_facts").read()
    assert to_sorted_rows(facts.select("date_key").distinct()) == [(20270101,)]
    monthly_sales = (
        warehouse.table("reports.sales_by_month").read().filter("order_count > 0")
    )
    assert to_sorted_rows(monthly_sales.select("year", "month")) == [(2027, 1)]


def test_stream_resumes_from_checkpoint(spark, run, warehouse, tmp_path):
    for status in ("paid", "shipped"):
        extract = make_dataframe(
            spark,
            "order_extracts",
            [(1, 1, 1, None, status, None, at("2026-12-23 00:00"))] * 2,
        )
        extract.write.mode("append").parquet(str(tmp_path / "order_extracts"))
        assert (
            run(
                "stream",
                "order_versions",
                "--warehouse",
                warehouse.root,
                "--landing",
                str(tmp_path),
            )[0]
            == 0
        )
    assert to_sorted_rows(
        warehouse.table("live.order_versions").read().select("status")
    ) == [("paid",), ("shipped",)]


def test_failed_task_fails_the_command(run, warehouse, tmp_path):
    assert (
        run(
            "ingest",
            "--warehouse",
            warehouse.root,
            "--data",
            str(tmp_path),
            "--task",
            "locations",
        )[0]
        == 1
    )


def test_missing_table_is_reported_in_one_line(run, warehouse, caplog):
    assert run("show", "--warehouse", warehouse.root, "marts.nothing") == (1, "")
    assert "marts/nothing has not been written yet" in caplog.text


def test_jobs_are_listed_and_run_by_name(spark, run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("jobs")[1].splitlines()] == sorted(
        get_jobs()
    )
    assert (
        run(
            "run",
            "table_preview",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_job_overwrites_table_in_target_warehouse(
    run, warehouse, awkward_dir, empty_dir
):
    for data_dir, expected_count in ((awkward_dir, 60), (empty_dir, 0)):
        assert (
            run(
                "run",
                "dim_customers",
                "--data",
                data_dir,
                "--warehouse",
                warehouse.root,
            )[0]
            == 0
        )
        assert read_stored_models(warehouse)["dim_customers"].count() == expected_count


def test_documented_jobs_match_cli_listing(run):
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    cli_jobs = [tuple(line.split(maxsplit=1)) for line in run("jobs")[1].splitlines()]
    assert (
        sorted(re.findall(r"^\| `(\w+)` \| (.*) \|$", jobs_doc, re.MULTILINE))
        == cli_jobs
    )
