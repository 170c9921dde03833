"""Tests for stored tables, the watermark control table and scratch storage."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemart.session import (
    TUNING_DEFAULTS,
    collect_concurrent_results,
    create_local_dataframe,
    apply_default_settings,
)
from lakemart.storage.marks import (
    format_watermark,
    parse_file_date_mark,
    parse_id_mark,
    parse_time_mark,
)
from lakemart.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    materialize_with_cleanup,
)
from lakemart.storage.table import ConcurrentWriteError, MissingTableError
from lakemart.storage.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.folders import at

NOW = at("2027-01-05 00:00")


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_unwritten_table_reads_empty_with_schema_and_raises_without(warehouse):
    assert warehouse.raw("shop_orders").read().count() == 0
    with pytest.raises(MissingTableError):
        warehouse.table("raw.unknown").read()


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, warehouse):
    table = warehouse.table("raw.numbers")
    original_df = table.overwrite(spark.range(3))
    updated_df = table.overwrite(original_df.withColumn("id", F.col("id") + 10))
    assert to_sorted_rows(original_df) == [(0,), (1,), (2,)]
    assert (
        to_sorted_rows(updated_df)
        == to_sorted_rows(warehouse.table("raw.numbers").read())
        == [(10,), (11,), (12,)]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.overwrite(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert to_sorted_rows(warehouse.table("raw.numbers").read()) == [(0,), (1,), (2,)]


def test_write_from_stale_version_raises_and_commits_nothing(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.overwrite(spark.range(1))
    base_version = table.current()
    warehouse.table("raw.numbers").append(spark.range(5, 6))
    with pytest.raises(ConcurrentWriteError):
        table.replace(base_version, spark.range(100))
    assert to_sorted_rows(table.read()) == [(0,), (5,)]


def test_append_rejects_mismatched_columns(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1).toDF("other"))


def test_metadata_is_committed_with_rows_and_persists_across_writes(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.append(spark.range(1), {"batch_id": 7})
    table.append(spark.range(1))
    assert warehouse.table("raw.numbers").current().notes == {"batch_id": 7}


def test_latest_version_is_resolved_from_any_earlier_version(spark, warehouse):
    writer = warehouse.table("raw.numbers")
    readers = []
    writer.overwrite(spark.range(1))
    for version in range(2, 20):
        writer.annotate({"number": version})
        readers.append(warehouse.table("raw.numbers"))
        assert readers[-1].current().number == version
    assert {reader.current().notes["number"] for reader in readers} == {19}


def test_small_appends_are_auto_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("lakemart.storage.table.GATHER_EVERY", 3)
    table = warehouse.table("raw.numbers")
    for i in range(6):
        assert to_sorted_rows(table.append(spark.range(i, i + 1), {"batch_id": i})) == [
            (i,)
        ]
    assert to_sorted_rows(table.read()) == [(i,) for i in range(6)]
    assert (len(table.current().paths), table.current().notes) == (2, {"batch_id": 5})


def test_compaction_preserves_rows_and_reports_unused_paths_without_deleting_them(
    spark, warehouse
):
    table = warehouse.table("raw.numbers")
    for start in (0, 1):
        table.append(spark.range(start, 20, 2))
    old_files = get_input_files(table.read())
    table.compact("id")
    assert to_sorted_rows(table.read()) == [(i,) for i in range(20)]
    assert {Path(path) for path in table.unused_paths()} == {
        file.parent for file in old_files
    }
    assert all(file.exists() for file in old_files)


@pytest.mark.parametrize(
    ("parse", "text", "mark"),
    [
        (parse_time_mark, "2026-12-01 09:41:07+00:00", at("2026-12-01 09:41:07")),
        (parse_time_mark, "2026-12-01T10:41:07.25+01:00", at("2026-12-01 09:41:07.25")),
        (parse_time_mark, "2026-12-01", at("2026-12-01 00:00")),
        (parse_time_mark, "2026-02-30", None),
        (parse_time_mark, "20261201", None),
        (parse_time_mark, "NaT", None),
        (parse_id_mark, "3141000007", 3141000007),
        (parse_id_mark, "9" * 19, None),
        (parse_id_mark, "nan", None),
        (parse_file_date_mark, "20261101", "20261101"),
        (parse_file_date_mark, "final", None),
    ],
)
def test_watermark_parsers_return_typed_value_or_none(parse, text, mark):
    assert parse(text) == mark


def test_format_watermark_includes_microseconds_only_when_nonzero():
    assert format_watermark(at("2026-12-01 09:41:07")) == "2026-12-01 09:41:07+00:00"
    assert (
        format_watermark(at("2026-12-01 09:41:07.5"))
        == "2026-12-01 09:41:07.500000+00:00"
    )


def test_watermark_is_monotonic_and_compares_ids_numerically(warehouse):
    advance_watermark = partial(
        warehouse.marks.advance, "raw.order_items", parse_id_mark
    )
    assert [advance_watermark(watermark, NOW) for watermark in (9, 10, 10, 9)] == [
        True,
        True,
        False,
        False,
    ]
    assert to_sorted_rows(warehouse.marks.read()) == [("raw.order_items", "10", NOW)]


def test_concurrent_control_table_writes_preserve_all_watermarks(spark, warehouse):
    def advance_watermark(feed_index: int) -> bool:
        return Warehouse(spark, warehouse.root).marks.advance(
            f"feed{feed_index}", parse_id_mark, feed_index, NOW
        )

    assert all(
        collect_concurrent_results(
            spark, (partial(advance_watermark, i) for i in range(4))
        )
    )
    assert to_sorted_rows(warehouse.marks.read()) == [
        (f"feed{i}", str(i), NOW) for i in range(4)
    ]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = collect_concurrent_results(
            spark, [lambda: get_input_files(materialize(spark.range(3)))]
        )
        assert scoped_files and all(
            file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialized_result_survives_cleanup_of_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id * 2 AS id")

    assert to_sorted_rows(materialize_with_cleanup(spark, compute)) == [
        (0,),
        (2,),
        (4,),
    ]
    assert not any(file.exists() for file in get_input_files(intermediate_dfs[0]))


def test_tuning_defaults_respect_session_overrides_and_persist_for_lazy_evaluation(
    spark,
):
    session, (overridden_key, default_key, *_) = spark.newSession(), TUNING_DEFAULTS
    session.conf.set(overridden_key, "false")
    apply_default_settings(session)
    assert (session.conf.get(overridden_key), session.conf.get(default_key)) == (
        "false",
        TUNING_DEFAULTS[default_key],
    )


def test_concurrent_actions_all_finish_before_error_is_raised(spark, warehouse):
    table = warehouse.table("raw.numbers")
    with pytest.raises(ZeroDivisionError):
        collect_concurrent_results(
            spark,
            [
                lambda: 1 / 0,
                lambda: table.overwrite(
                    create_local_dataframe(spark, [(1,)], "id long")
                ),
            ],
        )
    assert to_sorted_rows(table.read()) == [(1,)]
