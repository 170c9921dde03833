"""Tests for MERGE on warehouse tables."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemart.operators.batch import Batch
from lakemart.operators.merge import (
    MergeConflict,
    OnMatch,
    merge_into,
    find_duplicate_keys,
    replace_groups,
)
from lakemart.session import create_local_dataframe
from lakemart.storage.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.folders import at

TARGET = "k long, v string, loaded string"
SOURCE = "k long, v string"


@pytest.fixture
def stored(spark, warehouse):
    def create_target_table(rows: list[tuple], schema: str = TARGET):
        table = warehouse.table("raw.target")
        table.overwrite(create_local_dataframe(spark, rows, schema))
        return table

    return create_target_table


@pytest.mark.parametrize(
    ("batch", "expected"),
    [
        pytest.param(
            [(2, "B"), (3, "C")],
            [(1, "a", "old"), (2, "B", "old"), (3, "C", "new")],
            id="update and insert",
        ),
        pytest.param(
            [(1, None)], [(1, None, "old"), (2, "b", "old")], id="null overwrites"
        ),
        pytest.param(
            [(None, "n")],
            [(None, "n", "new"), (1, "a", "old"), (2, "b", "old")],
            id="null key inserts",
        ),
        pytest.param(
            [(3, "x"), (3, "y")],
            [(1, "a", "old"), (2, "b", "old"), (3, "x", "new"), (3, "y", "new")],
            id="unmatched repeats all insert",
        ),
    ],
)
def test_merge(spark, stored, batch, expected):
    table = stored([(1, "a", "old"), (2, "b", "old")])
    merge_into(
        table,
        create_local_dataframe(spark, batch, SOURCE),
        ["k"],
        defaults={"loaded": "new"},
    )
    assert to_sorted_rows(table.read()) == expected


def test_merge_updates_only_source_columns_and_never_matches_null_keys(spark, stored):
    table = stored(
        [(None, "a", "old"), (1, "a", "old"), (1, "b", None), (2, "c", "old")]
    )
    merge_into(
        table,
        create_local_dataframe(spark, [(None, "n"), (1, None), (3, "d")], SOURCE),
        ["k"],
        defaults={"loaded": "new"},
    )
    assert table.read().columns == ["k", "v", "loaded"]
    assert to_sorted_rows(table.read()) == [
        (None, "a", "old"),
        (None, "n", "new"),
        (1, None, None),
        (1, None, "old"),
        (2, "c", "old"),
        (3, "d", "new"),
    ]


def test_merge_on_all_columns_is_insert_only(spark, stored):
    table = stored([(1, "a")], SOURCE)
    merge_into(
        table, create_local_dataframe(spark, [(1, "a"), (1, "b")], SOURCE), ["k", "v"]
    )
    assert to_sorted_rows(table.read()) == [(1, "a"), (1, "b")]


def test_merge_conflict_raises_before_writing(spark, stored):
    table = stored([(1, "a", "old")])
    batch_df = create_local_dataframe(
        spark, [(1, "x"), (1, "x"), (2, "y"), (2, "z"), (3, "z")], SOURCE
    )
    with pytest.raises(MergeConflict):
        merge_into(table, batch_df, ["k"])
    assert (table.current().number, table.unused_paths()) == (1, [])
    assert to_sorted_rows(find_duplicate_keys(table.read(), batch_df, ["k"])) == [
        (1, 2, 1, "conflict"),
        (2, 2, 2, "double_insert"),
    ]


def test_empty_batch_writes_nothing(spark, stored):
    table = stored([(1, "a", "old")])
    assert merge_into(table, create_local_dataframe(spark, [], SOURCE), ["k"]) == 0
    assert table.current().number == 1


def test_empty_batch_commits_metadata_without_rewriting_files(spark, stored):
    table = stored([(1, "a", "old")])
    paths = table.current().paths
    merge_into(
        table, create_local_dataframe(spark, [], SOURCE), ["k"], notes={"batch_id": 4}
    )
    assert (table.current().paths, table.current().notes) == (paths, {"batch_id": 4})


def test_merge_rejects_unknown_source_column(spark, stored):
    with pytest.raises(ValueError, match="surprise"):
        merge_into(
            stored([]),
            create_local_dataframe(spark, [(1, "x")], "k long, surprise string"),
            ["k"],
        )


def test_merge_applies_only_newer_versions_and_treats_null_as_oldest(spark, stored):
    schema = "k long, version long, v string"
    table = stored(
        [(1, 5, "kept"), (2, 5, "kept"), (3, None, "lost"), (4, 5, "lost")], schema
    )
    batch_df = create_local_dataframe(
        spark, [(1, None, "new"), (2, 5, "new"), (3, 0, "new"), (4, 6, None)], schema
    )
    merge_into(table, batch_df, ["k"], on_match=OnMatch(if_newer=("version",)))
    assert to_sorted_rows(table.read()) == [
        (1, 5, "kept"),
        (2, 5, "kept"),
        (3, 0, "new"),
        (4, 6, None),
    ]


def test_additive_merge_sums_counts(spark, stored):
    table = stored([(1, 10), (2, 20)], "k long, n long")
    merge_into(
        table,
        create_local_dataframe(spark, [(2, 5), (3, 7)], "k long, n long"),
        ["k"],
        on_match=OnMatch(add=True),
    )
    assert to_sorted_rows(table.read()) == [(1, 10), (2, 25), (3, 7)]


def test_merge_matches_extreme_timestamp_keys(spark, stored):
    schema = "k timestamp, v string"
    timestamps = [at("0001-01-02 00:00"), at("9999-12-30 23:59:59.999999")]
    table = stored([(ts, "old") for ts in timestamps], schema)
    assert (
        merge_into(
            table,
            create_local_dataframe(spark, [(ts, "new") for ts in timestamps], schema),
            ["k"],
        )
        == 2
    )


def test_merge_rewrites_only_files_with_matches(spark, warehouse):
    table = warehouse.table("raw.target")
    original_files = set(
        table.overwrite(
            spark.range(0, 400, 1, 4).select(F.col("id").alias("k"), "id")
        ).inputFiles()
    )
    for key in (150, 399):
        merge_into(
            table, create_local_dataframe(spark, [(key, -1)], "k long, id long"), ["k"]
        )
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert to_sorted_rows(table.read()) == [
        (key, -1 if key in (150, 399) else key) for key in range(400)
    ]


@pytest.mark.parametrize("measured", [True, False])
def test_replace_groups_overwrites_or_deletes_entire_groups(spark, stored, measured):
    table = stored([(1, "a"), (1, "b"), (2, "c"), (3, "d")], SOURCE)
    group_keys = create_local_dataframe(spark, [(1,), (2,), (4,)], "k long")
    group_keys = Batch.in_place(group_keys, ["k"]) if measured else group_keys
    replace_groups(
        table,
        group_keys,
        ["k"],
        create_local_dataframe(spark, [(1, "z"), (4, "y")], SOURCE),
    )
    assert to_sorted_rows(table.read()) == [(1, "z"), (3, "d"), (4, "y")]


KEYED_ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from([None, "", "a"]),
        st.sampled_from([None, "x", "y"]),
    ),
    max_size=7,
)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(target=KEYED_ROWS, batch=KEYED_ROWS)
def test_composite_key_merge_matches_row_by_row_reference(spark, target, batch):
    schema = "a long, b string, v string"
    table = Warehouse.fresh(spark).table("raw.target")
    table.overwrite(create_local_dataframe(spark, target, schema))

    def find_matches(row: tuple, candidates: list[tuple]) -> list[tuple]:
        return [
            candidate
            for candidate in candidates
            if candidate[:2] == row[:2] and None not in row[:2]
        ]

    if any(len(find_matches(row, batch)) > 1 for row in target):
        with pytest.raises(MergeConflict):
            merge_into(table, create_local_dataframe(spark, batch, schema), ["a", "b"])
        expected = target
    else:
        matched_count = merge_into(
            table, create_local_dataframe(spark, batch, schema), ["a", "b"]
        )
        assert matched_count == sum(len(find_matches(row, batch)) for row in target)
        updated = [(find_matches(row, batch) or [row])[0] for row in target]
        expected = updated + [row for row in batch if not find_matches(row, target)]
    assert sorted(to_sorted_rows(table.read()), key=repr) == sorted(expected, key=repr)
