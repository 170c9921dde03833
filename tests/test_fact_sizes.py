"""Tests for the shuffle and output sizes of the order fact build."""

from __future__ import annotations

from lakemart.plans.star import StarSchema
from lakemart.storage.scratch import materialize
from tests.compare import settings, stage_metric


def test_surrogate_keys_are_not_shuffled_with_order_lines(spark, warehouse):
    line_count = 50_000
    ids = spark.range(line_count)
    relations = {
        f"dim_{name}s": ids.selectExpr(
            f"id AS {name}_id", f"xxhash64(string(id)) AS {name}_key"
        )
        for name in ("customer", "product", "store")
    }
    relations["stg_orders"] = ids.selectExpr(
        *(f"id AS {name}_id" for name in ("order", "customer", "store")),
        "timestamp_seconds(1780000000 + id * 60) AS order_date",
        "'paid' AS status",
    )
    relations["stg_order_items"] = ids.selectExpr(
        *(f"id AS {name}_id" for name in ("order_item", "order", "product")),
        "2L AS quantity",
        "CAST(9.5 AS decimal(18,2)) AS unit_price",
    )
    materialized = {name: materialize(relation) for name, relation in relations.items()}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stage_metric(spark, "shuffleWriteBytes") as shuffle_bytes:
            facts = StarSchema(spark).store(warehouse, "fct_orders", materialized)
    for name in ("customer", "product", "store"):
        facts = facts.join(materialized[f"dim_{name}s"], [f"{name}_id", f"{name}_key"])
    assert facts.filter("sales_amount = 19").count() == line_count
    assert 0 < max(shuffle_bytes) < 32 * line_count


def test_increasing_ids_and_timestamps_are_encoded_compactly(spark, warehouse):
    df = spark.range(100_000).selectExpr(
        "id * 100 + pmod(hash(id), 100) AS k", "timestamp_seconds(id * 7) AS at"
    )
    with stage_metric(spark, "outputBytes") as output_bytes:
        stored_df = warehouse.table("raw.rising").overwrite(df)
    assert stored_df.exceptAll(df).isEmpty() and stored_df.count() == 100_000
    assert 0 < sum(output_bytes) < 3 * 100_000
