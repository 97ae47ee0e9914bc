"""Test that table writes, upserts and diffs avoid unnecessary I/O and shuffles."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5

from starmart.operators import dedup
from starmart.plans.refresh import draft_warehouse
from starmart.quality.audits import diff_warehouse_builds
from starmart.schemas import FACT
from starmart.sources.layer import Layer
from tests import sample_shop
from tests.helpers import get_executed_plan, collect_sorted_rows, settings, create_df


def test_diff_of_rekeyed_facts_avoids_shuffle_on_natural_keys(spark, tmp_path):
    duplicate_item = "o3,1,p1,s5,,0.00,2.00"
    removed_item = "o3,7,p0,s1,,1,1"
    added_item = "o3,7,a0,s1,,1,1"
    old_staging = sample_shop.staging(
        spark,
        products=["p0,,,,,,,,"],
        order_items=[duplicate_item, duplicate_item, removed_item],
    )
    # Product a0 reuses p0's surrogate key, and all other products and customers get new keys.
    new_staging = sample_shop.staging(
        spark,
        products=["a0,,,,,,,,", "a1,,,,,,,,"],
        customers=["c0,u0,,,"],
        order_items=[added_item],
    )
    before = draft_warehouse(Layer(spark, f"{tmp_path}/old"), old_staging)
    after = draft_warehouse(Layer(spark, f"{tmp_path}/new"), new_staging)
    diff_df = diff_warehouse_builds(before, after)
    assert collect_sorted_rows(diff_df) == [
        ("dim_customer", 2, 3, 1, 0),
        ("dim_date", 1096, 1096, 0, 0),
        ("dim_order_status", 2, 2, 0, 0),
        ("dim_payment_type", 3, 3, 0, 0),
        ("dim_product", 4, 5, 2, 1),
        ("dim_seller", 5, 5, 0, 0),
        (FACT, 10, 8, 1, 3),
    ]
    assert not re.search(
        r"hashpartitioning\(order_id.*customer_unique_id", get_executed_plan(diff_df)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_shuffles_unchanged_rows_only_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast
):
    layer = Layer(spark, str(tmp_path))
    plans = []
    original_store = Layer._store
    layer.write("numbers", spark.range(1000).withColumn("value", lit(0)))

    def store_spy(self, name, df, layout):
        plans.append(get_executed_plan(df))
        return original_store(self, name, df, layout)

    monkeypatch.setattr(Layer, "_store", store_spy)
    if not broadcast:
        monkeypatch.setattr("starmart.sources.layer.BROADCAST_WORDS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        layer.upsert(
            "numbers", spark.range(0, 1000, 7).withColumn("value", lit(1)), ["id"]
        )
    assert collect_sorted_rows(layer["numbers"]) == [
        (key, int(key % 7 == 0)) for key in range(1000)
    ]
    assert ("ShuffleQueryStage" not in plans[-1]) == broadcast


def test_stored_ids_are_compressed_below_raw_size(spark, tmp_path):
    ids_df = spark.range(20_000).select(md5(col("id").cast("string")).alias("id"))
    Layer(spark, str(tmp_path)).write("ids", ids_df)
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 20_000 * 24
    )


def test_deduplicate_keeps_first_row_for_unique_and_duplicate_keys(spark):
    rows = [
        ("a", 2),
        ("a", 1),
        ("b", None),
        ("c", 3),
        ("c", 3),
        (None, 5),
        (None, None),
    ]
    deduplicated_df = dedup.deduplicate(
        create_df(spark, rows, "key string, value int"), "key"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
        (None, 5),
    ]
