"""Test that merges filter source tables to the rows a batch needs without shuffling them."""

import pytest

from starmart.operators import joins
from starmart.plans import merge, orders
from tests import sample_shop
from tests.helpers import get_executed_plan, collect_sorted_rows, create_df


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_semi_and_anti_joins_are_exact_at_any_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    keys = [(key,) for key in [0, *range(300), None]]
    left_df = create_df(spark, keys, "key int")
    right_df = create_df(spark, [*keys[:61], (None,)], "key int")
    assert (
        collect_sorted_rows(joins.bloom_semi_join(left_df, right_df, "key"))
        == keys[:61]
    )
    assert (
        collect_sorted_rows(joins.bloom_anti_join(left_df, right_df, "key"))
        == keys[61:]
    )


def test_items_are_filtered_to_large_batch_without_shuffle(spark, spread_out):
    staging = sample_shop.staging(spark)
    batch_df = staging["orders"].filter("order_id = 'o2'")
    items_df = merge._filter_to_related_rows({**staging, "orders": batch_df})[
        "order_items"
    ]
    assert collect_sorted_rows(items_df, "order_id", "order_item_id") == [
        ("o2", "1"),
        ("o2", "2"),
    ]
    assert "hashpartitioning(order_id" not in get_executed_plan(items_df)


def test_duplicate_order_is_late_only_if_deduplicated_row_is_late(spark):
    late = "2018-01-03 00:00:00,2018-01-02"
    on_time = "2018-01-02 23:00:00,2018-01-02"
    records = [f"o1,c1,a,,,,{late}", f"o2,c1,a,,,,{on_time}", f"o2,c1,b,,,,{late}"]
    records += [
        f"o3,c1,a,,,,{late}",
        f"o3,c1,b,,,,{late}",
        "o4,c1,a,,,,,",
        f",c1,a,,,,{late}",
    ]
    assert collect_sorted_rows(
        orders.find_late_orders(sample_shop.create_staging_df(spark, "orders", records))
    ) == [
        ("o1",),
        ("o3",),
    ]
