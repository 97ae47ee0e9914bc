"""Tests for merging batches into a refreshed warehouse. Invalid records are synthetic."""

from datetime import date, datetime

import pytest

from starmart.plans import merge
from starmart.plans.item_fact import CONTENT_COLUMNS
from starmart.plans.merge import Batch, merge_batch
from starmart.plans.product_changes import build_category_history
from starmart.plans.refresh import refresh_warehouse
from starmart.plans.star import StagedStar, StoredStar
from starmart.plans.validation import find_key_violations
from starmart.quality.audits import dropped_items
from starmart.reports.revenue import monthly_revenue_yoy
from starmart.schemas import FACT, PRODUCT_UPDATES_SCHEMA, WAREHOUSE
from starmart.sources.layer import Layer
from tests import sample_shop
from tests.helpers import get_executed_plan, collect_sorted_rows, create_df


def create_product_updates_df(spark, *changes):
    """Build product updates from (update ID, day in January 2018, product, category, weight)."""
    rows = [
        (
            update_id,
            datetime(2018, 1, day),
            1,
            product,
            category,
            *[None] * 3,
            weight,
            *[None] * 3,
        )
        for update_id, day, product, category, weight in changes
    ]
    return create_df(spark, rows, PRODUCT_UPDATES_SCHEMA)


@pytest.fixture
def staging(spark):
    items = [
        "late,1,p1,s1,,5.00,1.00",
        "o3,2,p8,s1,,8.00,1.00",
        "o8,1,p8,s1,,9.00,1.00",
    ]
    return sample_shop.staging(
        spark, order_items=items, orders=["o8,c8,delivered,2018-03-01,,,,"]
    )


@pytest.fixture
def warehouse(spark, tmp_path, staging):
    assert refresh_warehouse(Layer(spark, str(tmp_path)), staging).published
    return Layer(spark, str(tmp_path))


def test_order_updates_rewrite_only_affected_fact_rows_and_files(
    spark, staging, warehouse
):
    columns = [
        "order_id",
        "order_item_id",
        "date_sk",
        "order_status",
        "order_item_fact_sk",
    ]

    def read_fact_rows():
        return collect_sorted_rows(
            StoredStar(Layer(spark, warehouse.root)).sales(*columns, status=None)
        )

    def get_partition_files(month):
        return {
            path for path in warehouse[FACT].inputFiles() if f"month={month}" in path
        }

    unchanged_rows = [row for row in read_fact_rows() if row[0] in ("o2", "o3", "o5")]
    january_files = get_partition_files(201801)
    updates_df = sample_shop.create_order_updates_df(
        spark,
        (1, 5, "o1,c1,returned,2016-02-01,,,,"),
        (2, 5, "o4,c3,delivered,,,,,"),
        (3, 5, "late,c1,delivered,2018-12-31,,,,"),
    )
    merge_batch(warehouse, staging, Batch("first", order_updates=updates_df))
    merged_rows = read_fact_rows()
    assert merged_rows == [
        ("late", 1, 20181231, "delivered", 10),
        ("o1", 1, 20160201, "returned", 8),
        ("o1", 2, 20160201, "returned", 9),
        *unchanged_rows,
    ]
    assert january_files and get_partition_files(201801) == january_files
    assert "Anti" not in get_executed_plan(monthly_revenue_yoy(StoredStar(warehouse)))
    expected_statuses = list(enumerate(["canceled", "delivered", "returned"], 1))
    assert collect_sorted_rows(warehouse["dim_order_status"]) == expected_statuses

    stale_df = sample_shop.create_order_updates_df(
        spark, (4, 1, "o4,c3,shipped,2018-02-28,,,,")
    )
    merge_batch(
        warehouse, staging, Batch("again", order_updates=updates_df.union(stale_df))
    )
    assert read_fact_rows() == merged_rows
    assert find_key_violations(warehouse, list(WAREHOUSE)) == []


def test_invalid_batch_logs_violations_and_leaves_warehouse_unchanged(
    spark, staging, warehouse
):
    status = "returned_after_delivery"
    updates = [
        (1, 5, f"o4,c3,{status},2018-02-28,,,,"),
        (2, 5, "o5,c3,canceled,2019-01-20,,,,"),
    ]
    before = Layer(spark, warehouse.root)
    batch = Batch(
        "bad", order_updates=sample_shop.create_order_updates_df(spark, *updates)
    )
    assert not merge_batch(warehouse, staging, batch).published
    assert collect_sorted_rows(
        merge.open_rejects_layer(warehouse)[merge.MERGE_VIOLATIONS].drop("record")
    ) == [
        ("bad", "dim_order_status", status, "order_status", "overlong", status),
        ("bad", FACT, "o5", "date_sk", "outside_calendar", "20190120"),
        ("bad", "orders", "o4", "order_status", "overlong", status),
    ]
    assert not merge_batch(warehouse, staging, Batch("nothing")).published
    assert Layer(spark, warehouse.root).tables == before.tables


def test_combined_merge_matches_full_reload_and_preserves_keys(
    spark, staging, warehouse
):
    customers = ["c0,u2,1,nova,RJ", "c8,u0,2,vila,BA", "c3,u1,3,x,SP"]
    orders = ["late,c8,new,2018-04-01,,,,"]
    products = [
        (2, 9, "p1", "jogos", "7"),
        (3, 1, "p1", "old", None),
        (4, 1, "p8", None, None),
    ]
    batch = Batch(
        "all",
        customers=sample_shop.create_staging_df(spark, "customers", customers),
        orders=sample_shop.create_staging_df(spark, "orders", orders),
        product_updates=create_product_updates_df(
            spark, *products, (5, 20, "p1", "livros", "1.5")
        ),
    )
    old_fact_rows = set(collect_sorted_rows(warehouse[FACT]))
    old_customers_df = warehouse["dim_customer"]
    for _ in range(2):
        assert merge_batch(Layer(spark, warehouse.root), staging, batch).published

    merged = Layer(spark, warehouse.root)
    updated_staging = sample_shop.staging(
        spark, customers=customers, products=["p8,,,,,,,,"]
    )
    reloaded = {
        **updated_staging,
        **{name: staging[name] for name in ("orders", "order_items")},
    }
    reloaded["orders"] = reloaded["orders"].union(batch.orders)
    stars = (StoredStar(merged), StagedStar(reloaded))
    columns = [*CONTENT_COLUMNS, "customer_city"]
    actual, expected = (
        collect_sorted_rows(star.sales(*columns, status=None)) for star in stars
    )
    assert actual == expected and old_fact_rows < set(collect_sorted_rows(merged[FACT]))
    customer_changes_df = merge.get_dimension_changes(
        old_customers_df, merged["dim_customer"], "dim_customer"
    )
    assert collect_sorted_rows(
        customer_changes_df,
        "customer_sk",
        "customer_unique_id",
        "customer_city",
        "action",
    ) == [
        (1, "u1", "são bento", "kept"),
        (2, "u2", "nova", "updated"),
        (3, "u0", "vila", "inserted"),
    ]
    assert collect_sorted_rows(merged["dim_product"])[0][:5] == (
        1,
        "p1",
        "jogos",
        None,
        7,
    )
    rejected_df = merge.open_rejects_layer(merged)[merge.REJECTED_PRODUCTS]
    assert collect_sorted_rows(rejected_df, "update_id", "reason") == [
        (5, "product_weight_g unreadable")
    ]


def test_staging_reports_include_merged_products(spark, staging, warehouse):
    def get_drop_reasons():
        dropped_df = dropped_items(merge.get_merged_staging(warehouse, staging))
        return collect_sorted_rows(dropped_df, "order_id", "reason")

    assert ("o3", "no_product") in get_drop_reasons()
    for change in [
        (1, 1, "p8", "livros", "1"),
        (2, 2, "p8", "jogos", "2"),
        (3, 1, "p1", "x", "3"),
    ]:
        batch = Batch(
            "products", product_updates=create_product_updates_df(spark, change)
        )
        assert merge_batch(warehouse, staging, batch).published

    assert ("o3", "no_product") not in get_drop_reasons()
    products_df = merge.get_merged_staging(warehouse, staging)["products"]
    expected = [("p1", "x"), ("p2", "jogos"), ("p3", ""), ("p8", "jogos")]
    assert (
        collect_sorted_rows(products_df, "product_id", "product_category_name")
        == expected
    )


def test_customer_upsert_preserves_keys_and_uses_address_of_lowest_id(spark, tmp_path):
    initial = ["c5,u2,1,old,SP", "c6,u4,2,same,SP", "c7,u5,3,stays,SP"]
    incoming = [
        "c1,u2,1,,SP",
        "c2,u4,2,same,SP",
        "c8,u5,9,loses,RJ",
        "c9,u3,4,b,MG",
        ",u1,5,a,MG",
    ]
    staging = {"customers": sample_shop.create_staging_df(spark, "customers", initial)}
    layer = Layer(spark, str(tmp_path))
    refresh_warehouse(layer, staging, tables=["dim_customer"])
    initial_df = layer["dim_customer"]
    for batch_name in ("second", "sent again"):
        merge_batch(
            layer,
            staging,
            Batch(
                batch_name, sample_shop.create_staging_df(spark, "customers", incoming)
            ),
        )
        changes_df = merge.get_dimension_changes(
            initial_df, layer["dim_customer"], "dim_customer"
        )
        assert collect_sorted_rows(changes_df.drop("start_sk")) == [
            (1, "u2", None, "SP", "1", "updated"),
            (2, "u4", "same", "SP", "2", "kept"),
            (3, "u5", "stays", "SP", "3", "kept"),
            (4, "u1", "a", "MG", "5", "inserted"),
            (5, "u3", "b", "MG", "4", "inserted"),
        ]


def test_category_periods_begin_the_day_after_a_change_and_have_no_gaps(spark):
    changes = [
        (1, 3, "p1", "lost", None),
        (2, 3, "p1", "jogos", None),
        (3, 5, "p1", "jogos", "9"),
    ]
    updates_df = create_product_updates_df(
        spark, *changes, (4, 7, "p1", "", None), (5, 9, "p1", "rejected", "x")
    )
    history_df = build_category_history(sample_shop.staging(spark), updates_df).filter(
        "product_id = 'p1'"
    )
    assert collect_sorted_rows(history_df.drop("product_id")) == [
        ("books", None, date(2018, 1, 4)),
        ("jogos", date(2018, 1, 4), date(2018, 1, 8)),
        ("unknown", date(2018, 1, 8), None),
    ]
