"""Test reports and reloads against hand-calculated results for the sample shop."""

from datetime import datetime
from decimal import Decimal

from starmart.plans.staging_load import load_landed_files, load_tables
from starmart.plans.star import StagedStar
from starmart.reports import fulfilment, payments, products
from starmart.schemas import LANDED_FILES_SCHEMA, STAGING
from starmart.sources.layer import Layer
from tests import sample_shop
from tests.helpers import collect_sorted_rows, create_df


def test_revenue_bridge_splits_change_into_assortment_volume_and_price(spark):
    items = ["o3,2,p1,s1,,40,0", "o3,3,p4,s1,,7,0", "o4,2,p5,s1,,11,0"]
    extra_books = ["p4,livros,,,,,,,", "p5,livros,,,,,,,"]
    staging = sample_shop.staging(spark, order_items=items, products=extra_books)
    books_df = products.revenue_bridge(StagedStar(staging)).filter(
        "category = 'books' AND year = 2018"
    )
    # p1 went from two items averaging 20 to one at 150, p4 stopped selling and p5 is new.
    assert collect_sorted_rows(books_df) == [("books", 2018, 47, 11, -7, -20, 130, 161)]


def test_payment_allocation_is_proportional_to_item_value_and_sums_exactly(spark):
    items = ["o4,2,p1,s1,,33,0", "o4,3,p1,s1,,33,0"]
    payment_records = ["o4,1,voucher,1,100"]
    star = StagedStar(
        sample_shop.staging(spark, order_items=items, order_payments=payment_records)
    )
    allocation_df = payments.item_payment_allocation(star).filter(
        "order_id IN ('o1', 'o3', 'o4')"
    )
    shares = [
        share
        for *_, share in collect_sorted_rows(
            allocation_df, "order_id", "order_item_id", "paid_share"
        )
    ]
    assert shares == [110, 105, None, *map(Decimal, ["33.33", "33.33", "33.34"])]


def test_median_stage_times_exclude_negative_durations(spark):
    orders = [
        "a,c1,x,2018-05-01 10:00:00,2018-05-01 10:10:59,2018-05-02 10:10:59,2018-05-01,",
        "b,c1,x,2018-05-31 23:00:00,2018-05-31 23:15:00,,2018-06-09,",
    ]
    stage_times_df = fulfilment.fulfilment_stage_times(
        sample_shop.staging(spark, orders=orders)
    )
    assert collect_sorted_rows(stage_times_df) == [
        (2018, 5, "approval", 2, 12.5),
        (2018, 5, "handling", 1, 1440),
    ]


def test_shipment_deadline_is_earliest_shipping_limit(spark):
    orders = ["a,c1,x,,,2018-05-03 12:00:00,,", "b,c1,x,,,2018-05-03,,", "c,c1,x,,,,,"]
    items = [
        "a,1,p1,s1,2018-05-09,1,1",
        "a,2,p1,s1,2018-05-02,1,1",
        "a,3,p1,s2,2018-05-09,1,1",
    ]
    items += ["b,1,p1,s1,2018-05-03,1,1", "c,1,p1,s1,2018-05-01,1,1"]
    staging = sample_shop.staging(spark, orders=orders, order_items=items)
    actual = collect_sorted_rows(fulfilment.seller_shipping_deadlines(staging))
    assert actual == [("s1", 2, 1, 50, 36), ("s2", 1, 0, 0, None)]


def test_reload_replaces_all_existing_layer_data(spark, tmp_path):
    root = str(tmp_path)
    staging = sample_shop.staging(spark)
    Layer(spark, root).publish_table("stray", staging["orders"])
    for _ in range(2):
        load_tables(Layer(spark, root), {"orders": staging["orders"]})
    assert (
        set(Layer(spark, root)) == set(STAGING)
        and Layer(spark, root)["orders"].count() == 7
    )

    landed_files = [(1, datetime(2018, 1, 1), "sellers", "h\ns1,,,\n")]
    files_df = create_df(spark, landed_files, LANDED_FILES_SCHEMA)
    for _ in range(2):
        load_landed_files(Layer(spark, root), files_df)
    assert [Layer(spark, root)[name].count() for name in ("orders", "sellers")] == [
        0,
        1,
    ]
