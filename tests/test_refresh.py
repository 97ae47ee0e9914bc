"""Test the warehouse refresh against hand-calculated results. Invalid records are synthetic."""

from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from starmart.functions.dates import Calendar
from starmart.plans.refresh import (
    draft_warehouse,
    register_warehouse,
    refresh_warehouse,
)
from starmart.plans.star import StagedStar, StoredStar
from starmart.plans.validation import find_key_violations
from starmart.quality import audits
from starmart.reports.revenue import monthly_revenue_yoy
from starmart.reports.sellers import top_sellers_per_state
from starmart.schemas import FACT, WAREHOUSE
from starmart.sources.catalog import read_database_tables
from starmart.sources.layer import Layer, open_output_layer
from starmart.sources.staging import ParquetExport
from tests import sample_shop
from tests.helpers import get_executed_plan, collect_sorted_rows


def format_rows(df, *columns):
    """Format each row as a space-separated string, preserving row order."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    ]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Publish a warehouse from the sample shop data and return its root path."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert refresh_warehouse(
        Layer(spark, warehouse_dir), sample_shop.staging(spark)
    ).published
    return warehouse_dir


@pytest.fixture
def warehouse(spark, root):
    return Layer(spark, root)


def test_tables_match_declared_schemas(warehouse):
    for name, table in WAREHOUSE.items():
        expected_dtypes = [(field.name, field.type) for field in table.fields]
        assert warehouse[name].dtypes[: len(expected_dtypes)] == expected_dtypes


def test_dimensions_contain_expected_rows(warehouse):
    assert collect_sorted_rows(warehouse["dim_customer"]) == [
        (1, "u1", "são bento", "SP", "01001"),
        (2, "u2", "vila nova", "MG", "30000"),
    ]
    assert collect_sorted_rows(warehouse["dim_product"]) == [
        (1, "p1", "livros", "books", 500, 20, 5, 15, 1),
        (2, "p2", "jogos", None, None, 20, 5, 15, 2),
        (3, "p3", None, None, None, None, None, None, None),
    ]
    assert collect_sorted_rows(warehouse["dim_order_status"]) == [
        (1, "canceled"),
        (2, "delivered"),
    ]
    payment_types = ["bank_slip", "credit_card", "voucher"]
    assert collect_sorted_rows(warehouse["dim_payment_type"]) == list(
        enumerate(payment_types, 1)
    )


def test_items_have_order_payment_totals_and_type_of_largest_payment(warehouse):
    columns = ["order_id", "order_item_id", "date_sk", "price", "total_value"]
    columns += ["payment_value", "payment_installments", "payment_type"]
    assert sorted(format_rows(StoredStar(warehouse).sales(*columns, status=None))) == [
        "o1 1 20160110 100.00 110.00 215.00 5 credit_card",
        "o1 2 20160110 100.00 105.00 215.00 5 credit_card",
        "o2 1 20180115 150.00 150.00 225.50 3 bank_slip",
        "o2 2 20180115 74.50 75.50 225.50 3 bank_slip",
        "o3 1 20170201 0.00 2.00 - - voucher",
        "o4 1 20180228 30.00 33.00 - - -",
        "o5 1 20180120 999.00 1008.00 1008.00 1 -",
    ]


def test_every_item_is_loaded_or_dropped_with_a_reason(spark, warehouse):
    staging = sample_shop.staging(spark)
    assert collect_sorted_rows(
        audits.reconciliation(staging["order_items"], warehouse[FACT])
    ) == [(12, 7, 5)]
    assert collect_sorted_rows(
        audits.dropped_items(staging), "order_id", "order_item_id", "reason"
    ) == [
        ("o1", "3", "no_product"),
        ("o1", "4", "no_price"),
        ("o1", "5", "no_freight"),
        ("o6", "1", "no_customer"),
        ("o7", "1", "no_purchase_time"),
    ]


def test_yoy_revenue_compares_same_month_of_latest_prior_year_with_data(warehouse):
    assert format_rows(monthly_revenue_yoy(StoredStar(warehouse))) == [
        "2016 1 January 200.00 2 1 - -",
        "2017 2 February 0.00 1 1 - -",
        "2018 1 January 224.50 2 1 200.00 12.3",
        "2018 2 February 30.00 1 1 0.00 -",
    ]


def test_sellers_rank_by_delivered_revenue_then_id(warehouse):
    assert format_rows(top_sellers_per_state(StoredStar(warehouse))) == [
        "SP 1 s3 serra azul 150.00 1 1",
        "SP 2 s1 são bento 100.00 1 1",
        "SP 3 s2 campo largo 100.00 1 1",
    ]


def test_duplicate_order_fans_out_items_and_triggers_grain_warnings(spark):
    staging = sample_shop.staging(spark, orders=sample_shop.RECORDS["orders"][:1])
    warnings = collect_sorted_rows(audits.grain_warnings(StagedStar(staging)))
    assert warnings == [
        ("o1", item, 2, 1, Decimal(200), Decimal(100)) for item in (1, 2)
    ]


def test_invalid_batch_is_rejected_with_all_violations(spark, root):
    version = Layer(spark, root).version
    long_id = "o" * 51
    invalid_staging = sample_shop.staging(
        spark,
        customers=["c5,u3,1,vila,SPX"],
        orders=[
            "o8,c1,delivered,2019-01-01,,,,",
            "o9,c1,a status that is far too long,2018-02-30,,,,",
            f"{long_id},c1,delivered,2018-01-01,,,,",
        ],
        order_items=[
            "o8,1,p1,s1,,1,1",
            "o9,1,p1,s1,,1,1",
            f"{long_id},1,p1,s1,,1,1",
            'o1,"",p1,s1,,1,1',
            "o1,6,p1,s1,,1e2,free",
            "o1,7,p1,s1,,99999999.99,1.00",
        ],
        order_payments=[
            "o4,1,voucher,32767,99999999",
            "o4,2,voucher,1,1",
            "o0,1,voucher,x,y",
        ],
        products=["p1,livros,,,,,,,", "p4,,,,,12.0,,,", '"",,,,,junk,,,'],
        sellers=["s1,01001,são bento,SP", "s6,,,SPX"],
        category_translation=["livros,volumes", "unused,a", "unused,b"],
    )
    result = refresh_warehouse(Layer(spark, root), invalid_staging)
    assert list(map(str, result.faults)) == [
        "category_translation.product_category_name: 1 repeated",
        "dim_customer.customer_state: 1 overlong",
        "dim_order_status.order_status: 1 overlong",
        "dim_seller.seller_state: 1 overlong",
        "fact_order_items.date_sk: 1 outside_calendar",
        "fact_order_items.date_sk: 1 unreadable",
        "fact_order_items.freight_value: 1 unreadable",
        "fact_order_items.order_id: 1 overlong",
        "fact_order_items.order_item_id: 1 missing",
        "fact_order_items.payment_installments: 1 overflow",
        "fact_order_items.payment_value: 1 overflow",
        "fact_order_items.price: 1 unreadable",
        "fact_order_items.total_value: 1 overflow",
        "order_payments.payment_installments: 1 unreadable",
        "order_payments.payment_value: 1 unreadable",
        "products.product_id: 1 repeated",
        "products.product_weight_g: 1 unreadable",
        "sellers.seller_id: 1 repeated",
    ]
    assert not result.published
    assert Layer(spark, root).version == version
    assert Layer(spark, root)[FACT].count() == 7


def test_detects_key_violations_in_written_tables(warehouse):
    warehouse.append("dim_seller", warehouse["dim_seller"].filter("seller_sk = 2"))
    warehouse.write("dim_product", warehouse["dim_product"].filter("product_sk <> 1"))
    assert list(map(str, find_key_violations(warehouse, list(WAREHOUSE)))) == [
        "dim_seller.seller_id: 1 repeated",
        "dim_seller.seller_sk: 1 repeated",
        "fact_order_items.product_sk: 1 unknown_reference",
    ]


def test_interrupted_refresh_is_not_published_and_rerun_yields_same_keys(
    spark, root, spread_out
):
    def interrupt(table):
        raise KeyboardInterrupt

    before = Layer(spark, root)
    with pytest.raises(KeyboardInterrupt):
        updated_staging = sample_shop.staging(spark, sellers=["s0,,,"])
        refresh_warehouse(Layer(spark, root), updated_staging, on_written=interrupt)
    assert Layer(spark, root).tables == before.tables

    refresh_warehouse(Layer(spark, root), sample_shop.staging(spark))
    after = Layer(spark, root)
    assert after.version == before.version + 1
    assert all(
        collect_sorted_rows(after[name]) == collect_sorted_rows(before[name])
        for name in WAREHOUSE
    )


def test_single_dimension_load_preserves_others_and_fails_if_fact_exists(
    spark, root, tmp_path
):
    staging = sample_shop.staging(spark)
    for name in ("dim_payment_type", "dim_seller"):
        refresh_warehouse(Layer(spark, str(tmp_path)), staging, tables=[name])
    assert list(Layer(spark, str(tmp_path))) == ["dim_payment_type", "dim_seller"]
    with pytest.raises(ValueError, match="holds a fact"):
        refresh_warehouse(Layer(spark, root), staging, tables=["dim_seller"])


def test_catalog_exposes_only_published_builds(spark, tmp_path):
    register_warehouse(Layer(spark, str(tmp_path)), "shop")
    assert spark.sql("SELECT * FROM shop.fact_order_items").collect() == []
    for sellers in ([], ["s6,,,SPX"]):
        refresh_warehouse(
            Layer(spark, str(tmp_path)), sample_shop.staging(spark, sellers=sellers)
        )
    inventory = collect_sorted_rows(
        audits.build_column_inventory(read_database_tables(spark, "shop"))
    )
    assert [row[:4] for row in inventory] == sorted(
        (name, field.name, position, field.type)
        for name, table in WAREHOUSE.items()
        for position, field in enumerate(table.fields, 1)
    )
    counts = {row[:2]: row[4:] for row in inventory}
    assert counts["dim_seller", "seller_state"] == (5, 1)
    assert counts[FACT, "payment_type_sk"] == (7, 2)


def test_stored_fact_supports_month_partition_pruning_and_seller_pushdown(
    spark, export, spread_out
):
    warehouse = draft_warehouse(open_output_layer(spark), ParquetExport(spark, export))
    fact_df = warehouse[FACT]
    assert collect_sorted_rows(fact_df, "order_item_fact_sk") == [
        (key + 1,) for key in range(fact_df.count())
    ]
    for path in fact_df.inputFiles():
        seller_keys = (
            pq.ParquetFile(urlparse(path).path).read(["seller_sk"])[0].to_pylist()
        )
        assert seller_keys == sorted(seller_keys)

    march_df = StoredStar(
        warehouse, Calendar(date(2018, 3, 1), date(2018, 3, 31))
    ).fact()
    files = march_df.select(input_file_name()).distinct().collect()
    assert files and all("purchase_month=201803" in path for (path,) in files)
    assert "PartitionFilters: [isnotnull(purchase_month" in get_executed_plan(march_df)
    assert "EqualTo(seller_sk,7)" in get_executed_plan(fact_df.filter("seller_sk = 7"))
