"""Test the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from starmart.operators.joins import lookup_join
from starmart.plans.queries import fact_incremental_merge
from starmart.plans.star import StagedStar
from starmart.quality.queries import pending_fact_changes
from starmart.reports import queries
from starmart.sources.staging import ParquetExport
from starmart.sql_checks import get_sql
from tests.helpers import assert_same_rows, get_executed_plan, settings

SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, spread_out, how):
    key = when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 30_000, numPartitions=6).select(
        key, xxhash64("id").alias("value")
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("value").alias("least"))
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_star_uses_skew_joins_for_seller_and_product(spark, rough_export, spread_out):
    staging = ParquetExport(spark, rough_export)
    star = StagedStar({**staging, "order_items": staging["order_items"].repartition(8)})
    with settings(spark, SKEW_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "16"}):
        plan = get_executed_plan(star.sales("order_id", "price"))
    assert {"seller_id", "product_id"} <= set(re.findall(r"skew=true\) \[(\w+)", plan))


def test_revenue_prunes_columns_and_counts_orders_without_shuffle(
    spark, export, spread_out
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.monthly_revenue_yoy(spark, export))
    assert "EqualTo(order_status,delivered)" in plan
    for unused_column in (
        "order_approved_at",
        "shipping_limit_date",
        "customer_city",
        "payment",
    ):
        assert unused_column not in plan
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), ENSURE", plan)
    assert not [keys for keys in shuffle_keys if "order_id" in keys and "year" in keys]
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_pending_changes_match_sql_with_broadcast_disabled(spark, export, spread_out):
    changes = pending_fact_changes(spark, export).toArrow()
    assert_same_rows(changes, export, get_sql("pending_fact_changes"))


def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, export, spread_out
):
    plan = get_executed_plan(queries.top_sellers_per_state(spark, export))
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_merged_rows_are_flagged_before_natural_key_lookup(spark, data_dir):
    export_dir = str(data_dir / "sf0.001")
    merged_df = fact_incremental_merge(spark, export_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_keys_last_to_first = re.findall(
            r"Exchange hashpartitioning\((\w+)", get_executed_plan(merged_df)
        )
    assert shuffle_keys_last_to_first.index(
        "order_id"
    ) > shuffle_keys_last_to_first.index("customer_sk")
    assert_same_rows(merged_df.toArrow(), export_dir, get_sql("fact_incremental_merge"))
