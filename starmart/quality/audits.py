"""Post-load audits of stored data, dropped rows and anomalies."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    some,
    struct,
    when,
)

from starmart.functions import all_of
from starmart.functions.amounts import round_to_cents, sum_amount
from starmart.functions.dates import DEFAULT_CALENDAR, Calendar, seconds_between
from starmart.functions.parsing import is_non_empty, parse
from starmart.operators.constraints import aggregate_per_column
from starmart.operators.dedup import filter_non_empty
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.ranking import compute_exact_medians
from starmart.operators.skew import apply_with_skew_isolation
from starmart.plans.dimensions import get_member_keys
from starmart.plans.item_fact import CONTENT_COLUMNS, ITEM_NUMERIC_TYPES
from starmart.plans.orders import build_order_timelines
from starmart.plans.star import DELIVERED, Star, StoredStar
from starmart.schemas import DIMENSIONS, FACT, WAREHOUSE, natural_key, surrogate_key
from starmart.scratch import materialize
from starmart.session import map_concurrently
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

# Each rule is violated when its first timestamp is earlier than its second.
TIME_ORDER_RULES = {
    "approved_before_purchase": ("approved_at", "purchased_at"),
    "shipped_before_approval": ("shipped_at", "approved_at"),
    "delivered_before_shipping": ("delivered_at", "shipped_at"),
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table, largest first."""
    counts = union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return counts.orderBy(desc("row_count"), "table_name")


def count_table_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, nulls, empty strings and characters of each all-string table, largest first.

    These metrics detect a load that trims strings or conflates nulls with empty strings.
    """

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        columns = [col(column_name) for column_name in df.columns]
        metrics = {
            "null_cells": [count_if(column.isNull()) for column in columns],
            "empty_cells": [count_if(column == "") for column in columns],
            "characters": [
                coalesce(F.sum(length(column)), lit(0)) for column in columns
            ],
        }
        return df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            *(
                reduce(operator.add, exprs).alias(metric)
                for metric, exprs in metrics.items()
            ),
        )

    counts = union_all(summarize_table(name, df) for name, df in tables.items())
    return counts.orderBy(desc("row_count"), "table_name")


def reconciliation(staged_items: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row with the staged item count, the fact row count and their difference.

    The difference is net: dropped items raise it and duplicate orders lower it, possibly below 0.
    """
    counts = union_all(
        [
            staged_items.select(count("*").alias("staged")),
            fact.select(count("*").alias("loaded")),
        ]
    )
    return counts.select(
        F.sum("staged").alias("staging_rows"),
        F.sum("loaded").alias("warehouse_rows"),
        (F.sum("staged") - F.sum("loaded")).alias("rows_filtered"),
    )


def diff_facts(before: Star, after: Star) -> DataFrame:
    """Return the fact rows that differ between two stars, each with its net change in count."""
    signed_df = union_all(
        star.sales(*CONTENT_COLUMNS, status=None).withColumn("change", lit(change))
        for star, change in ((before, -1), (after, 1))
    )
    net_changes = signed_df.groupBy(CONTENT_COLUMNS).agg(
        F.sum("change").alias("row_change")
    )
    return net_changes.filter(col("row_change") != 0)


def diff_warehouse_builds(before: Layer, after: Layer) -> DataFrame:
    """Return each table's row counts in two warehouse builds, and the number added and removed.

    Rows are compared using natural keys, so reassigned surrogate keys do not count as changes.
    Duplicate rows are counted.
    """

    def get_changed_members(name: str) -> DataFrame:
        diff_df = _diff_table(name, before[name], after[name])
        return materialize(diff_df.filter((col("change") != 0) | _is_renumbered()))

    def summarize_changes(
        table: str, old_df: DataFrame, new_df: DataFrame, changes: DataFrame
    ) -> DataFrame:
        added, removed = (greatest(sign * col("change"), lit(0)) for sign in (1, -1))
        counts = union_all(
            [
                old_df.select(count("*").alias("rows_before")),
                new_df.select(count("*").alias("rows_after")),
                changes.select(
                    added.alias("rows_added"), removed.alias("rows_removed")
                ),
            ]
        )
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
        return counts.select(lit(table).alias("table_name"), *sums)

    # Compare the fact tables on the new build's surrogate keys, so neither needs string natural keys.
    old_fact = StoredStar(before).fact()
    new_fact = StoredStar(after).fact()
    remapped_fact, summaries = old_fact, []
    for name, changed_members in zip(
        DIMENSIONS, map_concurrently(after.spark, get_changed_members, DIMENSIONS)
    ):
        summaries.append(
            summarize_changes(name, before[name], after[name], changed_members)
        )
        remapped_fact = _remap_surrogate_keys(remapped_fact, name, changed_members)
    summaries.append(
        summarize_changes(
            FACT, old_fact, new_fact, _diff_table(FACT, remapped_fact, new_fact)
        )
    )
    return union_all(summaries)


def _diff_table(table: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row of two builds with its count ``change``, ``old_key`` and ``new_key``."""
    key, *content_columns = WAREHOUSE[table].columns
    signed_df = union_all(
        df.select(
            *content_columns, col(key).alias(key_alias), lit(change).alias("change")
        )
        for df, key_alias, change in ((old_df, "old_key", -1), (new_df, "new_key", 1))
    )
    return signed_df.groupBy(content_columns).agg(
        F.sum("change").alias("change"), *_old_and_new_key_aggregates()
    )


def _remap_surrogate_keys(
    fact: DataFrame, dimension: str, changed_members: DataFrame
) -> DataFrame:
    """Remap the fact's foreign keys to the new surrogate keys, negating those of deleted members."""
    key = surrogate_key(dimension)
    changed_keys = (
        changed_members.groupBy(natural_key(dimension))
        .agg(*_old_and_new_key_aggregates())
        .filter(_is_renumbered())
    )
    key_mapping = changed_keys.select(
        "old_key", coalesce("new_key", -col("old_key"))
    ).toDF(key, "new_key")
    joined_df = lookup_join(fact, key_mapping, key, "left")
    return joined_df.withColumn(key, coalesce("new_key", key)).drop("new_key")


def _old_and_new_key_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("old_key", "new_key")]


def _is_renumbered() -> Column:
    return ~col("old_key").eqNullSafe(col("new_key"))


def build_column_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the 1-based position, data type, row count and null count of every table column."""

    def profile_columns(table: str, df: DataFrame) -> DataFrame:
        metrics = {
            name: {
                "column_position": lit(position),
                "data_type": lit(data_type),
                "row_count": count("*"),
                "null_count": count_if(isnull(name)),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        }
        return aggregate_per_column(df, metrics).select(
            lit(table).alias("table_name"), "*"
        )

    return union_all(profile_columns(table, df) for table, df in tables.items())


def dropped_items(staging: Staging, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return the staged items that produce no fact row, each with the first check it fails."""
    items = lookup_join(
        staging["order_items"],
        _build_order_load_funnel(staging, calendar),
        "order_id",
        "left",
    )
    for dimension, key in (("dim_product", "product_id"), ("dim_seller", "seller_id")):
        member_keys = get_member_keys(staging, dimension).withColumn(
            f"in_{dimension}", lit(True)
        )
        items = lookup_join(items, member_keys, key, "left")

    is_parseable = all_of(
        parse(name, data_type).isNotNull()
        for name, data_type in ITEM_NUMERIC_TYPES.items()
    )
    reason = (
        when(isnull("has_customer"), "no_order")
        .when(~col("has_customer"), "no_customer")
        .when(isnull("in_dim_product"), "no_product")
        .when(isnull("in_dim_seller"), "no_seller")
        .when(~col("has_status"), "no_status")
        .when(~col("has_time"), "no_purchase_time")
        .when(~is_non_empty("price"), "no_price")
        .when(~is_non_empty("freight_value"), "no_freight")
        .when(~(col("has_date") & is_parseable), "fault")
    )
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        reason.alias("reason"),
    ).filter(isnotnull("reason"))


def _build_order_load_funnel(staging: Staging, calendar: Calendar) -> DataFrame:
    """Flag, per order id and check, whether any row passes that check and all preceding ones."""
    customers = (
        filter_non_empty(staging["customers"], "customer_unique_id")
        .select("customer_id")
        .distinct()
    )
    customers = customers.withColumn("found", lit(True))
    orders = lookup_join(staging["orders"], customers, "customer_id", "left")
    checks = {
        "has_customer": isnotnull("found"),
        "has_status": is_non_empty("order_status"),
        "has_time": is_non_empty("order_purchase_timestamp"),
        "has_date": calendar.covers(
            parse("order_purchase_timestamp", "date")
        ).eqNullSafe(True),
    }
    all_passed, aggregates = lit(True), []
    for name, condition in checks.items():
        all_passed &= condition
        aggregates.append(some(all_passed).alias(name))
    return orders.groupBy("order_id").agg(*aggregates)


def grain_warnings(star: Star) -> DataFrame:
    """Return the order items duplicated in the fact table, with the resulting excess revenue."""
    return (
        star.sales("order_id", "order_item_id", "order_status", "price", status=None)
        .groupBy("order_id", "order_item_id")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("order_status").alias("statuses"),
            sum_amount("price").alias("price_total"),
            round_to_cents(F.sum("price") - F.max("price")).alias("excess_price"),
        )
        .filter(col("fact_rows") > 1)
    )


def price_outliers(star: Star, factor: int = 3, min_rows: int = 5) -> DataFrame:
    """Return fact rows priced more than ``factor`` times above or below their product's median."""
    product_key = star.key("dim_product")
    seller_key = star.key("dim_seller")
    columns = ["order_id", "order_item_id", product_key, seller_key, "price"]
    sales = materialize(star.sales(*columns, status=None))
    price, median = col("price"), col("median")
    medians = apply_with_skew_isolation(
        sales,
        product_key,
        lambda df, hot: compute_exact_medians(df, [product_key], "price", hot),
    )
    valid_medians = medians.filter((col("value_count") >= min_rows) & (median > 0))
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    outliers = lookup_join(sales, valid_medians, product_key).filter(
        direction.isNotNull()
    )
    return star.describe(outliers, "product_id", "seller_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        median.cast("decimal(11,3)").alias("median_price"),
        direction.alias("direction"),
    )


def timeline_anomalies(staging: Staging) -> DataFrame:
    """Return one row per order and violated rule for inconsistent statuses and timestamps."""

    def build_anomaly(rule: str, is_violated: Column, seconds: Column) -> Column:
        return when(
            is_violated, struct(lit(rule).alias("rule"), seconds.alias("seconds_early"))
        )

    anomalies = [
        build_anomaly(
            rule, col(event) < col(previous), seconds_between(event, previous)
        )
        for rule, (event, previous) in TIME_ORDER_RULES.items()
    ]
    is_delivered = col("order_status").eqNullSafe(DELIVERED)
    has_delivery_date = isnotnull("delivered_at")
    null_seconds = lit(None).cast("bigint")
    anomalies.append(
        build_anomaly(
            "delivered_without_date", is_delivered & ~has_delivery_date, null_seconds
        )
    )
    anomalies.append(
        build_anomaly(
            "date_without_delivered", has_delivery_date & ~is_delivered, null_seconds
        )
    )
    timelines = build_order_timelines(staging["orders"])
    return timelines.select("order_id", inline(array(*anomalies))).filter(
        isnotnull("rule")
    )
