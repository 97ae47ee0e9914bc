"""Change log (CDC) processing and incremental maintenance of the current orders table.

Each stored row records the update it reflects, so applying batches is idempotent and
order-independent. ``merge`` applies the same logs to a whole warehouse.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, struct, when

from starmart.functions.amounts import coalesce_zero, round_to_cents
from starmart.functions.dates import DEFAULT_CALENDAR, Calendar
from starmart.operators.dedup import get_distinct_values, filter_non_empty, deduplicate
from starmart.operators.joins import lookup_join
from starmart.plans.star import StagedStar
from starmart.schemas import STAGING
from starmart.scratch import discarding_intermediates, materialize
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

ORDER_COLUMNS = STAGING["orders"].columns
CURRENT_ORDERS = "current_orders"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


def update_version() -> Column:
    """Return the sort key for a row's updates: change time, then ID, never arrival order."""
    return struct("changed_at", "update_id")


def get_latest_updates(updates: DataFrame, table: str = "orders") -> DataFrame:
    """Return the latest update for each key of a staging table, with its change time and ID."""
    key, *value_columns = STAGING[table].columns
    latest_update = F.max(struct("changed_at", "update_id", *value_columns)).alias(
        "latest"
    )
    return (
        filter_non_empty(updates, key)
        .groupBy(key)
        .agg(latest_update)
        .select(key, "latest.*")
    )


def apply_order_updates(staging: Staging, updates: DataFrame) -> Staging:
    """Return a view of staging with each order's latest update upserted into ``orders``."""
    latest_updates = get_latest_updates(updates).select(ORDER_COLUMNS)
    unchanged_orders = lookup_join(
        staging["orders"], latest_updates.select("order_id"), "order_id", "left_anti"
    )
    return ChainMap({"orders": unchanged_orders.unionByName(latest_updates)}, staging)


def filter_unapplied_updates(
    target: DataFrame, latest_updates: DataFrame, key: str, *target_columns: str
) -> DataFrame:
    """Return the latest updates not yet reflected in ``target``, joined to ``target_columns``."""
    # Semi-join first, so that a small batch is broadcast and the target table is only scanned.
    matched_rows = target.join(latest_updates, key, "left_semi")
    applied_version = when(isnotnull("update_id"), update_version()).alias("known")
    joined = latest_updates.join(
        matched_rows.select(key, applied_version, *target_columns), key, "left"
    )
    return joined.filter(isnull("known") | (update_version() > col("known"))).drop(
        "known"
    )


@discarding_intermediates()
def start_current_orders(layer: Layer, orders: DataFrame) -> None:
    """Publish ``current_orders`` with one row per staged order, overwriting any existing data."""
    initial_orders = deduplicate(
        filter_non_empty(orders, "order_id"), "order_id"
    ).withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
            "action": lit(KEPT),
        }
    )
    layer.write(CURRENT_ORDERS, initial_orders)
    layer.publish()


@discarding_intermediates()
def upsert_orders(layer: Layer, updates: DataFrame) -> None:
    """Upsert a change log batch into ``current_orders``.

    An update replaces the whole order unless a newer version is already stored. ``action`` records
    whether the order was kept, updated or inserted since the initial load.
    """
    latest_updates = materialize(get_latest_updates(updates))
    unapplied_updates = filter_unapplied_updates(
        layer[CURRENT_ORDERS], latest_updates, "order_id", "action"
    )
    action = when(col("action").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    layer.upsert(
        CURRENT_ORDERS, unapplied_updates.withColumn("action", action), ["order_id"]
    )
    layer.publish()


def compute_revenue_restatement(
    staging: Staging, updates: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute how merging the change log would restate each month's delivered revenue.

    Each order row is flagged as counting before the merge, after it or both, so the items are
    joined only once.
    """
    latest_updates = get_latest_updates(updates).select(ORDER_COLUMNS)
    updated_keys = get_distinct_values(updates, "order_id").withColumn(
        "replaced", lit(True)
    )
    staged_orders = lookup_join(
        staging["orders"], updated_keys, "order_id", "left"
    ).select(
        *ORDER_COLUMNS,
        lit(True).alias("counts_before"),
        isnull("replaced").alias("counts_after"),
    )
    updated_orders = latest_updates.withColumns(
        {"counts_before": lit(False), "counts_after": lit(True)}
    )
    star = StagedStar(
        ChainMap({"orders": staged_orders.unionByName(updated_orders)}, staging),
        calendar,
    )

    order_revenue = (
        star.sales(
            "year", "month", "order_id", "price", "counts_before", "counts_after"
        )
        .groupBy("year", "month", "order_id")
        .agg(
            F.sum(when(col("counts_before"), col("price"))).alias("before"),
            F.sum(when(col("counts_after"), col("price"))).alias("after"),
        )
    )
    before, after = col("before"), col("after")
    revenue_before = coalesce_zero(F.sum(before))
    revenue_after = coalesce_zero(F.sum(after))
    return (
        order_revenue.groupBy("year", "month")
        .agg(
            revenue_before.alias("revenue_before"),
            revenue_after.alias("revenue_after"),
            round_to_cents(revenue_after - revenue_before).alias("revenue_change"),
            count_if(before.isNull()).alias("orders_added"),
            count_if(after.isNull()).alias("orders_removed"),
            count_if(before != after).alias("orders_changed"),
        )
        .orderBy("year", "month")
    )
