"""Payment reports, covering orders of every status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, greatest, lit, when

from starmart.functions.amounts import (
    average,
    percent,
    integer_divide,
    round_to_cents,
    sum_amount,
)
from starmart.operators.ranking import add_running_totals
from starmart.plans.star import Star
from starmart.schemas import MONEY


def _deduplicate_by_order(star: Star, column: str) -> DataFrame:
    """Return one row per order, to avoid double-counting payment columns repeated on each item."""
    return star.sales("order_id", "payment_value", column, status=None).distinct()


def payment_method_mix(star: Star) -> DataFrame:
    """Return order count, amount paid and order share by the type of each order's largest payment."""
    method_totals = (
        _deduplicate_by_order(star, "payment_type")
        .groupBy("payment_type")
        .agg(
            count("*").alias("orders_count"),
            sum_amount("payment_value").alias("amount_paid"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per payment type.
    total_orders = F.sum("orders_count").over(Window.partitionBy())
    return method_totals.withColumn(
        "order_share_pct", percent("orders_count", total_orders)
    )


def installment_distribution(star: Star) -> DataFrame:
    """Return order count and average amount paid by total number of installments."""
    avg_paid = average(F.sum("payment_value"), count("payment_value"))
    return (
        _deduplicate_by_order(star, "payment_installments")
        .groupBy("payment_installments")
        .agg(count("*").alias("orders_count"), avg_paid.alias("avg_amount_paid"))
        .orderBy(asc_nulls_last("payment_installments"))
    )


def item_payment_allocation(star: Star) -> DataFrame:
    """Allocate each order's payment total across its fact rows as ``paid_share``.

    Unlike the repeated order totals, allocations are additive by product or seller. They are
    prorated by item value, or split evenly if no item has a positive value. Each is a difference of
    running totals truncated to cents, so an order's allocations sum to exactly the amount paid.
    """
    item_columns = ["order_item_id", "product_id", "seller_id", "total_value"]
    sales = star.sales("order_id", *item_columns, "payment_value", status=None)
    weights = {"worth": greatest("total_value", lit(0)), "items": lit(1)}
    cents = col("payment_value") * 100

    def allocate_by(weight: str) -> Column:
        cumulative = col(weight)
        total = col(f"{weight}_total")
        return integer_divide(cents * cumulative, total) - integer_divide(
            cents * (cumulative - weights[weight]), total
        )

    allocated_cents = when(col("worth_total") > 0, allocate_by("worth")).otherwise(
        allocate_by("items")
    )
    return add_running_totals(sales, ["order_id"], item_columns, **weights).select(
        "order_id",
        *item_columns,
        (round_to_cents(allocated_cents) / 100).cast(MONEY).alias("paid_share"),
    )
