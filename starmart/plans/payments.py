"""Payments and item amounts aggregated to one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, some, when

from starmart.functions.amounts import round_to_cents, sum_amount
from starmart.functions.parsing import parse
from starmart.operators.dedup import filter_non_empty, null_safe_max_by
from starmart.operators.joins import union_all


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the total paid, total installments and largest payment's type for each order id.

    Join this instead of the raw payments to avoid fanning out an order's items.
    """
    parsed_payments = payments.withColumn(
        "payment_value", parse("payment_value", "number")
    )
    return parsed_payments.groupBy("order_id").agg(
        sum_amount("payment_value").alias("total_payment_value"),
        F.sum(parse("payment_installments", "int")).alias("total_installments"),
        null_safe_max_by("payment_type", col("payment_value")).alias(
            "dominant_payment_type"
        ),
    )


def aggregate_item_totals(items: DataFrame) -> DataFrame:
    """Count the staged item rows and sum their parseable prices and freight for each order id."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_rows"),
        sum_amount(parse("price", "money")).alias("price_total"),
        sum_amount(parse("freight_value", "money")).alias("freight_total"),
    )


def compute_order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile the billed and paid amounts for each order id in either table.

    This aggregates a union once instead of joining, so it runs unchanged on two streams.
    """
    item_amounts = filter_non_empty(items, "order_id").select(
        "order_id",
        lit(True).alias("is_item"),
        parse("price", "money").alias("price"),
        parse("freight_value", "money").alias("freight"),
    )
    payment_amounts = filter_non_empty(payments, "order_id").select(
        "order_id",
        lit(False).alias("is_item"),
        parse("payment_value", "number").alias("amount"),
    )
    is_item = col("is_item")
    item_total = col("price") + col("freight")
    balances = (
        union_all([item_amounts, payment_amounts])
        .groupBy("order_id")
        .agg(
            count_if(is_item).alias("item_rows"),
            count_if(~is_item).alias("payment_rows"),
            sum_amount(coalesce(item_total, "price", "freight")).alias("billed"),
            sum_amount("amount").alias("paid"),
            some(item_total.isNull() & col("amount").isNull()).alias("incomplete"),
        )
        .withColumn("difference", round_to_cents(col("paid") - col("billed")))
    )
    outcome = (
        when(col("item_rows") == 0, "no_items")
        .when(col("payment_rows") == 0, "no_payments")
        .when(col("incomplete"), "incomplete")
        .when(col("difference") > 0, "overpaid")
        .when(col("difference") < 0, "underpaid")
        .otherwise("matched")
    )
    return balances.withColumn("outcome", outcome).drop("incomplete")
