"""Order-grain tables, whose totals can be summed safely, and the customer address history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from starmart.functions.dates import days_between, epoch_seconds
from starmart.functions.parsing import empty_to_null, parse
from starmart.operators.dedup import (
    filter_non_empty,
    get_first_row_per_key,
    deduplicate,
)
from starmart.operators.joins import lookup_join
from starmart.operators.sequences import build_scd2_history
from starmart.plans.payments import aggregate_item_totals, aggregate_payments
from starmart.sources.staging import Staging

# Order lifecycle timestamps, mapped to their staging columns.
TIMESTAMP_COLUMNS = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "shipped_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}

LOWEST_SCORE = 1
HIGHEST_LOW_SCORE = 2
HIGHEST_SCORE = 5


def build_order_timelines(orders: DataFrame) -> DataFrame:
    """Return one row per order with its ``customer_id``, status and five lifecycle timestamps."""
    return get_first_row_per_key(
        filter_non_empty(orders, "order_id"), "order_id"
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        *(
            parse(source_column, "time").alias(name)
            for name, source_column in TIMESTAMP_COLUMNS.items()
        ),
    )


def find_late_orders(orders: DataFrame) -> DataFrame:
    """Return the ids of ``build_order_timelines`` orders delivered after their estimated date."""
    estimated_at, delivered_at = (
        parse(TIMESTAMP_COLUMNS[name], "time")
        for name in ("estimated_at", "delivered_at")
    )
    deduplicated = deduplicate(filter_non_empty(orders, "order_id"), "order_id")
    return deduplicated.filter(days_between(estimated_at, delivered_at) > 0).select(
        "order_id"
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per ``customer_id``, with the unique customer id and the order's address."""
    return get_first_row_per_key(customers, "customer_id")


def with_customer_attributes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each order's unique customer id, state and zip prefix; null where blank or unmatched."""
    columns = ["customer_unique_id", "customer_state", "customer_zip_code_prefix"]
    customer_attributes = deduplicate_customers(customers).select(
        "customer_id", *(empty_to_null(name).alias(name) for name in columns)
    )
    return lookup_join(orders, customer_attributes, "customer_id", "left")


def fact_orders(staging: Staging) -> DataFrame:
    """Build the order-grain fact. Unlike in the item fact, duplicates never fan out the joins."""
    totals = (
        build_order_timelines(staging["orders"])
        .join(aggregate_item_totals(staging["order_items"]), "order_id", "left")
        .join(aggregate_payments(staging["order_payments"]), "order_id", "left")
    )
    return with_customer_attributes(totals, staging["customers"]).select(
        "order_id",
        "order_status",
        "customer_unique_id",
        "customer_state",
        "customer_zip_code_prefix",
        *TIMESTAMP_COLUMNS,
        coalesce("item_rows", lit(0)).alias("item_rows"),
        "price_total",
        "freight_total",
        col("total_payment_value").alias("paid_total"),
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the staged reviews that have an order id and a score from 1 to 5."""
    has_valid_score = parse("review_score", "smallint").between(
        LOWEST_SCORE, HIGHEST_SCORE
    )
    return filter_non_empty(reviews, "order_id").filter(has_valid_score)


def _get_latest_per_order(reviews: DataFrame) -> DataFrame:
    """Return each order's last answered review. Missing or unparseable timestamps rank last."""
    age = -epoch_seconds(parse("review_answer_timestamp", "time"))
    reviews_with_age = reviews.select(age.alias("age"), "*")
    latest = get_first_row_per_key(
        reviews_with_age, "order_id", review_count=count("*")
    )
    return latest.withColumn("review_score", parse("review_score", "smallint"))


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's latest valid review and its count of distinct valid reviews."""
    return _get_latest_per_order(filter_valid_reviews(reviews).distinct()).select(
        "order_id",
        "review_id",
        "review_score",
        "review_comment_message",
        parse("review_answer_timestamp", "time").alias("answered_at"),
        "review_count",
    )


def get_latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the same scores as ``get_latest_reviews``.

    The long text columns can't affect the scores, so they aren't read.
    """
    columns = ["review_id", "order_id", "review_score", "review_answer_timestamp"]
    return _get_latest_per_order(filter_valid_reviews(reviews).select(columns)).select(
        "order_id", "review_score"
    )


def address_history(staging: Staging) -> DataFrame:
    """Build each customer's SCD Type 2 address history, which ``dim_customer`` doesn't retain.

    A new version starts at every order whose address differs from the previous order's.
    """
    orders = build_order_timelines(staging["orders"]).filter(isnotnull("purchased_at"))
    customer_orders = lookup_join(
        orders, deduplicate_customers(staging["customers"]), "customer_id"
    )
    history = build_scd2_history(
        filter_non_empty(customer_orders, "customer_unique_id"),
        key="customer_unique_id",
        time="purchased_at",
        tie_break="order_id",
        tracked=["customer_zip_code_prefix", "customer_city", "customer_state"],
    )
    return history.withColumnRenamed("events", "orders_count")
