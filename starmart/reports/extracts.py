"""Denormalized extracts for dashboard tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starmart.plans.star import Star
from starmart.reports import measures

DASHBOARD_COLUMNS = [
    "order_id",
    "order_item_id",
    "date_actual",
    "year",
    "month",
    "is_weekend",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "product_id",
    "product_category_pt",
    "product_category_en",
    "seller_id",
    "seller_city",
    "seller_state",
    "order_status",
    "payment_type",
    "price",
    "freight_value",
    "total_value",
]

# Fact table columns, with natural keys so the sample is usable without the dimension tables.
SAMPLE_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "date_sk",
    "order_status",
    "payment_type",
    "price",
    "freight_value",
    "payment_value",
    "payment_installments",
    "total_value",
]


def dashboard_extract(star: Star) -> DataFrame:
    """Return all fact rows, of any status, with dashboard attributes from all six dimensions."""
    return star.sales(*DASHBOARD_COLUMNS, status=None)


def customer_sample(star: Star, share: float = 0.1) -> DataFrame:
    """Return all fact rows for a pseudorandom fraction (``share``) of customers.

    Sampling hashes the customer ID, so it is deterministic and keeps a customer's rows together.
    """
    normalized_hash = xxhash64("customer_unique_id") / 2.0**64 + 0.5
    return star.sales(*SAMPLE_COLUMNS, status=None).filter(normalized_hash < share)


def summarize_sample(sample: DataFrame) -> DataFrame:
    """Return the item count, order count and total price for each customer in a sample."""
    return sample.groupBy("customer_unique_id").agg(
        measures.items_sold("items_count"),
        measures.orders_count(),
        measures.revenue("price_total"),
    )
