"""Steps that filter staged rows and parse their string columns into typed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from starmart.functions.amounts import round_to_cents
from starmart.functions.parsing import empty_to_null, parse
from starmart.operators.dedup import get_distinct_values, filter_non_empty
from starmart.operators.ranking import number_rows
from starmart.plans import item_fact, orders, places
from starmart.plans.star import DELIVERED
from starmart.schemas import STAGING
from starmart.sources.staging import tuned_export


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return geolocation points that have a zip prefix, using the warehouse column names."""
    return places.select_geolocation_points(tuned_export(spark, folder)["geolocation"])


def all_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Union the cities and states of customers, sellers and geolocation points."""
    return places.union_addresses(tuned_export(spark, folder))


def identified_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer rows with a non-empty ``customer_unique_id``."""
    return filter_non_empty(
        tuned_export(spark, folder)["customers"], "customer_unique_id"
    )


def priced_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items that have both a price and a freight value."""
    return filter_non_empty(
        tuned_export(spark, folder)["order_items"], "price", "freight_value"
    )


def delivered_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered order rows, which count towards revenue."""
    return tuned_export(spark, folder)["orders"].filter(
        col("order_status") == DELIVERED
    )


def located_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return seller rows with a non-null state for ranking. An empty string counts as a state."""
    return tuned_export(spark, folder)["sellers"].filter(isnotnull("seller_state"))


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product row's category, converting empty strings to null."""
    category = empty_to_null("product_category_name").alias("product_category_pt")
    return tuned_export(spark, folder)["products"].select("product_id", category)


def categories_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product category names to be translated."""
    return get_distinct_values(
        tuned_export(spark, folder)["products"], "product_category_name"
    )


def chosen_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staged customers to one row per customer ID."""
    return orders.deduplicate_customers(tuned_export(spark, folder)["customers"])


def numbered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each order ID a gap-free surrogate key, for tools that can't join on strings."""
    order_ids_df = get_distinct_values(
        tuned_export(spark, folder)["orders"], "order_id"
    )
    return number_rows(order_ids_df, "order_sk", ["order_id"])


def payment_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parse payments into their declared types. Blank or malformed values become null."""
    fields = STAGING["order_payments"].fields
    parsed_columns = {
        field.name: parse(field.name, field.reads_as)
        for field in fields
        if field.reads_as
    }
    return tuned_export(spark, folder)["order_payments"].withColumns(parsed_columns)


def rounded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's amount rounded to the nearest cent."""
    amount = round_to_cents("payment_value").alias("amount")
    return payment_values(spark, folder).select("order_id", "payment_type", amount)


def item_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid items with their total value: price plus freight, or null on overflow."""
    items_df = item_fact.parse_valid_items(tuned_export(spark, folder)["order_items"])
    return items_df.drop("product_id", "seller_id")
