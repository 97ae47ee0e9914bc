"""Join steps that build the fact table from staged items and join it back to its dimensions."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import lookup_join
from starmart.plans import dimensions, item_fact
from starmart.plans.payments import aggregate_payments
from starmart.plans.refresh import draft_warehouse, write_dimensions
from starmart.plans.star import StoredStar
from starmart.sources.layer import open_output_layer
from starmart.sources.staging import tuned_export


def _select_items(staging: tuned_export, *columns: str) -> DataFrame:
    return staging["order_items"].select("order_id", "order_item_id", *columns)


def _with_dimension_key(
    rows: DataFrame, staging: tuned_export, dimension: str
) -> DataFrame:
    warehouse = open_output_layer(rows.sparkSession)
    write_dimensions(warehouse, staging, names=[dimension])
    return item_fact.with_surrogate_keys(rows, warehouse, dimension)


def translated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's Portuguese and English category, keeping untranslated products."""
    products_df = dimensions.build_members(tuned_export(spark, folder), "dim_product")
    return products_df.select(
        "product_id", "product_category_pt", "product_category_en"
    )


def items_with_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Join items to orders and customers. Orphans are dropped and duplicate keys fan out."""
    staging = tuned_export(spark, folder)
    headers_df = item_fact.build_order_headers(staging["orders"], staging["customers"])
    return lookup_join(_select_items(staging), headers_df, "order_id")


def items_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Left join items to their order's payment totals, preserving the item row count."""
    staging = tuned_export(spark, folder)
    return lookup_join(
        _select_items(staging),
        aggregate_payments(staging["order_payments"]),
        "order_id",
        "left",
    )


def items_with_seller_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add the seller surrogate key to items, dropping those with no matching seller."""
    staging = tuned_export(spark, folder)
    return _with_dimension_key(
        _select_items(staging, "seller_id"), staging, "dim_seller"
    )


def payments_with_type_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add the payment type surrogate key. Payments without a type are kept with a null key."""
    staging = tuned_export(spark, folder)
    return _with_dimension_key(staging["order_payments"], staging, "dim_payment_type")


def described_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored fact's delivered rows to the dimensions used by the standard reports."""
    star = StoredStar(
        draft_warehouse(open_output_layer(spark), tuned_export(spark, folder))
    )
    return star.sales(
        "order_id", "year", "month_name", "seller_id", "seller_state", "price"
    )
