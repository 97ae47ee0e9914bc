"""Entry points for the load jobs, each run on a folder of Parquet exports.

Loads write their tables to the layer at ``output``, or by default to a new one in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
)

from starmart.functions.amounts import sum_amount
from starmart.functions.dates import epoch_seconds
from starmart.functions.parsing import parse
from starmart.operators.joins import lookup_join
from starmart.plans import incremental, merge, orders, places
from starmart.plans.item_fact import CONTENT_COLUMNS
from starmart.plans.payments import aggregate_payments
from starmart.plans.refresh import draft_warehouse, refresh_warehouse
from starmart.plans.staging_load import load_landed_files
from starmart.plans.star import StagedStar, StoredStar
from starmart.quality.audits import count_table_rows
from starmart.schemas import DIMENSIONS, FACT, WAREHOUSE
from starmart.scratch import materialize
from starmart.sources.layer import Layer, open_output_layer
from starmart.sources.staging import Staging, tuned_export


def csv_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the landed CSV files into staging, and return the records that were loaded."""
    files = tuned_export(spark, folder).landed_files()
    return load_landed_files(open_output_layer(spark, output), files)


def warehouse_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the warehouse, and return each table's row count and whether it was published."""
    result = refresh_warehouse(
        open_output_layer(spark, output), tuned_export(spark, folder)
    )
    return count_table_rows(result.warehouse).withColumn(
        "published", lit(result.published)
    )


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count that each warehouse table would have (a dry run), largest first."""
    star = StagedStar.from_export(spark, folder)
    dimension_tables = {name: star.dimension(name) for name in DIMENSIONS}
    return count_table_rows(
        {**dimension_tables, FACT: star.sales("order_id", status=None)}
    )


def _refresh_dimension(
    spark: SparkSession, folder: str, output: str | None, name: str
) -> DataFrame:
    """Replace one dimension in a layer with no fact table, and publish it if it is valid."""
    return _initialize_dimension(
        open_output_layer(spark, output), tuned_export(spark, folder), name
    )


def dim_customer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load one row per unique customer, with an address and a surrogate key."""
    return _refresh_dimension(spark, folder, output, "dim_customer")


def dim_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load one row per product, with parsed sizes, both category names and a surrogate key."""
    return _refresh_dimension(spark, folder, output, "dim_product")


def dim_seller(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load one row per seller, with an address and a surrogate key."""
    return _refresh_dimension(spark, folder, output, "dim_seller")


def dim_order_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the order statuses, with surrogate keys assigned in alphabetical order."""
    return _refresh_dimension(spark, folder, output, "dim_order_status")


def dim_payment_type(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the payment types, with surrogate keys assigned in alphabetical order."""
    return _refresh_dimension(spark, folder, output, "dim_payment_type")


def order_payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's total paid, total installments and dominant payment type."""
    return aggregate_payments(tuned_export(spark, folder)["order_payments"])


def fact_order_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the warehouse, and return the fact with its dimensions' natural keys."""
    result = refresh_warehouse(
        open_output_layer(spark, output), tuned_export(spark, folder)
    )
    natural_keys = [
        "customer_unique_id",
        "product_id",
        "seller_id",
        "order_status",
        "payment_type",
    ]
    return StoredStar(result.warehouse).sales(
        *WAREHOUSE[FACT].columns, *natural_keys, status=None
    )


def fact_layout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the fact partitioned by month and sorted by seller, and summarize each month.

    The copy overwrites an earlier one even with violations, so ``output`` must not be the warehouse.
    """
    warehouse = draft_warehouse(
        open_output_layer(spark, output), tuned_export(spark, folder)
    )
    warehouse.publish()
    columns = ["year", "month", "date_sk", "seller_sk", "price", "freight_value"]
    return (
        StoredStar(warehouse)
        .sales(*columns, status=None)
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            F.min("date_sk").alias("first_date_sk"),
            F.max("date_sk").alias("last_date_sk"),
            count_distinct("seller_sk").alias("sellers"),
            sum_amount("price").alias("price_total"),
            sum_amount("freight_value").alias("freight_total"),
        )
    )


def fact_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the order-grain fact."""
    df = orders.fact_orders(tuned_export(spark, folder))
    return open_output_layer(spark, output).publish_table("fact_orders", df)


def dim_geolocation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one position, city and state per zip prefix."""
    df = places.build_dim_geolocation(tuned_export(spark, folder)["geolocation"])
    return open_output_layer(spark, output).publish_table("dim_geolocation", df)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each spelling of a city to its standard spelling."""
    return places.city_name_variants(tuned_export(spark, folder))


def order_latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest valid review."""
    return orders.get_latest_reviews(tuned_export(spark, folder)["order_reviews"])


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's addresses with their validity periods."""
    return orders.address_history(tuned_export(spark, folder))


def orders_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the orders, then upsert the change log in two batches split at the median export time."""
    export = tuned_export(spark, folder)
    layer = open_output_layer(spark, output)
    incremental.start_current_orders(layer, export["orders"])
    updates = export.order_updates()
    exported_at = epoch_seconds("exported_at")
    cutoff = updates.select(percentile_approx(exported_at, 0.5, 100)).first()[0] or 0
    for batch_filter in (exported_at <= cutoff, exported_at > cutoff):
        incremental.upsert_orders(layer, updates.filter(batch_filter))
    return layer[incremental.CURRENT_ORDERS].drop("changed_at")


def fact_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log into a new copy of the warehouse, and return its fact."""
    export = tuned_export(spark, folder)
    warehouse = draft_warehouse(open_output_layer(spark), export)
    warehouse.publish()
    merge.merge_batch(
        warehouse, export, merge.Batch("log", order_updates=export.order_updates())
    )
    star = StoredStar(warehouse)
    # Flag rows before looking up their string ids, so this join doesn't have to shuffle the ids.
    updated_orders = warehouse[merge.ORDER_VERSIONS].select(
        "order_id", lit(True).alias("touched")
    )
    fact_rows = star.describe(
        lookup_join(star.fact(), updated_orders, "order_id", "left"), *CONTENT_COLUMNS
    )
    return fact_rows.select(*CONTENT_COLUMNS, isnotnull("touched").alias("touched"))


def dim_customer_incremental(
    spark: SparkSession, folder: str, second_batch_from: str = "2018-01-01"
) -> DataFrame:
    """Load the customers who ordered before ``second_batch_from``, then merge the remaining rows."""
    export = tuned_export(spark, folder)
    layer = open_output_layer(spark)
    is_early = parse("order_purchase_timestamp", "date") < lit(second_batch_from).cast(
        "date"
    )
    early_customer_ids = (
        export["orders"]
        .filter(is_early)
        .select("customer_id", lit(True).alias("early"))
    )
    customers = materialize(
        lookup_join(
            export["customers"], early_customer_ids.distinct(), "customer_id", "left"
        )
    )
    first_batch, second_batch = (
        customers.filter(pred("early")).drop("early") for pred in (isnotnull, isnull)
    )
    initial_dim = _initialize_dimension(
        layer, {"customers": first_batch}, "dim_customer"
    )
    merge.merge_batch(
        layer, {"customers": first_batch}, merge.Batch("second", customers=second_batch)
    )
    return merge.get_dimension_changes(
        initial_dim, layer["dim_customer"], "dim_customer"
    ).drop("start_sk")


def dim_product_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the products, then merge each batch of their change log in order."""
    export = tuned_export(spark, folder)
    layer = open_output_layer(spark)
    initial_dim = _initialize_dimension(layer, export, "dim_product")
    updates = export.product_updates()
    batch_numbers = sorted(
        row[0] for row in updates.select("batch_number").distinct().collect()
    )
    for batch_number in batch_numbers or [0]:
        batch_updates = updates.filter(col("batch_number") == batch_number)
        merge.merge_batch(
            layer, export, merge.Batch(str(batch_number), product_updates=batch_updates)
        )
    merged = merge.get_dimension_changes(
        initial_dim, layer["dim_product"], "dim_product"
    )
    versioned = merged.join(layer[merge.PRODUCT_VERSIONS], "product_id", "left")
    return versioned.select(*initial_dim.columns, "start_sk", "update_id", "action")


def _initialize_dimension(layer: Layer, staging: Staging, name: str) -> DataFrame:
    return refresh_warehouse(layer, staging, tables=[name]).warehouse[name]


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how the change log restates previously reported monthly revenue."""
    export = tuned_export(spark, folder)
    return incremental.compute_revenue_restatement(export, export.order_updates())
