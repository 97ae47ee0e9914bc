"""Steps that aggregate, rank and compare staged rows to produce control totals for the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, count, desc, desc_nulls_last, lag, lit

from starmart.functions.amounts import growth_pct, percent
from starmart.functions.parsing import parse
from starmart.operators.dedup import null_safe_max_by
from starmart.operators.ranking import add_running_totals, top_k_per_group
from starmart.plans.payments import aggregate_item_totals
from starmart.plans.star import StagedStar
from starmart.reports import measures, revenue, sellers
from starmart.sources.staging import tuned_export
from starmart.steps.cleaning import rounded_payments
from starmart.steps.dating import purchase_dates


def item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of staged items as a single row."""
    return tuned_export(spark, folder)["order_items"].agg(count("*").alias("row_count"))


def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item row count, total price and total freight per order ID."""
    return aggregate_item_totals(tuned_export(spark, folder)["order_items"])


def rows_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged order rows by raw status value."""
    orders_df = tuned_export(spark, folder)["orders"]
    return orders_df.groupBy("order_status").agg(count("*").alias("order_rows"))


def status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of staged order rows in each status."""
    total_rows = tuned_export(spark, folder)["orders"].agg(count("*")).scalar()
    counts_df = rows_per_status(spark, folder).withColumn("all_rows", total_rows)
    return counts_df.select(
        "order_status", percent("order_rows", "all_rows").alias("share_pct")
    )


def orders_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders per seller in the staged items."""
    items_df = tuned_export(spark, folder)["order_items"]
    return items_df.groupBy("seller_id").agg(measures.orders_count())


def main_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller of each order's highest-priced item."""
    main_seller = null_safe_max_by("seller_id", parse("price", "money")).alias(
        "seller_id"
    )
    return (
        tuned_export(spark, folder)["order_items"].groupBy("order_id").agg(main_seller)
    )


def payments_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sort payments by amount descending, with nulls last."""
    tiebreakers = map(asc_nulls_last, ["order_id", "payment_type"])
    return rounded_payments(spark, folder).orderBy(
        desc_nulls_last("amount"), *tiebreakers
    )


def largest_payments(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` payments by amount for each payment type."""
    order_by = [desc_nulls_last("amount"), asc_nulls_last("order_id")]
    payments_df = rounded_payments(spark, folder)
    return top_k_per_group(payments_df, ["payment_type"], order_by, k, "payment_rank")


def monthly_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged order rows per month, with that month's count from the nearest earlier year."""
    order_dates_df = purchase_dates(spark, folder, "year", "month")
    monthly_counts_df = order_dates_df.groupBy("year", "month").agg(
        count("*").alias("order_rows")
    )
    prev_year_rows = lag("order_rows").over(Window.partitionBy("month").orderBy("year"))
    return monthly_counts_df.withColumn("prev_year_rows", prev_year_rows)


def order_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year growth in monthly order rows, for comparison with revenue growth."""
    yoy_growth = growth_pct("order_rows", "prev_year_rows").alias("growth_pct")
    return monthly_order_rows(spark, folder).select("year", "month", yoy_growth)


def state_revenue_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per customer state, the input to the rolling totals and forecast."""
    return revenue.compute_daily_revenue(StagedStar.from_export(spark, folder))


def seller_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sellers by revenue within their state, with no top-k cutoff."""
    totals_df = sellers.compute_seller_totals(StagedStar.from_export(spark, folder))
    seller_revenue_df = totals_df.select("seller_state", "seller_id", "revenue")
    order_by = [desc("revenue"), "seller_id"]
    ranked_df = add_running_totals(
        seller_revenue_df, ["seller_state"], order_by, rank_in_state=lit(1)
    )
    return ranked_df.drop("rank_in_state_total")
