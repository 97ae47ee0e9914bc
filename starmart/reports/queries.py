"""Report entry points that run directly on a folder of Parquet exports, with no warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.product_changes import build_category_history
from starmart.plans.refresh import draft_warehouse
from starmart.plans.star import StagedStar, StoredStar
from starmart.reports import (
    baskets,
    customers,
    estimates,
    extracts,
    fulfilment,
    geography,
    payments,
    products,
    revenue,
    sellers,
)
from starmart.sources.layer import open_output_layer
from starmart.sources.staging import tuned_export


def monthly_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with year-over-year growth."""
    return revenue.monthly_revenue_yoy(StagedStar.from_export(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with month-over-month growth."""
    return revenue.monthly_revenue_trend(StagedStar.from_export(spark, folder))


def yearly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly revenue, item and order counts with year-over-year growth."""
    return revenue.yearly_revenue_trend(StagedStar.from_export(spark, folder))


def daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue per customer state with rolling totals."""
    return revenue.daily_revenue_rolling(StagedStar.from_export(spark, folder))


def top_sellers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three sellers by revenue in each state."""
    return sellers.top_sellers_per_state(StagedStar.from_export(spark, folder))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return sellers.top_sellers(StagedStar.from_export(spark, folder))


def seller_monthly_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's monthly revenue, year-over-year growth and monthly revenue share."""
    return sellers.seller_monthly_yoy(StagedStar.from_export(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's revenue, cancellations, late deliveries and reviews."""
    star = StagedStar.from_export(spark, folder)
    return sellers.seller_scorecard(star, star.staging)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return products.top_categories(StagedStar.from_export(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling products per category and year."""
    return products.top_products_per_category(StagedStar.from_export(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return products.product_abc_classes(StagedStar.from_export(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's yearly revenue change into range, volume and price effects."""
    return products.revenue_bridge(StagedStar.from_export(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return baskets.product_pairs(StagedStar.from_export(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the product co-purchase graph."""
    return baskets.product_families(StagedStar.from_export(spark, folder))


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return baskets.product_centrality(StagedStar.from_export(spark, folder))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of categories bought in the same order."""
    return baskets.frequent_category_sets(StagedStar.from_export(spark, folder))


def customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer count, order count and average order value per state."""
    return customers.customers_by_state(StagedStar.from_export(spark, folder))


def customer_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of customers by order count."""
    return customers.customer_order_frequency(StagedStar.from_export(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention for each first-purchase month cohort."""
    return customers.customer_cohort_retention(StagedStar.from_export(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for every customer."""
    return customers.customer_rfm(StagedStar.from_export(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and amount paid per payment type."""
    return payments.payment_method_mix(StagedStar.from_export(spark, folder))


def installment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and average amount paid by number of installments."""
    return payments.installment_distribution(StagedStar.from_export(spark, folder))


def item_payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its items, to the cent, so they are additive."""
    return payments.item_payment_allocation(StagedStar.from_export(spark, folder))


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, item count and share of orders per status."""
    return fulfilment.order_status_breakdown(StagedStar.from_export(spark, folder))


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return days to deliver and on-time performance per purchase month."""
    return fulfilment.delivery_performance(tuned_export(spark, folder))


def fulfilment_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return median approval, handling and transit times per purchase month."""
    return fulfilment.fulfilment_stage_times(tuned_export(spark, folder))


def seller_shipping_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often and by how much each seller misses the shipping deadline."""
    return fulfilment.seller_shipping_deadlines(tuned_export(spark, folder))


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return review scores by delivery delay."""
    return fulfilment.review_score_by_delay(tuned_export(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of placed, open and overdue orders."""
    return fulfilment.open_order_backlog(tuned_export(spark, folder))


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, freight and delivery times by origin and destination state."""
    star = StagedStar.from_export(spark, folder)
    return fulfilment.shipping_lanes(star, star.staging)


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, freight, item and order counts per customer state."""
    return geography.sales_by_state(StagedStar.from_export(spark, folder))


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight by the distance between seller and customer."""
    star = StagedStar.from_export(spark, folder)
    return geography.freight_by_distance(star, star.staging)


def seller_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nearest seller and the sellers within 50 km for each customer zip prefix."""
    star = StagedStar.from_export(spark, folder)
    return geography.seller_coverage(star, star.staging)


def delivery_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the optimal location for a single hub in each customer state."""
    star = StagedStar.from_export(spark, folder)
    return geography.delivery_hubs(star, star.staging)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of order value per customer state."""
    return estimates.order_value_quantiles(StagedStar.from_export(spark, folder))


def approx_customer_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish monthly customer sketches per category and use them to estimate reach by period."""
    sketches = estimates.build_reach_sketches(StagedStar.from_export(spark, folder))
    published = open_output_layer(spark, output).publish_table(
        "reach_sketches", sketches
    )
    return estimates.estimate_customer_reach(published)


def sales_cube(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the sales totals for every combination of the dashboard's filters."""
    cube = revenue.sales_cube(StagedStar.from_export(spark, folder))
    return open_output_layer(spark, output).publish_table("sales_cube", cube)


def dashboard_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the seven warehouse tables and publish the denormalized dashboard extract."""
    warehouse = draft_warehouse(open_output_layer(spark), tuned_export(spark, folder))
    extract = extracts.dashboard_extract(StoredStar(warehouse))
    return open_output_layer(spark, output).publish_table("dashboard_extract", extract)


def customer_sample(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish all fact rows for a deterministic 10% customer sample and summarize by customer."""
    sample = extracts.customer_sample(StagedStar.from_export(spark, folder))
    published = open_output_layer(spark, output).publish_table(
        "customer_sample", sample
    )
    return extracts.summarize_sample(published)


def category_sales_as_sold(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish product category history and report sales by historical and current category."""
    export = tuned_export(spark, folder)
    history = build_category_history(export, export.product_updates())
    published = open_output_layer(spark, output).publish_table(
        "category_history", history
    )
    return products.compute_category_sales_as_sold(StagedStar(export), published)
