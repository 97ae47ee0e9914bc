"""Seller rankings and scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, isnotnull, when

from starmart.functions.amounts import PERCENT_TYPE, growth_pct, coalesce_zero, percent
from starmart.functions.dates import days_between
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_k_per_group
from starmart.plans.orders import get_latest_review_scores, build_order_timelines
from starmart.plans.star import DELIVERED, Star
from starmart.reports import measures
from starmart.scratch import materialize
from starmart.sources.staging import Staging


def compute_seller_totals(star: Star, status: str = DELIVERED) -> DataFrame:
    """Return revenue, item and order counts, city and state for every seller with sales."""
    seller_key = star.key("dim_seller")
    totals = (
        star.sales(seller_key, "order_id", "price", status=status)
        .groupBy(seller_key)
        .agg(measures.revenue(), measures.items_sold(), measures.orders_count())
    )
    return star.describe(totals, "seller_id", "seller_city", "seller_state")


def rank_sellers_by_state(totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` sellers by revenue per non-null state, breaking ties by seller ID."""
    with_state = totals.filter(isnotnull("seller_state"))
    ranked = top_k_per_group(
        with_state, ["seller_state"], [desc("revenue"), "seller_id"], k, "rank"
    )
    return ranked.withColumns(
        {"rank_in_state": col("rank").cast("bigint"), "total_revenue": col("revenue")}
    )


def top_sellers_per_state(star: Star, k: int = 3, status: str = DELIVERED) -> DataFrame:
    """Return the top ``k`` sellers by revenue in each seller state, excluding null states."""
    return (
        rank_sellers_by_state(compute_seller_totals(star, status), k)
        .select(
            "seller_state",
            "rank_in_state",
            "seller_id",
            "seller_city",
            "total_revenue",
            "items_sold",
            "orders_count",
        )
        .orderBy("seller_state", "rank_in_state")
    )


def top_sellers(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by overall revenue, breaking ties by seller ID."""
    sort_keys = [desc("revenue"), "seller_id"]
    return (
        top_k_per_group(compute_seller_totals(star), [], sort_keys, k, "seller_rank")
        .select(
            "seller_rank",
            "seller_id",
            "seller_city",
            "seller_state",
            "revenue",
            "items_sold",
            "orders_count",
        )
        .orderBy("seller_rank")
    )


def seller_monthly_yoy(star: Star) -> DataFrame:
    """Return each seller's monthly revenue, year-over-year growth and monthly revenue share."""
    seller_key = star.key("dim_seller")
    seller_months = materialize(
        star.sales(seller_key, "year", "month", "order_id", "price")
        .groupBy(seller_key, "year", "month")
        .agg(measures.revenue(), measures.orders_count())
    )
    # Small enough to broadcast: one row per calendar month.
    market_totals = broadcast(
        seller_months.groupBy("year", "month").agg(F.sum("revenue").alias("market"))
    )
    with_prior_year = seller_months.withColumn(
        "prev_year_revenue", measures.prior_year_revenue([seller_key])
    )
    return star.describe(
        with_prior_year.join(market_totals, ["year", "month"]), "seller_id"
    ).select(
        "seller_id",
        "year",
        "month",
        "revenue",
        "orders_count",
        "prev_year_revenue",
        growth_pct("revenue", "prev_year_revenue").alias("yoy_growth_pct"),
        percent("revenue", "market", PERCENT_TYPE).alias("month_share_pct"),
    )


def seller_scorecard(star: Star, staging: Staging) -> DataFrame:
    """Return revenue, cancellation, late delivery and review metrics for every seller.

    Items are first aggregated to one row per seller and order, so an order counts once for each of
    its sellers, regardless of status or item count.
    """
    seller_key = star.key("dim_seller")
    delivered_price = when(col("order_status") == DELIVERED, col("price"))
    seller_orders = (
        star.sales(seller_key, "order_id", "order_status", "price", status=None)
        .groupBy(seller_key, "order_id")
        .agg(F.sum(delivered_price).alias("price"))
    )
    outcomes = build_order_timelines(staging["orders"]).select(
        "order_id",
        (col("order_status") == "canceled").alias("canceled"),
        (days_between("estimated_at", "delivered_at") > 0).alias("late"),
    )
    outcomes = outcomes.join(
        get_latest_review_scores(staging["order_reviews"]), "order_id", "left"
    )
    counts = {
        "orders_count": F.count("*"),
        "canceled_orders": count_if("canceled"),
        "late_orders": count_if("late"),
        "reviewed_orders": F.count("review_score"),
    }
    seller_metrics = (
        lookup_join(seller_orders, outcomes, "order_id", "left")
        .groupBy(seller_key)
        .agg(
            measures.revenue(),
            measures.avg_review_score(),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    return (
        star.dimension("dim_seller")
        .join(seller_metrics, seller_key, "left")
        .select(
            "seller_id",
            coalesce_zero("revenue").alias("revenue"),
            *counts,
            "avg_review_score",
        )
        .fillna(0, list(counts))
    )
