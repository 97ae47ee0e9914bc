"""Customer segmentation, frequency and retention reports, at the ``customer_unique_id`` grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    month,
    posexplode,
    row_number,
    trunc,
    when,
    year,
)

from starmart.functions.amounts import (
    average,
    percent,
    integer_divide,
    round_to_cents,
    sum_amount,
)
from starmart.functions.dates import date_literal
from starmart.operators.ranking import add_running_totals
from starmart.plans.star import Star
from starmart.reports import measures
from starmart.scratch import materialize

SCORE_LEVELS = 5


def customers_by_state(star: Star) -> DataFrame:
    """Return customer count, order count and average order value per customer dimension state."""
    customer_key = star.key("dim_customer")
    customer_orders = (
        star.sales("customer_state", customer_key, "order_id", "price")
        .groupBy("order_id", "customer_state", customer_key)
        .agg(measures.revenue("price"))
    )
    # Duplicate rows can map an order to several customers. Count it for the first in each state.
    order_window = Window.partitionBy("order_id", "customer_state").orderBy(
        customer_key
    )
    state_totals = (
        customer_orders.withColumn("opens_order", row_number().over(order_window) == 1)
        .groupBy("customer_state", customer_key)
        .agg(count_if("opens_order").alias("orders_count"), measures.revenue("price"))
        .groupBy("customer_state")
        .agg(
            count("*").alias("customers"),
            F.sum("orders_count").alias("orders_count"),
            measures.revenue(),
        )
    )
    return state_totals.withColumn(
        "avg_order_value", average("revenue", "orders_count")
    ).drop("revenue")


def customer_order_frequency(star: Star) -> DataFrame:
    """Return the distribution of customers by order count, with average order value."""
    customer_key = star.key("dim_customer")
    total_orders = col("customers") * col("orders_count")
    return (
        star.sales(customer_key, "order_id", "price")
        .groupBy(customer_key)
        .agg(measures.orders_count(), measures.revenue())
        .groupBy("orders_count")
        .agg(count("*").alias("customers"), sum_amount("revenue").alias("revenue"))
        .withColumn("avg_order_value", average("revenue", total_orders))
        .orderBy("orders_count")
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    customer_key = star.key("dim_customer")
    # Aggregate to one row per customer and month first to keep every window partition small.
    monthly_activity = (
        star.sales(customer_key, "date_actual", "price")
        .groupBy(customer_key, trunc("date_actual", "month").alias("month"))
        .agg(measures.revenue())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(customer_key))
        )
    )
    years_since = year("month") - year("cohort_month")
    months_since = years_since * 12 + month("month") - month("cohort_month")
    cohort_activity = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), sum_amount("revenue").alias("revenue"))
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    ).withColumn("retention_pct", percent("active_customers", "cohort_size"))


def compute_customer_activity(star: Star) -> DataFrame:
    """Compute each customer's recency in days as of the calendar's end, order count and revenue."""
    customer_key = star.key("dim_customer")
    recency = datediff(date_literal(star.calendar.day_after), F.max("date_actual"))
    activity = (
        star.sales(customer_key, "date_actual", "order_id", "price")
        .groupBy(customer_key)
        .agg(recency.alias("recency_days"), measures.orders_count(), measures.revenue())
    )
    return star.describe(activity, "customer_unique_id").select(
        "customer_unique_id", "recency_days", "orders_count", "revenue"
    )


def customer_rfm(star: Star) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for each full 20% of customers ranked strictly lower, so ties get the
    same score. This requires only the four exact quintile cutoffs per metric.
    """
    activity = materialize(compute_customer_activity(star))
    metrics = {
        "r_score": round_to_cents(-col("recency_days")),
        "f_score": round_to_cents("orders_count"),
        "m_score": round_to_cents("revenue"),
    }
    unpivoted = activity.select(
        posexplode(array(*metrics.values())).alias("measure", "value")
    )
    ranked = add_running_totals(
        unpivoted.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        seen=col("count"),
    )
    count_below = col("seen") - col("count")
    score = 1 + integer_divide(count_below * SCORE_LEVELS, col("seen_total"))
    cutoffs = (
        ranked.groupBy("measure", score.alias("score")).agg(F.min("value")).collect()
    )

    scores = dict.fromkeys(metrics, lit(1))
    for metric_index, level, cutoff in sorted(cutoffs):
        name = list(metrics)[metric_index]
        scores[name] = when(metrics[name] >= lit(cutoff), level).otherwise(scores[name])
    return activity.withColumns(scores)
