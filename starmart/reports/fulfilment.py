"""Reports on order fulfilment, delivery times and the effect of delays on review scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    month,
    struct,
    when,
    year,
)

from starmart.functions import alias_columns
from starmart.functions.amounts import average, percent, sum_amount
from starmart.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    date_attributes,
    date_literal,
    days_between,
    seconds_between,
)
from starmart.functions.parsing import parse
from starmart.operators.dedup import filter_non_empty
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import compute_exact_medians
from starmart.plans.orders import (
    HIGHEST_LOW_SCORE,
    find_late_orders,
    get_latest_review_scores,
    build_order_timelines,
)
from starmart.plans.star import DELIVERED, Star
from starmart.reports import measures
from starmart.scratch import materialize
from starmart.sources.staging import Staging

# Orders with these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}


def order_status_breakdown(star: Star) -> DataFrame:
    """Return order count, item count and share of orders per status.

    The delivered share is the fulfilment rate. An order staged with two statuses counts in both,
    but only once in the denominator.
    """
    status = col("order_status")
    per_order = (
        star.sales("order_id", "order_status", status=None)
        .groupBy("order_id", "order_status")
        .count()
        .withColumn(
            "is_first", status == F.min(status).over(Window.partitionBy("order_id"))
        )
    )
    status_totals = per_order.groupBy("order_status").agg(
        count("*").alias("orders_count"),
        F.sum("count").alias("items_count"),
        count_if("is_first").alias("own_orders"),
    )
    # An unpartitioned window is safe here: there is only one row per status.
    share = percent("orders_count", F.sum("own_orders").over(Window.partitionBy()))
    return status_totals.withColumn("order_share_pct", share).drop("own_orders")


def get_delivered_orders(staging: Staging, *required_timestamps: str) -> DataFrame:
    """Return delivered order timelines with non-null ``delivered_at`` and required timestamps."""
    delivered = build_order_timelines(staging["orders"]).filter(
        col("order_status") == DELIVERED
    )
    return delivered.dropna(subset=["delivered_at", *required_timestamps])


def delivery_performance(staging: Staging) -> DataFrame:
    """Return average delivery days and the on-time delivery rate per purchase month."""
    delivery_days = days_between("purchased_at", "delivered_at")
    delay_days = days_between("estimated_at", "delivered_at")
    return (
        get_delivered_orders(staging, "purchased_at")
        .groupBy(
            year("purchased_at").cast("smallint").alias("year"),
            month("purchased_at").cast("smallint").alias("month"),
        )
        .agg(
            count("*").alias("delivered_orders"),
            average(F.sum(delivery_days), count("*"), "decimal(12,2)").alias(
                "avg_delivery_days"
            ),
            count(delay_days).alias("estimated_orders"),
            count_if(delay_days <= 0).alias("on_time_orders"),
        )
        .withColumn("on_time_pct", percent("on_time_orders", "estimated_orders"))
    )


def fulfilment_stage_times(staging: Staging) -> DataFrame:
    """Return the median duration in minutes per purchase month and stage, to expose bottlenecks.

    An order counts in each stage where both timestamps are present and the duration is non-negative.
    """
    stage_structs = [
        struct(lit(stage).alias("stage"), seconds_between(start, end).alias("seconds"))
        for stage, (start, end) in STAGES.items()
    ]
    month_columns = date_attributes("purchased_at", ["year", "month"])
    durations = (
        build_order_timelines(staging["orders"])
        .select(*alias_columns(month_columns), inline(array(*stage_structs)))
        .filter(isnotnull("year") & (col("seconds") >= 0))
        .withColumn("minutes", floor(col("seconds") / 60))
    )
    return compute_exact_medians(
        durations, [*month_columns, "stage"], "minutes"
    ).select(
        *month_columns,
        "stage",
        col("value_count").alias("orders_count"),
        col("median").alias("median_minutes"),
    )


def seller_shipping_deadlines(staging: Staging) -> DataFrame:
    """Return each seller's rate of late carrier handovers and their average delay.

    A shipment is a seller's part of an order, and is due at the earliest shipping limit of its
    items. Shipments without a deadline or a carrier date are excluded.
    """
    deadlines = (
        filter_non_empty(staging["order_items"], "seller_id")
        .groupBy("order_id", "seller_id")
        .agg(F.min(parse("shipping_limit_date", "time")).alias("deadline"))
    )
    ship_times = build_order_timelines(staging["orders"]).select(
        "order_id", "shipped_at"
    )
    delay = seconds_between("deadline", "shipped_at")
    late_count = count_if(delay > 0)
    return (
        lookup_join(deadlines, ship_times, "order_id")
        .filter(isnotnull("deadline") & isnotnull("shipped_at"))
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            late_count.alias("late_shipments"),
            percent(late_count, count("*")).alias("late_pct"),
            average(F.sum(when(delay > 0, delay)), late_count * 3600).alias(
                "avg_hours_late"
            ),
        )
    )


def review_score_by_delay(staging: Staging) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date; negative means early."""
    delay_days = days_between("estimated_at", "delivered_at").alias("delay_days")
    return (
        get_delivered_orders(staging, "estimated_at")
        .join(get_latest_review_scores(staging["order_reviews"]), "order_id", "left")
        .groupBy(delay_days)
        .agg(
            count("*").alias("orders_count"),
            count("review_score").alias("reviewed_orders"),
            count_if(col("review_score") <= HIGHEST_LOW_SCORE).alias(
                "low_score_orders"
            ),
            measures.avg_review_score(),
        )
    )


def open_order_backlog(
    staging: Staging, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return daily counts of placed, open and overdue (open past their estimate) orders.

    Each order emits +1 on the day it enters a state and -1 on the day it leaves. The counts are
    running sums of these deltas, which avoids exploding each order into one row per day.
    """
    is_not_abandoned = ~coalesce(
        col("order_status").isin(*ABANDONED_STATUSES), lit(False)
    )
    orders = build_order_timelines(staging["orders"]).filter(
        is_not_abandoned & isnotnull("purchased_at")
    )
    purchase_date, delivery_date, estimated_date = (
        col(name).cast("date")
        for name in ("purchased_at", "delivered_at", "estimated_at")
    )
    close_date = coalesce(delivery_date, date_literal(calendar.day_after))
    overdue_date = when(
        estimated_date.isNotNull(), greatest(purchase_date, date_add(estimated_date, 1))
    )
    intervals = {
        "placed_orders": (purchase_date, date_add(purchase_date, 1)),
        "open_orders": (purchase_date, close_date),
        "overdue_orders": (overdue_date, close_date),
    }

    def build_event(state: str, day: Column, delta: int) -> Column:
        start, end = intervals[state]
        return struct(
            greatest(day, date_literal(calendar.first_day)).alias("date_actual"),
            *(
                when(start < end, delta * (name == state)).alias(name)
                for name in intervals
            ),
        )

    events = [build_event(state, start, 1) for state, (start, _) in intervals.items()]
    events += [build_event(state, end, -1) for state, (_, end) in intervals.items()]
    daily_deltas = (
        orders.select(inline(array(*events)))
        .filter(calendar.covers("date_actual"))
        .unionByName(calendar.days(orders.sparkSession), allowMissingColumns=True)
        .groupBy("date_actual")
        .agg(*(F.sum(state).alias(state) for state in intervals))
    )
    running_window = Window.orderBy("date_actual")
    return daily_deltas.withColumns(
        {
            state: coalesce(F.sum(state).over(running_window), lit(0))
            for state in intervals
        }
    )


def shipping_lanes(star: Star, staging: Staging) -> DataFrame:
    """Return volume, freight and exact delivery-time percentiles per seller and customer state.

    Percentiles come from each lane's histogram of whole days, regardless of its order count.
    """
    lane_keys = ["seller_state", "customer_state"]
    delivery_days = days_between("purchased_at", "delivered_at")
    durations = build_order_timelines(staging["orders"]).select(
        "order_id", delivery_days.alias("days")
    )
    shipments = (
        star.sales(*lane_keys, "order_id", "price", "freight_value")
        .groupBy(*lane_keys, "order_id")
        .agg(measures.revenue(), measures.total_freight())
    )
    sum_exprs = [
        sum_amount("revenue").alias("revenue"),
        sum_amount("freight").alias("freight"),
    ]
    histogram = (
        lookup_join(shipments, durations, "order_id", "left")
        .groupBy(*lane_keys, when(col("days") >= 0, col("days")).alias("days"))
        .agg(
            *sum_exprs,
            count("*").alias("orders"),
            count_if(col("days") >= 0).alias("timed"),
        )
    )
    lane_window = Window.partitionBy(*lane_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("timed").over(lane_window.orderBy("days")),
            "all_timed": F.sum("timed").over(lane_window),
        }
    )

    def percentile(pct: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("all_timed") * pct
        return F.min(when(meets_threshold, col("days"))).alias(f"p{pct}_days")

    return cumulative.groupBy(*lane_keys).agg(
        *sum_exprs,
        F.sum("orders").alias("orders_count"),
        F.sum("timed").alias("timed_orders"),
        percentile(50),
        percentile(90),
    )


def sales_and_late_orders(star: Star, staging: Staging) -> DataFrame:
    """Return sales totals and late order counts per customer state, category and status."""
    group_keys = ["customer_state", "category", "order_status"]
    per_order = (
        star.sales(*group_keys, "order_id", "price", status=None)
        .groupBy(*group_keys, "order_id")
        .agg(measures.items_sold("items_count"), measures.revenue("price"))
    )
    late_orders = materialize(find_late_orders(staging["orders"]), dense=True)
    return (
        lookup_join(
            per_order, late_orders.withColumn("is_late", lit(True)), "order_id", "left"
        )
        .groupBy(group_keys)
        .agg(
            F.sum("items_count").alias("items_count"),
            measures.revenue("price_total"),
            count("*").alias("orders_count"),
            count_if("is_late").alias("late_orders"),
        )
    )
