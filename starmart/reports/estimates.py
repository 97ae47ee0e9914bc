"""Approximate aggregates from fixed-size sketches; exact results would need a shuffle per query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    format_string,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from starmart.plans.star import Star
from starmart.reports import measures

# A sketch keeps the 2^13 smallest hashes: at most 64 KB, with a standard error of 1.1%.
SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_reach_sketches(star: Star) -> DataFrame:
    """Return items sold and a theta sketch of distinct customers per category and month.

    A theta sketch depends only on the set of customers, so duplicates and row order don't affect
    it. It hashes the natural key, so sketches stored before and after a refresh can be merged.
    """
    customer_sketch = theta_sketch_agg("customer_unique_id", SKETCH_BITS).alias(
        "buyers"
    )
    sales = star.sales("category", "year", "month", "customer_unique_id")
    return sales.groupBy("category", "year", "month").agg(
        measures.items_sold(), customer_sketch
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per category by month, year and all time."""
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    approx_customers = theta_sketch_estimate(theta_union_agg("buyers", SKETCH_BITS))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("items_sold").alias("items_sold"),
            F.round(approx_customers).cast("bigint").alias("approx_customers"),
        )
    )


def order_value_quantiles(
    star: Star, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the order count and approximate order value percentiles per customer state."""
    order_values = (
        star.sales("customer_state", "order_id", "price")
        .groupBy("customer_state", "order_id")
        .agg(measures.revenue())
    )
    quantiles = percentile_approx(
        "revenue", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    return order_values.groupBy("customer_state").agg(
        count("*").alias("orders_count"),
        *(
            quantiles[index].alias(f"p{pct}_value")
            for index, pct in enumerate(percents)
        ),
    )
