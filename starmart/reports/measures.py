"""Shared measures, defined once to keep reports consistent."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lag

from starmart.functions.amounts import average, sum_amount


def revenue(alias: str = "revenue") -> Column:
    """Return an aggregate expression that sums item prices."""
    return sum_amount("price").alias(alias)


def total_freight(alias: str = "freight") -> Column:
    """Return an aggregate expression that sums freight charges."""
    return sum_amount("freight_value").alias(alias)


def items_sold(alias: str = "items_sold") -> Column:
    """Return an aggregate expression that counts fact rows."""
    return count("*").alias(alias)


def orders_count() -> Column:
    """Return an aggregate expression for the exact distinct order count."""
    return count_distinct("order_id").alias("orders_count")


def avg_review_score() -> Column:
    """Return an aggregate expression that averages non-null review scores to two decimals."""
    mean = average(F.sum("review_score"), count("review_score"), "decimal(3,2)")
    return mean.alias("avg_review_score")


def prior_year_revenue(partition_keys: Sequence[str] = ()) -> Column:
    """Return ``revenue`` for the same month in the most recent earlier year with a row for it."""
    return lag("revenue").over(
        Window.partitionBy(*partition_keys, "month").orderBy("year")
    )


def prior_period_revenue(period_number: Column) -> Column:
    """Return the immediately preceding period's ``revenue``, or null. Expects one row per period."""
    return F.max("revenue").over(Window.orderBy(period_number).rangeBetween(-1, -1))
