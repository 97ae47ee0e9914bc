"""Revenue time series and the pre-aggregated sales cube for dashboard filters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    make_date,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    year,
)

from starmart.functions import alias_columns
from starmart.functions.amounts import growth_pct, coalesce_zero, round_to_cents
from starmart.functions.dates import DATE_ATTRIBUTES, date_literal
from starmart.plans.star import DELIVERED, Star
from starmart.reports import measures

# The cube's dimensions. An order has one payment type, but can span several values of the others.
NON_ADDITIVE_DIMENSIONS = ["year", "customer_state", "category"]
CUBE_DIMENSIONS = [*NON_ADDITIVE_DIMENSIONS, "payment_type"]


def monthly_revenue_yoy(star: Star, status: str = DELIVERED) -> DataFrame:
    """Return monthly revenue, item and order counts with year-over-year growth.

    The baseline is the latest earlier year with sales in that month, not always the previous year.
    """
    monthly_totals = (
        star.sales("year", "month", "order_id", "price", status=status)
        .groupBy("year", "month")
        .agg(measures.revenue(), measures.items_sold(), measures.orders_count())
    )
    month_start = make_date("year", "month", lit(1))
    with_prior_year = monthly_totals.select(
        "year",
        "month",
        DATE_ATTRIBUTES["month_name"](month_start).alias("month_name"),
        "revenue",
        "items_sold",
        "orders_count",
        measures.prior_year_revenue().alias("prev_year_revenue"),
    )
    growth = growth_pct("revenue", "prev_year_revenue")
    return with_prior_year.withColumn("yoy_growth_pct", growth).orderBy("year", "month")


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Return monthly revenue with month-over-month growth, comparing consecutive months only."""
    monthly_totals = (
        star.sales("year", "month", "price")
        .groupBy("year", "month")
        .agg(measures.revenue())
    )
    prev_month_revenue = measures.prior_period_revenue(col("year") * 12 + col("month"))
    return (
        monthly_totals.withColumn("prev_month_revenue", prev_month_revenue)
        .withColumn("growth_pct", growth_pct("revenue", "prev_month_revenue"))
        .orderBy("year", "month")
    )


def yearly_revenue_trend(star: Star) -> DataFrame:
    """Return yearly revenue, item and order counts with growth over the previous calendar year."""
    return (
        star.sales("year", "order_id", "price")
        .groupBy("year")
        .agg(measures.revenue(), measures.items_sold(), measures.orders_count())
        .withColumn(
            "prev_year_revenue", measures.prior_period_revenue(col("year").cast("int"))
        )
        .withColumn("growth_pct", growth_pct("revenue", "prev_year_revenue"))
        .orderBy("year")
    )


def compute_daily_revenue(star: Star) -> DataFrame:
    """Aggregate revenue by customer state and day, omitting days without sales."""
    sales = star.sales("customer_state", "date_actual", "price")
    return sales.groupBy("customer_state", "date_actual").agg(measures.revenue())


def daily_revenue_rolling(star: Star) -> DataFrame:
    """Return gap-filled daily revenue per customer state with 7-day, 28-day and YTD totals."""
    state_window = Window.partitionBy("customer_state").orderBy("date_actual")
    day = col("date_actual")
    # Fill date gaps: each row expands up to the next sale date, and the first row also extends
    # back to the start of the calendar.
    start = when(
        row_number().over(state_window) == 1, date_literal(star.calendar.first_day)
    )
    end = coalesce(lead(day).over(state_window), date_literal(star.calendar.day_after))
    date_ranges = compute_daily_revenue(star).select(
        "customer_state",
        "revenue",
        day.alias("sold_on"),
        sequence(coalesce(start, day), date_sub(end, 1)).alias("days"),
    )
    daily_revenue = date_ranges.withColumn("date_actual", explode("days")).select(
        "customer_state",
        "date_actual",
        coalesce_zero(when(day == col("sold_on"), col("revenue"))).alias("revenue"),
    )
    frames = {
        "revenue_7d": state_window.rowsBetween(-6, 0),
        "revenue_28d": state_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("customer_state", year(day)).orderBy(day),
    }
    return daily_revenue.withColumns(
        {
            name: round_to_cents(F.sum("revenue").over(frame))
            for name, frame in frames.items()
        }
    )


def sales_cube(star: Star) -> DataFrame:
    """Aggregate sales for every grouping set of year, customer state, category and payment type.

    ``rolled_up`` is the grouping ID, with bit values 8, 4, 2 and 1 for those dimensions. Distinct
    order counts are not additive across cells, and a distinct count in the cube would shuffle each
    order sixteen times. Instead, each order is flagged once per group at each grouping level, and
    the cube sums the flags.
    """
    per_order = (
        star.sales("order_id", "price", "freight_value", *CUBE_DIMENSIONS)
        .groupBy("order_id", *CUBE_DIMENSIONS)
        .agg(measures.revenue(), measures.total_freight(), measures.items_sold())
    )
    order_flags = {
        f"orders_{level}": flag.cast("int")
        for level, flag in enumerate(_first_cell_flags())
    }
    sums = {
        name: F.sum(name) for name in ["revenue", "freight", "items_sold", *order_flags]
    }
    cells = (
        per_order.withColumns(order_flags)
        .groupBy(CUBE_DIMENSIONS)
        .agg(*alias_columns(sums))
    )
    cube = cells.cube(CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"), *alias_columns(sums)
    )
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        round_to_cents("revenue").alias("revenue"),
        round_to_cents("freight").alias("freight"),
        "items_sold",
        get(array(*order_flags), shiftright("rolled_up", 1)).alias("orders_count"),
    )


def _first_cell_flags() -> list[Column]:
    """Flag an order's first cell in each group, per grouping ID over ``NON_ADDITIVE_DIMENSIONS``.

    A sort serves every grouping set that is a prefix of its keys, so three sorts cover them all.
    """
    num_dims = len(NON_ADDITIVE_DIMENSIONS)
    flags = {0: lit(True)}
    for offset in range(num_dims):
        sort_keys = NON_ADDITIVE_DIMENSIONS[offset:] + NON_ADDITIVE_DIMENSIONS[:offset]
        order_window = Window.partitionBy("order_id").orderBy(sort_keys)
        for prefix_len in range(num_dims):
            group_key = struct(lit(True), *sort_keys[:prefix_len])
            level = sum(
                2 ** (num_dims - 1 - NON_ADDITIVE_DIMENSIONS.index(name))
                for name in sort_keys[prefix_len:]
            )
            flags[level] = ~group_key.eqNullSafe(lag(group_key).over(order_window))
    return [flags[level] for level in sorted(flags)]
