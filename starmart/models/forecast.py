"""Forecast daily revenue per customer state."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from starmart.functions.amounts import coalesce_zero
from starmart.functions.dates import date_literal
from starmart.plans.star import Star
from starmart.reports.revenue import compute_daily_revenue
from starmart.scratch import materialize

DEFAULT_START = date(2018, 10, 1)
DAYS_PER_WEEK = timedelta(weeks=1).days
HALF_LIFE_WEEKS = 26
# Trend damping factor: each forecast week retains this fraction of the previous week's growth.
DAMPING = 0.98
# Ridge penalty on the trend slope. It halves the slope fitted to eight weeks of history.
SHRINKAGE = 40


def revenue_forecast(
    star: Star, start: date = DEFAULT_START, days: int = 28
) -> DataFrame:
    """Return daily forecast and actual revenue from ``start`` for each state with earlier sales.

    State-level daily revenue is too noisy to fit, so trend and weekly seasonality are estimated for
    the whole market and the forecast is allocated to states by revenue share. The full history is
    used, exponentially weighted with a half-life of ``HALF_LIFE_WEEKS``.
    """
    daily_revenue = materialize(
        compute_daily_revenue(star).withColumn(
            "day", datediff("date_actual", date_literal(start))
        )
    )
    day = col("day")
    past_revenue = when(day < 0, greatest("revenue", lit(0))).cast("double")
    weighted_revenue = F.sum(
        past_revenue * F.pow(2.0, day / (HALF_LIFE_WEEKS * DAYS_PER_WEEK))
    )

    revenue_by_day = dict(
        daily_revenue.filter(day < 0).groupBy("day").agg(F.sum(past_revenue)).collect()
    )
    past_days = np.arange(
        min(revenue_by_day, default=0) // DAYS_PER_WEEK * DAYS_PER_WEEK, 0
    )
    market_history = np.array(
        [revenue_by_day.get(offset, 0.0) for offset in past_days.tolist()]
    )
    weighted_total = market_history @ 2 ** (
        past_days / (HALF_LIFE_WEEKS * DAYS_PER_WEEK)
    )
    shares = forecast_market_revenue(market_history, days) / (weighted_total or 1)

    actual_entry = when(day.between(0, days - 1), struct("day", "revenue"))
    state_stats = daily_revenue.groupBy("customer_state").agg(
        F.min("day").alias("first_day"),
        weighted_revenue.alias("earned"),
        map_from_entries(collect_list(actual_entry)).alias("actuals"),
    )
    exploded_shares = posexplode(lit(shares.tolist())).alias("day", "share")
    return (
        state_stats.filter(col("first_day") < 0)
        .select("*", exploded_shares)
        .select(
            "customer_state",
            date_add(date_literal(start), day).alias("date_actual"),
            coalesce_zero(try_element_at("actuals", day)).alias("actual_revenue"),
            (col("earned") * col("share")).alias("forecast_revenue"),
        )
    )


def forecast_market_revenue(
    history: np.ndarray, days: int, damping: float = DAMPING, caution: float = SHRINKAGE
) -> np.ndarray:
    """Forecast daily revenue with a damped trend and weekly seasonality.

    ``history`` holds daily revenue for whole weeks. Weeks with no sales are treated as missing
    data. ``caution`` is the ridge penalty on the trend slope.
    """
    if not history.any():
        return np.zeros(days)
    weeks = history.reshape(-1, DAYS_PER_WEEK)
    observed = np.flatnonzero(weeks.sum(axis=1))
    totals = weeks[observed].sum(axis=1)
    weights = 2 ** ((observed - observed[-1]) / HALF_LIFE_WEEKS)
    offsets = observed - np.average(observed, weights=weights)
    slope = (weights * offsets) @ totals / (weights @ offsets**2 + caution)
    level = np.average(totals, weights=weights) + slope * offsets[-1]

    weeks_ahead, weekday = np.divmod(np.arange(days), DAYS_PER_WEEK)
    steps = len(weeks) - observed[-1] + weeks_ahead
    damped_trend = slope * np.cumsum(damping ** np.arange(1, steps[-1] + 1))[steps - 1]
    seasonality = weights @ weeks[observed] / (weights @ totals)
    return (level + damped_trend).clip(min=0) * seasonality[weekday]
