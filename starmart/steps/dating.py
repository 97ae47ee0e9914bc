"""Steps that derive purchase dates, their calendar attributes and the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, year

from starmart.functions.dates import DEFAULT_CALENDAR, Calendar, date_attributes
from starmart.functions.parsing import parse
from starmart.operators.joins import semi_join
from starmart.plans.dimensions import dim_date
from starmart.sources.staging import tuned_export


def purchase_dates(spark: SparkSession, folder: str, *attributes: str) -> DataFrame:
    """Return the purchase date and given date attributes of order rows with a valid timestamp."""
    purchase_date = parse("order_purchase_timestamp", "date").alias("date_actual")
    order_dates_df = tuned_export(spark, folder)["orders"].select(
        "order_id", purchase_date
    )
    valid_df = order_dates_df.filter(isnotnull("date_actual"))
    return valid_df.withColumns(date_attributes("date_actual", attributes))


def purchase_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date surrogate key of each purchase."""
    return purchase_dates(spark, folder, "date_sk")


def purchase_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year, quarter, month, day, weekday and ISO week of each purchase."""
    date_parts = ["year", "quarter", "month", "day", "day_of_week", "week_of_year"]
    return purchase_dates(spark, folder, *date_parts)


def purchase_date_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month and weekday names of each purchase."""
    return purchase_dates(spark, folder, "month_name", "day_name")


def weekend_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each purchase was made on a weekend."""
    return purchase_dates(spark, folder, "is_weekend")


def _get_covering_calendar(dates_df: DataFrame) -> Calendar:
    min_year, max_year = dates_df.agg(
        year(F.min("date_actual")), year(F.max("date_actual"))
    ).first()
    return (
        Calendar(date(min_year, 1, 1), date(max_year, 12, 31))
        if min_year
        else DEFAULT_CALENDAR
    )


def _get_orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    items_df = tuned_export(spark, folder)["order_items"]
    return semi_join(purchase_dates(spark, folder), items_df, "order_id")


def needed_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension spanning the full years from the first sale to the last.

    A refresh is rejected if a sale falls outside its calendar; this one covers every sale.
    """
    return dim_date(
        spark, _get_covering_calendar(_get_orders_with_items(spark, folder))
    )


def orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count order rows with items for every day in ``needed_calendar``.

    Consecutive zero counts indicate a missing export.
    """
    orders_df = _get_orders_with_items(spark, folder)
    daily_counts_df = orders_df.groupBy("date_actual").agg(
        count("*").alias("order_rows")
    )
    return (
        _get_covering_calendar(orders_df)
        .days(spark)
        .join(daily_counts_df, "date_actual", "left")
        .fillna(0)
    )
