"""Exact decimal totals, averages and percentages, always rounded half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from starmart.functions import ColumnOrName, as_column
from starmart.schemas import MONEY_TOTAL

PERCENT_TYPE = "decimal(24,1)"
SHARE_TYPE = "decimal(4,1)"


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount of any precision to cents."""
    return as_column(amount).cast(MONEY_TOTAL)


def sum_amount(amount: ColumnOrName) -> Column:
    """Sum the amounts at full precision, then round the aggregate to cents."""
    return round_to_cents(F.sum(amount))


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 and round to cents."""
    return round_to_cents(coalesce(amount, lit(0)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer part of the quotient as a ``bigint``."""
    return call_function("div", dividend, divisor)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName, places: int) -> Column:
    """Return the quotient rounded once to ``places`` decimals, or null for a null or 0 divisor.

    Uses integer division to avoid double rounding: decimal division rounds its own result, and
    rounding that again can turn 12.24999... into 12.3.
    """
    dividend = round_to_cents(dividend)
    divisor = round_to_cents(divisor)
    abs_divisor = F.abs(divisor)
    unscaled = integer_divide(
        F.abs(dividend) * (2 * 10**places) + abs_divisor, abs_divisor * 2
    )
    signed = when((dividend < 0) == (divisor < 0), unscaled).otherwise(-unscaled)
    return when(divisor != 0, signed * lit(Decimal(1).scaleb(-places)))


def average(
    amount: ColumnOrName, count: ColumnOrName, data_type: str = MONEY_TOTAL
) -> Column:
    """Return ``amount / count`` rounded to two decimal places."""
    return rounded_ratio(amount, count, places=2).cast(data_type)


def percent(
    part: ColumnOrName, total: ColumnOrName, data_type: str = SHARE_TYPE
) -> Column:
    """Return ``100 * part / total`` rounded to one decimal place."""
    return (rounded_ratio(part, total, places=3) * 100).cast(data_type)


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return percent(as_column(current) - as_column(previous), previous, PERCENT_TYPE)
