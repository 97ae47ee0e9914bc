"""The warehouse calendar and date arithmetic independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

from starmart.functions import ColumnOrName, as_column

SUNDAY, SATURDAY = 0, 6


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the warehouse."""

    first_day: date = date(2016, 1, 1)
    last_day: date = date(2018, 12, 31)

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before {self.first_day}."
            )

    @property
    def day_after(self) -> date:
        """The exclusive end date of the calendar."""
        return self.last_day + timedelta(days=1)

    def covers(self, day: ColumnOrName) -> Column:
        """Check whether a date falls within the calendar."""
        return as_column(day).between(
            date_literal(self.first_day), date_literal(self.last_day)
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``date_actual`` row per day."""
        dates = sequence(date_literal(self.first_day), date_literal(self.last_day))
        return spark.tvf.explode(dates).toDF("date_actual")


DEFAULT_CALENDAR = Calendar()


def date_literal(day: date) -> Column:
    """Build a date literal via a string so time zone or calendar conversions can't shift it."""
    return lit(day.isoformat()).cast("date")


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def _day_of_week(day: ColumnOrName) -> Column:
    return dayofweek(day) - 1


# Date dimension columns, as functions of a date. The week is the ISO week but the year is the
# calendar year, so 2016-01-01 falls in week 53.
DATE_ATTRIBUTES = {
    "date_sk": date_key,
    "year": lambda day: year(day).cast("smallint"),
    "quarter": lambda day: quarter(day).cast("smallint"),
    "month": lambda day: month(day).cast("smallint"),
    "month_name": lambda day: date_format(day, "MMMM"),
    "day": lambda day: dayofmonth(day).cast("smallint"),
    "day_of_week": lambda day: _day_of_week(day).cast("smallint"),
    "day_name": lambda day: date_format(day, "EEEE"),
    "is_weekend": lambda day: _day_of_week(day).isin(SUNDAY, SATURDAY),
    "week_of_year": lambda day: weekofyear(day).cast("smallint"),
}


def date_attributes(
    day: ColumnOrName, names: Iterable[str] = DATE_ATTRIBUTES
) -> dict[str, Column]:
    """Derive the named date dimension columns from a date, ignoring unknown names."""
    return {
        name: DATE_ATTRIBUTES[name](day) for name in names if name in DATE_ATTRIBUTES
    }


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(20,6)")).cast(
        "bigint"
    )


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), time)


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding ``date_trunc``'s time zone conversion."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))
