"""Star schema interface for reports, backed by a warehouse or computed from staging on demand.

A report requests the columns it needs, and only the required joins are performed. Both
implementations return the same rows, so each report is written once.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.dates import DEFAULT_CALENDAR, Calendar, date_attributes
from starmart.operators.dedup import filter_non_empty
from starmart.operators.joins import lookup_join
from starmart.plans import dimensions, item_fact
from starmart.plans.refresh import get_warehouse_calendar
from starmart.schemas import DIMENSIONS, FACT, WAREHOUSE, natural_key, surrogate_key
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging, tuned_export

DELIVERED = "delivered"

# Attribute columns of each dimension. The product ``category`` is a derived column.
ATTRIBUTES = {name: WAREHOUSE[name].columns[1:] for name in DIMENSIONS}
ATTRIBUTES["dim_product"].append("category")


def _get_dimension_attributes(dimension: str, columns: Iterable[str]) -> list[str]:
    return [name for name in dict.fromkeys(columns) if name in ATTRIBUTES[dimension]]


def _date_sk(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


class Star(ABC):
    """Read interface for a fact table and its dimensions."""

    calendar: Calendar

    @abstractmethod
    def key(self, dimension: str) -> str:
        """Return the fact table's join key for a dimension, the cheapest column to group by."""

    @abstractmethod
    def sales(self, *columns: str, status: str | None = DELIVERED) -> DataFrame:
        """Return fact rows with the given fact or dimension columns, filtered by status if set."""

    @abstractmethod
    def _members(self, dimension: str) -> DataFrame:
        """Return the rows of a dimension."""

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension. Products get a ``category``: English, else Portuguese, else unknown."""
        df = self._members(name)
        return (
            df.select("*", dimensions.display_category())
            if name == "dim_product"
            else df
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join dimension attributes onto ``df``, which must contain each dimension's ``key``.

        Reports call this after aggregating, to reduce the number of rows joined.
        """
        existing_columns = df.columns
        for dimension in DIMENSIONS:
            missing = _get_dimension_attributes(
                dimension, (name for name in columns if name not in existing_columns)
            )
            if missing:
                key = self.key(dimension)
                df = lookup_join(
                    df, self.dimension(dimension).select(key, *missing), key, "left"
                )
        return df


class StoredStar(Star):
    """A star schema read from a warehouse layer, optionally filtered to a purchase date range."""

    def __init__(self, warehouse: Layer, period: Calendar | None = None) -> None:
        self.warehouse = warehouse
        self.calendar = period or get_warehouse_calendar(warehouse)

    def key(self, dimension: str) -> str:
        return surrogate_key(dimension)

    def fact(self) -> DataFrame:
        """Return the stored fact rows in the period, pruning the partitions of other months."""
        start_sk = _date_sk(self.calendar.first_day)
        end_sk = _date_sk(self.calendar.last_day)
        partition_filter = col(item_fact.MONTH_COLUMN).between(
            start_sk // 100, end_sk // 100
        )
        period_filter = partition_filter & col("date_sk").between(start_sk, end_sk)
        return self.warehouse[FACT].filter(period_filter).drop(item_fact.MONTH_COLUMN)

    def sales(self, *columns: str, status: str | None = DELIVERED) -> DataFrame:
        fact_df = self.fact()
        if status is not None:
            status_df = self.warehouse["dim_order_status"].filter(
                col("order_status") == status
            )
            fact_df = fact_df.join(status_df, "order_status_sk", "left_semi")
        return self.describe(fact_df, *columns).select(*columns)

    def _members(self, dimension: str) -> DataFrame:
        return self.warehouse[dimension]


class StagedStar(Star):
    """The star schema a refresh would load, computed from staging on demand using natural keys.

    Useful for ad hoc reports or for inspecting a batch that failed validation. For many reports on
    the same data, refresh the warehouse once and use ``StoredStar``.
    """

    def __init__(self, staging: Staging, calendar: Calendar = DEFAULT_CALENDAR) -> None:
        self.staging = staging
        self.calendar = calendar

    @classmethod
    def from_export(cls, spark: SparkSession, folder: str) -> "StagedStar":
        """Create a star from a folder of Parquet exports, tuning the session via ``tuned_export``."""
        return cls(tuned_export(spark, folder))

    def key(self, dimension: str) -> str:
        return natural_key(dimension)

    def sales(self, *columns: str, status: str | None = DELIVERED) -> DataFrame:
        items = item_fact.parse_valid_items(self.staging["order_items"])
        for dimension in item_fact.ITEM_DIMENSIONS:
            items = self._with_member(items, dimension, columns)
        # Join orders last: unused id columns have been pruned from the items by then, and
        # downstream per-order operations need no further shuffle.
        fact_df = lookup_join(items, self._headers(columns, status), "order_id")
        return fact_df.withColumns(date_attributes("date_actual", columns)).select(
            *columns
        )

    def _headers(self, columns: Iterable[str], status: str | None) -> DataFrame:
        staging = self.staging
        needs_payments = any(name in item_fact.PAYMENT_COLUMNS for name in columns)
        payments = staging["order_payments"] if needs_payments else None
        headers = item_fact.build_order_headers(
            staging["orders"], staging["customers"], payments, within=self.calendar
        )
        if status is not None:
            headers = headers.filter(col("order_status") == status)
        if self._details("dim_customer", columns):
            headers = self._with_member(headers, "dim_customer", columns)
        return headers

    def _members(self, dimension: str) -> DataFrame:
        if dimension == "dim_date":
            return dimensions.dim_date(
                self.staging["orders"].sparkSession, self.calendar
            )
        return dimensions.build_members(self.staging, dimension)

    def _details(self, dimension: str, columns: Iterable[str]) -> list[str]:
        return [
            name
            for name in _get_dimension_attributes(dimension, columns)
            if name != self.key(dimension)
        ]

    def _with_member(
        self, df: DataFrame, dimension: str, columns: Iterable[str]
    ) -> DataFrame:
        """Keep the rows that have a match in the dimension, and add its requested attributes."""
        key = self.key(dimension)
        attributes = self._details(dimension, columns)
        if attributes:
            return lookup_join(
                df, self.dimension(dimension).select(key, *attributes), key
            )
        # A semi-join is unaffected by duplicate keys, which avoids a shuffle to deduplicate them.
        source_df = self.staging[dimensions.SOURCE_TABLES[dimension]]
        return df.join(filter_non_empty(source_df, key).select(key), key, "left_semi")
