"""The item-grain fact table: row selection, surrogate key lookups and storage layout.

A *candidate* is an item joined to an order, a customer row, a product and a seller, with no blank
required fields. Duplicate order or customer rows fan out the join, and unmatched items are silently
dropped. A candidate is *loadable* if its values parse and its date is in the calendar; any other
candidate is a violation. Full, incremental and streaming loads all share these definitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    month,
    shiftleft,
    when,
    year,
)

from starmart.functions import all_of
from starmart.functions.dates import Calendar, date_key
from starmart.functions.parsing import empty_to_null, parse_valid_rows, parse
from starmart.operators.dedup import filter_non_empty
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import number_indexed_rows, materialize_sorted
from starmart.plans.dimensions import get_next_surrogate_key
from starmart.plans.payments import aggregate_payments
from starmart.schemas import FACT, MONEY, STAGING, WAREHOUSE, natural_key, surrogate_key
from starmart.sources.layer import Layer, Layout
from starmart.sources.staging import Staging

FACT_KEY = surrogate_key(FACT)
ITEM_NUMERIC_TYPES = {
    "order_item_id": "smallint",
    "price": "money",
    "freight_value": "money",
}
PAYMENT_COLUMNS = ["payment_type", "payment_value", "payment_installments"]

# The business columns of a fact row, which stay stable when surrogate keys are reassigned.
CONTENT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "date_sk",
    "order_status",
    "price",
    "freight_value",
    "payment_value",
]

# The dimensions that an item references directly. The others come from its order.
ITEM_DIMENSIONS = ("dim_seller", "dim_product")

# The fact is partitioned by purchase month (yyyymm) and sorted by seller within each partition, so
# partition pruning and Parquet statistics replace indexes. The secondary sort columns break ties.
MONTH_COLUMN = "purchase_month"
FACT_LAYOUT = Layout(partition_by=[MONTH_COLUMN], sorted_by=["seller_sk"])
SECONDARY_SORT_COLUMNS = [
    "date_actual",
    "order_id",
    "order_item_id",
    "customer_sk",
    "product_sk",
    "order_status_sk",
    "price",
    "freight_value",
]


def build_order_headers(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame | None = None,
    within: Calendar | None = None,
) -> DataFrame:
    """Build order-level attributes: status, purchase date, customer and, if given, payments.

    ``within`` filters purchases to a calendar's range; without it, unparseable dates become null.
    Extra columns that the caller added to ``orders`` are passed through.
    """
    headers = _get_dated_orders(orders, within)
    if payments is not None:
        headers = lookup_join(
            headers, _build_order_payments(payments), "order_id", "left"
        )
    return headers.join(_get_customer_id_mapping(customers), "customer_id").drop(
        "customer_id"
    )


def _get_dated_orders(orders: DataFrame, within: Calendar | None = None) -> DataFrame:
    extra_columns = [
        name for name in orders.columns if name not in STAGING["orders"].columns
    ]
    purchase_date = col("order_purchase_timestamp").alias("date_actual")
    headers = orders.select(
        "order_id", "customer_id", "order_status", purchase_date, *extra_columns
    )
    headers = filter_non_empty(headers, "order_status", "date_actual")
    if within:
        return parse_valid_rows(headers, {"date_actual": "date"}).filter(
            within.covers("date_actual")
        )
    return headers.withColumn("date_actual", parse("date_actual", "date"))


def _get_customer_id_mapping(customers: DataFrame) -> DataFrame:
    return filter_non_empty(customers, "customer_unique_id").select(
        "customer_id", "customer_unique_id"
    )


def _build_order_payments(payments: DataFrame) -> DataFrame:
    """Cast per-order payment totals to the fact's types. Overflows become null and are flagged."""
    value = col("total_payment_value")
    installments = col("total_installments")
    cast_value = value.try_cast(MONEY)
    cast_installments = installments.try_cast("smallint")
    return aggregate_payments(payments).select(
        "order_id",
        empty_to_null("dominant_payment_type").alias("payment_type"),
        cast_value.alias("payment_value"),
        cast_installments.alias("payment_installments"),
        (value.isNotNull() & cast_value.isNull()).alias("value_overflows"),
        (installments.isNotNull() & cast_installments.isNull()).alias(
            "installments_overflow"
        ),
    )


def parse_items(items: DataFrame) -> DataFrame:
    """Parse the items that have a price and a freight value. Unparseable numbers become null."""
    parsed_columns = {
        name: parse(name, kind) for name, kind in ITEM_NUMERIC_TYPES.items()
    }
    return _with_total_value(
        filter_non_empty(items, "price", "freight_value").withColumns(parsed_columns)
    )


def parse_valid_items(items: DataFrame) -> DataFrame:
    """Parse items like ``parse_items``, keeping only rows whose numeric columns all parse."""
    return _with_total_value(parse_valid_rows(items, ITEM_NUMERIC_TYPES))


def _with_total_value(items: DataFrame) -> DataFrame:
    total_value = (col("price") + col("freight_value")).try_cast(MONEY)
    return items.withColumn("total_value", total_value).drop("shipping_limit_date")


def with_surrogate_keys(df: DataFrame, warehouse: Layer, *dimensions: str) -> DataFrame:
    """Replace natural keys with stored surrogate keys, dropping rows that lack a required key."""
    for dimension in dimensions:
        join_key = natural_key(dimension)
        sk_column = surrogate_key(dimension)
        how = "inner" if WAREHOUSE[FACT].field(sk_column).required else "left"
        df = lookup_join(
            df, warehouse[dimension].select(join_key, sk_column), join_key, how
        ).drop(join_key)
    return df


def build_keyed_headers(staging: Staging, warehouse: Layer) -> DataFrame:
    """Build order headers with surrogate keys for customer, status and payment type."""
    orders = _build_keyed_orders(staging, warehouse)
    payments = _build_keyed_payments(staging, warehouse)
    return lookup_join(orders, payments, "order_id", "left")


def build_keyed_candidates(staging: Staging, warehouse: Layer) -> DataFrame:
    """Build all candidates, replacing each side's string ids with surrogate keys before joining."""
    items = with_surrogate_keys(
        parse_items(staging["order_items"]), warehouse, *ITEM_DIMENSIONS
    )
    # Both joins are on order_id, so the second reuses the partitioning of the first.
    order_items = lookup_join(
        items, _build_keyed_orders(staging, warehouse), "order_id"
    )
    return lookup_join(
        order_items, _build_keyed_payments(staging, warehouse), "order_id", "left"
    )


def _build_keyed_orders(staging: Staging, warehouse: Layer) -> DataFrame:
    orders = with_surrogate_keys(
        _get_dated_orders(staging["orders"]), warehouse, "dim_order_status"
    )
    customers = with_surrogate_keys(
        _get_customer_id_mapping(staging["customers"]), warehouse, "dim_customer"
    )
    return orders.join(customers, "customer_id").drop("customer_id")


def _build_keyed_payments(staging: Staging, warehouse: Layer) -> DataFrame:
    payments = _build_order_payments(staging["order_payments"])
    return with_surrogate_keys(payments, warehouse, "dim_payment_type")


def materialize_in_storage_order(
    candidates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Materialize keyed candidates in the fact's storage order, with non-loadable rows last.

    Validation reads violations from this copy, and a single sort serves both surrogate key
    assignment and the fact's storage layout.
    """
    in_calendar = calendar.covers("date_actual")
    derived_columns = {
        "date_sk": date_key("date_actual"),
        MONTH_COLUMN: year("date_actual") * 100 + month("date_actual"),
        "in_calendar": in_calendar,
        "loadable": all_of(
            [in_calendar, *map(isnotnull, ITEM_NUMERIC_TYPES)]
        ).eqNullSafe(True),
    }
    # Pack month and seller into one number, as Spark sorts fastest when the first key has few ties.
    month_seller_key = shiftleft(
        derived_columns[MONTH_COLUMN].cast("bigint"), 40
    ) + col("seller_sk")
    df = candidates.withColumn(
        "leading", when(derived_columns["loadable"], month_seller_key)
    )
    sort_columns = [asc_nulls_last("leading"), *SECONDARY_SORT_COLUMNS]
    # Add derived columns after the sort to avoid shuffling and materializing them.
    sorted_candidates = materialize_sorted(
        df.drop("total_value"), sort_columns, dense=True
    )
    return _with_total_value(sorted_candidates.withColumns(derived_columns)).drop(
        "leading", "date_actual"
    )


def build_fact_rows(sorted_candidates: DataFrame, first_key: int = 1) -> DataFrame:
    """Assign fact keys to the loadable rows from ``materialize_in_storage_order``.

    The result is ready to be written partitioned by ``MONTH_COLUMN``.
    """
    numbered = number_indexed_rows(
        sorted_candidates.filter("loadable"), FACT_KEY, first_key
    )
    return numbered.select(*WAREHOUSE[FACT].columns, MONTH_COLUMN).sortWithinPartitions(
        MONTH_COLUMN, FACT_KEY
    )


def build_incremental_fact_rows(
    warehouse: Layer, sorted_candidates: DataFrame
) -> DataFrame:
    """Build fact rows with surrogate keys that the warehouse has never assigned.

    The key counter is published with the fact, so only the first incremental load scans for it.
    """
    first_key = warehouse.notes.get("next_fact_key") or get_next_surrogate_key(
        warehouse, FACT
    )
    warehouse.notes["next_fact_key"] = (
        first_key + sorted_candidates.filter("loadable").count()
    )
    return build_fact_rows(sorted_candidates, first_key)
