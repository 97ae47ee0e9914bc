"""The six dimensions of the star schema, built from staging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.functions import ColumnOrName
from starmart.functions.dates import Calendar, date_attributes
from starmart.functions.parsing import empty_to_null, parse
from starmart.operators.dedup import (
    get_distinct_values,
    filter_non_empty,
    get_first_row_per_key,
)
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import number_rows
from starmart.schemas import STAGING, WAREHOUSE, natural_key, surrogate_key
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

CUSTOMER_ADDRESS_COLUMNS = [
    "customer_city",
    "customer_state",
    "customer_zip_code_prefix",
]
PRODUCT_NUMERIC_COLUMNS = [
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
]

# The source staging table of each dimension. The date dimension is generated instead.
SOURCE_TABLES = {
    "dim_customer": "customers",
    "dim_product": "products",
    "dim_seller": "sellers",
    "dim_order_status": "orders",
    "dim_payment_type": "order_payments",
}


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match a warehouse table's schema."""
    return rows.select(
        *(col(field.name).cast(field.type) for field in WAREHOUSE[table].fields)
    )


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension with one row per calendar day, keyed by yyyymmdd."""
    return conform_to_schema(
        calendar.days(spark).withColumns(date_attributes("date_actual")), "dim_date"
    )


def build_customer_members(customers: DataFrame) -> DataFrame:
    """Deduplicate on ``customer_unique_id``, keeping the smallest ``customer_id`` and its address.

    The source creates a new customer row for every order, so a customer can have many addresses.
    """
    valid_customers = filter_non_empty(customers, "customer_unique_id")
    return get_first_row_per_key(
        valid_customers.select(
            "customer_unique_id", "customer_id", *CUSTOMER_ADDRESS_COLUMNS
        ),
        "customer_unique_id",
    )


def build_product_members(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Deduplicate products, parse numeric columns and add both category names, where known."""
    schema = STAGING["products"]
    translated = lookup_join(
        get_first_row_per_key(filter_non_empty(products, "product_id"), "product_id"),
        get_first_row_per_key(translations, "product_category_name"),
        "product_category_name",
        "left",
    )
    return translated.select(
        "product_id",
        empty_to_null("product_category_name").alias("product_category_pt"),
        empty_to_null("product_category_name_english").alias("product_category_en"),
        *(
            parse(name, schema.field(name).reads_as).alias(name)
            for name in PRODUCT_NUMERIC_COLUMNS
        ),
    )


def display_category(
    english_col: ColumnOrName = "product_category_en",
    portuguese_col: ColumnOrName = "product_category_pt",
) -> Column:
    """Return the ``category`` for reports: English, falling back to Portuguese, then unknown."""
    return coalesce(english_col, portuguese_col, lit("unknown")).alias("category")


def build_seller_members(sellers: DataFrame) -> DataFrame:
    """Deduplicate sellers on ``seller_id``, keeping the staged address unchanged."""
    return get_first_row_per_key(filter_non_empty(sellers, "seller_id"), "seller_id")


def get_member_keys(staging: Staging, dimension: str) -> DataFrame:
    """Return a dimension's distinct natural keys, which is cheaper than deduplicating full rows."""
    return get_distinct_values(
        staging[SOURCE_TABLES[dimension]], natural_key(dimension)
    )


def build_members(staging: Staging, dimension: str) -> DataFrame:
    """Build a dimension's rows without surrogate keys."""
    match dimension:
        case "dim_customer":
            return build_customer_members(staging["customers"]).drop("customer_id")
        case "dim_product":
            return build_product_members(
                staging["products"], staging["category_translation"]
            )
        case "dim_seller":
            return build_seller_members(staging["sellers"])
    return get_member_keys(staging, dimension)


def assign_surrogate_keys(
    members: DataFrame, dimension: str, start: int = 1
) -> DataFrame:
    """Assign surrogate keys from ``start`` in natural key order, so reruns are deterministic."""
    key = surrogate_key(dimension)
    numbered = number_rows(members, key, [natural_key(dimension)], start, dense=True)
    # A key that overflows its type becomes null and fails validation.
    return numbered.select(
        col(key).try_cast(WAREHOUSE[dimension].field(key).type), *members.columns
    )


def get_next_surrogate_key(warehouse: Layer, table: str) -> int:
    """Return the table's maximum surrogate key plus one, or 1 if the table is missing or empty."""
    if table not in warehouse:
        return 1
    return (warehouse[table].agg(F.max(surrogate_key(table))).first()[0] or 0) + 1


def build_dimension(staging: Staging, dimension: str) -> DataFrame:
    """Build a dimension other than ``dim_date``, with surrogate keys and its warehouse schema."""
    return conform_to_schema(
        assign_surrogate_keys(build_members(staging, dimension), dimension), dimension
    )
