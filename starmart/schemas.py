"""Schemas and constraints for the staging and warehouse tables.

Schemas are never inferred. Readers, writers and data quality checks all use these definitions.
"""

from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A column definition with its storage type and constraints.

    ``reads_as`` is the logical type a staged string is parsed as (see ``functions.parsing``).
    ``references`` declares a foreign key to the column of the same name in the given table.
    """

    name: str
    type: str = "string"
    length: int | None = None
    reads_as: str | None = None
    required: bool = False
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition with ordered columns and, for staging tables, the expected unique key."""

    name: str
    fields: list[Field]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """Column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return self.fields[self.columns.index(name)]


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# Mirrors the columns of the nine source exports. CSV fields are mapped to columns by position.
STAGING = _index_by_name(
    Table(
        "customers",
        [
            Field("customer_id", length=50, required=True),
            Field("customer_unique_id", length=50, required=True),
            Field("customer_zip_code_prefix", length=10),
            Field("customer_city", length=100),
            Field("customer_state", length=2),
        ],
        key=("customer_id",),
    ),
    Table(
        "orders",
        [
            Field("order_id", length=50, required=True),
            Field("customer_id", length=50, required=True, references="customers"),
            Field("order_status", length=20, required=True),
            Field("order_purchase_timestamp", reads_as="time", required=True),
            Field("order_approved_at", reads_as="time"),
            Field("order_delivered_carrier_date", reads_as="time"),
            Field("order_delivered_customer_date", reads_as="time"),
            Field("order_estimated_delivery_date", reads_as="time"),
        ],
        key=("order_id",),
    ),
    Table(
        "order_items",
        [
            Field("order_id", length=50, required=True, references="orders"),
            Field("order_item_id", reads_as="smallint", required=True),
            Field("product_id", length=50, required=True, references="products"),
            Field("seller_id", length=50, required=True, references="sellers"),
            Field("shipping_limit_date", reads_as="time"),
            Field("price", reads_as="money", required=True),
            Field("freight_value", reads_as="money", required=True),
        ],
        key=("order_id", "order_item_id"),
    ),
    Table(
        "order_payments",
        [
            Field("order_id", length=50, references="orders"),
            Field("payment_sequential", reads_as="smallint"),
            Field("payment_type", length=20),
            Field("payment_installments", reads_as="int"),
            Field("payment_value", reads_as="number"),
        ],
        key=("order_id", "payment_sequential"),
    ),
    Table(
        "order_reviews",
        [
            Field("review_id", length=50),
            Field("order_id", length=50, references="orders"),
            Field("review_score", reads_as="smallint"),
            Field("review_comment_title"),
            Field("review_comment_message"),
            Field("review_creation_date", reads_as="time"),
            Field("review_answer_timestamp", reads_as="time"),
        ],
        key=("review_id",),
    ),
    Table(
        "products",
        [
            Field("product_id", length=50, required=True),
            Field(
                "product_category_name", length=100, references="category_translation"
            ),
            Field("product_name_length", reads_as="int"),
            Field("product_description_length", reads_as="int"),
            Field("product_photos_qty", reads_as="smallint"),
            Field("product_weight_g", reads_as="int"),
            Field("product_length_cm", reads_as="int"),
            Field("product_height_cm", reads_as="int"),
            Field("product_width_cm", reads_as="int"),
        ],
        key=("product_id",),
    ),
    Table(
        "sellers",
        [
            Field("seller_id", length=50, required=True),
            Field("seller_zip_code_prefix", length=10),
            Field("seller_city", length=100),
            Field("seller_state", length=2),
        ],
        key=("seller_id",),
    ),
    Table(
        "geolocation",
        [
            Field("geolocation_zip_code_prefix", length=10),
            Field("geolocation_lat", reads_as="number"),
            Field("geolocation_lng", reads_as="number"),
            Field("geolocation_city", length=100),
            Field("geolocation_state", length=2),
        ],
    ),
    Table(
        "category_translation",
        [
            Field("product_category_name", length=100),
            Field("product_category_name_english", length=100),
        ],
        key=("product_category_name",),
    ),
)

# The star schema. A table's first column is its surrogate key, and a dimension's second is its
# natural key. Both must be unique.
WAREHOUSE = _index_by_name(
    Table(
        "dim_date",
        [
            Field("date_sk", "int", required=True),
            Field("date_actual", "date", required=True),
            Field("year", "smallint", required=True),
            Field("quarter", "smallint", required=True),
            Field("month", "smallint", required=True),
            Field("month_name", length=10, required=True),
            Field("day", "smallint", required=True),
            Field("day_of_week", "smallint", required=True),
            Field("day_name", length=10, required=True),
            Field("is_weekend", "boolean", required=True),
            Field("week_of_year", "smallint", required=True),
        ],
    ),
    Table(
        "dim_customer",
        [
            Field("customer_sk", "int", required=True),
            Field("customer_unique_id", length=50, required=True),
            Field("customer_city", length=100),
            Field("customer_state", length=2),
            Field("customer_zip_code_prefix", length=10),
        ],
    ),
    Table(
        "dim_product",
        [
            Field("product_sk", "int", required=True),
            Field("product_id", length=50, required=True),
            Field("product_category_pt", length=100),
            Field("product_category_en", length=100),
            Field("product_weight_g", "int"),
            Field("product_length_cm", "int"),
            Field("product_height_cm", "int"),
            Field("product_width_cm", "int"),
            Field("product_photos_qty", "smallint"),
        ],
    ),
    Table(
        "dim_seller",
        [
            Field("seller_sk", "int", required=True),
            Field("seller_id", length=50, required=True),
            Field("seller_city", length=100),
            Field("seller_state", length=2),
            Field("seller_zip_code_prefix", length=10),
        ],
    ),
    Table(
        "dim_order_status",
        [
            Field("order_status_sk", "int", required=True),
            Field("order_status", length=20, required=True),
        ],
    ),
    Table(
        "dim_payment_type",
        [
            Field("payment_type_sk", "int", required=True),
            Field("payment_type", length=20, required=True),
        ],
    ),
    Table(
        "fact_order_items",
        [
            Field("order_item_fact_sk", "bigint", required=True),
            Field("order_id", length=50, required=True),
            Field("order_item_id", "smallint", required=True),
            Field("customer_sk", "int", required=True, references="dim_customer"),
            Field("product_sk", "int", required=True, references="dim_product"),
            Field("seller_sk", "int", required=True, references="dim_seller"),
            Field("date_sk", "int", required=True, references="dim_date"),
            Field(
                "order_status_sk", "int", required=True, references="dim_order_status"
            ),
            Field("payment_type_sk", "int", references="dim_payment_type"),
            Field("price", MONEY, required=True),
            Field("freight_value", MONEY, required=True),
            Field("payment_value", MONEY),
            Field("payment_installments", "smallint"),
            Field("total_value", MONEY),
        ],
    ),
)

FACT = "fact_order_items"
DIMENSIONS = [name for name in WAREHOUSE if name != FACT]

# Each change log entry holds the full after-image of the order or product.
ORDER_UPDATES_SCHEMA = (
    "update_id bigint, changed_at timestamp_ntz, exported_at timestamp_ntz, "
    + STAGING["orders"].schema
)
PRODUCT_UPDATES_SCHEMA = (
    "update_id bigint, changed_at timestamp_ntz, batch_number int, "
    + STAGING["products"].schema
)
LANDED_FILES_SCHEMA = (
    "file_id bigint, landed_at timestamp_ntz, table_name string, content string"
)


def surrogate_key(table: str) -> str:
    """Return the surrogate key column of a warehouse table."""
    return WAREHOUSE[table].columns[0]


def natural_key(dimension: str) -> str:
    """Return the natural key column, which identifies a dimension member in the source data."""
    return WAREHOUSE[dimension].columns[1]
