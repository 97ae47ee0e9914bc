"""Steps that create, load, truncate and list the tables of a layer."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.item_fact import parse_items
from starmart.plans.staging_load import load_tables
from starmart.quality.audits import count_table_cells, count_table_rows
from starmart.schemas import STAGING
from starmart.sources import catalog
from starmart.sources.layer import open_output_layer
from starmart.sources.staging import tuned_export


def declare_staging(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create any missing staging tables, and compare stored row counts with the exports."""
    staging = open_output_layer(spark, output)
    staging.declare(STAGING.values())
    staging.publish()
    source_counts_df = count_table_rows(tuned_export(spark, folder)).toDF(
        "table_name", "waiting_rows"
    )
    return source_counts_df.join(
        count_table_rows(staging).toDF("table_name", "stored_rows"), "table_name"
    )


def restage(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Drop everything in the staging layer, reload it from the exports, and return row counts."""
    staging = open_output_layer(spark, output)
    load_tables(staging, tuned_export(spark, folder))
    return count_table_rows(staging)


def reload_table(
    spark: SparkSession, folder: str, output: str | None = None, table: str = "orders"
) -> DataFrame:
    """Overwrite one staging table, leaving the others unchanged, and return its cell counts."""
    stored_df = open_output_layer(spark, output).publish_table(
        table, tuned_export(spark, folder)[table]
    )
    return count_table_cells({table: stored_df})


def store_typed_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish priced items cast to the fact table's types, before any join can drop them."""
    items_df = parse_items(tuned_export(spark, folder)["order_items"])
    return open_output_layer(spark, output).publish_table("typed_items", items_df)


def staged_rows(
    spark: SparkSession, folder: str, table: str = "order_items"
) -> DataFrame:
    """Read an exported staging table with its declared schema."""
    return tuned_export(spark, folder)[table]


def register_staging(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = "starmart_staging",
) -> DataFrame:
    """Load the staging layer, register it as a SQL database, and list its tables."""
    staging = open_output_layer(spark, output)
    staging.database = database
    load_tables(staging, tuned_export(spark, folder))
    return catalog.list_tables(spark, database)
