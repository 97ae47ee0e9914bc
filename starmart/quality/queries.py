"""Entry points that run each data quality check on a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import semi_join
from starmart.plans.incremental import apply_order_updates
from starmart.plans.payments import compute_order_balances
from starmart.plans.staging_load import AUDIT_COLUMNS, validate_files
from starmart.plans.star import StagedStar
from starmart.quality import audits, staging_checks
from starmart.sources.layer import open_output_layer
from starmart.sources.staging import tuned_export


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed CSV file's validation status and its first malformed record, if any."""
    return validate_files(tuned_export(spark, folder).landed_files()).select(
        AUDIT_COLUMNS
    )


def staging_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each staging table, largest first."""
    return audits.count_table_rows(tuned_export(spark, folder))


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the distinct values, lengths and most frequent value of every staging column."""
    return staging_checks.column_profiles(tuned_export(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check for missing values in the staging columns that the warehouse requires."""
    return staging_checks.missing_values(tuned_export(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check for duplicate natural keys in staging."""
    return staging_checks.duplicate_keys(tuned_export(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check for orphaned foreign keys in staging."""
    return staging_checks.broken_references(tuned_export(spark, folder))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Check for staged values that are unparseable or exceed their column's maximum length."""
    return staging_checks.domain_violations(tuned_export(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sellers, products and orders that account for at least 0.5% of staged items."""
    items = tuned_export(spark, folder)["order_items"]
    return staging_checks.find_heavy_hitters(
        items, ["seller_id", "product_id", "order_id"]
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the staged item count with the resulting fact row count."""
    star = StagedStar.from_export(spark, folder)
    return audits.reconciliation(
        star.staging["order_items"], star.sales("order_id", status=None)
    )


def dropped_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the staged items excluded from the fact table, with the reason for each."""
    dropped_df = audits.dropped_items(tuned_export(spark, folder))
    return open_output_layer(spark, output).publish_table("dropped_items", dropped_df)


def pending_fact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the merge and return the fact rows that the change log would add and remove."""
    export = tuned_export(spark, folder)
    updates = export.order_updates()
    affected_staging = {
        **export,
        "orders": semi_join(export["orders"], updates, "order_id"),
    }
    return audits.diff_facts(
        StagedStar(affected_staging),
        StagedStar(apply_order_updates(affected_staging, updates)),
    )


def fact_grain_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order items that are duplicated in the fact table."""
    return audits.grain_warnings(StagedStar.from_export(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows priced far from their product's median price."""
    return audits.price_outliers(StagedStar.from_export(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the billed and paid amounts of each order."""
    staging = tuned_export(spark, folder)
    return compute_order_balances(staging["order_items"], staging["order_payments"])


def order_timeline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose status and timestamps are inconsistent."""
    return audits.timeline_anomalies(tuned_export(spark, folder))
