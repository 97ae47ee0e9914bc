"""End-to-end pipeline: CSV files to staging, the warehouse, audits and the two standard reports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.functions.dates import DEFAULT_CALENDAR, Calendar
from starmart.operators.joins import union_all
from starmart.plans.merge import Batch, build_merge
from starmart.plans.refresh import Refresh, build_warehouse, publish_if_valid
from starmart.plans.staging_load import load_csv_folder
from starmart.plans.star import StoredStar
from starmart.quality.audits import reconciliation, count_table_rows
from starmart.reports.revenue import monthly_revenue_yoy
from starmart.reports.sellers import top_sellers_per_state
from starmart.schemas import FACT
from starmart.session import map_concurrently
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

STANDING_REPORTS = (monthly_revenue_yoy, top_sellers_per_state)


@dataclass(frozen=True)
class FullRefresh(Refresh):
    """A refresh result with an audit table of ``row_count`` per ``section`` and ``name``."""

    audit: DataFrame


def run_full_refresh(
    spark: SparkSession,
    csv_folder: str,
    output_path: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    file_names: Mapping[str, str] | None = None,
    database: str | None = None,
) -> FullRefresh:
    """Load CSV files into the ``staging`` layer under ``output_path``, then ``run_transform``."""
    load_csv_folder(Layer(spark, f"{output_path}/staging"), csv_folder, file_names)
    return run_transform(spark, output_path, calendar, database)


def run_transform(
    spark: SparkSession,
    output_path: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    database: str | None = None,
) -> FullRefresh:
    """Rebuild the ``warehouse``, ``reports`` and ``audit`` layers from the existing staging layer.

    All writes finish before anything is published, so a failure leaves all three layers unchanged.
    If the warehouse fails validation, only the audit is published. It then describes the rejected
    batch and lists the validation failures in its layer's notes. ``database`` is where the tables
    are registered for SQL access.
    """
    staging = Layer(spark, f"{output_path}/staging")
    warehouse = Layer(spark, f"{output_path}/warehouse")
    warehouse.database = database or warehouse.database
    refresh_result = build_warehouse(warehouse, staging, calendar)
    reports = Layer(spark, f"{output_path}/reports")
    _write_reports(reports, StoredStar(warehouse))

    reconciliation_counts = reconciliation(staging["order_items"], warehouse[FACT])
    sections = {
        "staging": count_table_rows(staging),
        "warehouse": count_table_rows(warehouse),
        "reconciliation": reconciliation_counts.unpivot(
            [], reconciliation_counts.columns, "name", "row_count"
        ),
        "report": count_table_rows(reports),
    }
    audit = union_all(
        counts.toDF("name", "row_count").select(
            lit(section).alias("section"),
            "*",
            lit(refresh_result.published).alias("published"),
        )
        for section, counts in sections.items()
    )
    audit_layer = Layer(spark, f"{output_path}/audit")
    audit_layer.notes["faults"] = [fault._asdict() for fault in refresh_result.faults]
    audit_layer.write("audit", audit.hint("rebalance"))

    if publish_if_valid(refresh_result).published:
        reports.publish()
    audit_layer.publish()
    return FullRefresh(warehouse, refresh_result.faults, audit_layer["audit"])


def run_merge(
    warehouse: Layer, staging: Staging, reports: Layer, batch: Batch
) -> Refresh:
    """Merge a batch into the warehouse and rebuild the reports, publishing both only if valid."""
    merge_result = build_merge(warehouse, staging, batch)
    _write_reports(reports, StoredStar(warehouse))
    if publish_if_valid(merge_result).published:
        reports.publish()
    return merge_result


def _write_reports(reports: Layer, star: StoredStar) -> None:
    results = {report.__name__: report(star) for report in STANDING_REPORTS}
    reports.reset()
    map_concurrently(
        reports.spark, lambda name: reports.write(name, results[name]), results
    )
