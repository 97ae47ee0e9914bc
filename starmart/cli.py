"""The command line: refresh a mart from CSV files, merge changes into it, and query it."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DEFAULT_CALENDAR, Calendar
from starmart.models import (
    delivery,
    forecast,
    freight,
    recommendations,
    reviews,
    segments,
)
from starmart.plans import orders, places
from starmart.plans.full_refresh import (
    FullRefresh,
    run_full_refresh,
    run_merge,
    run_transform,
)
from starmart.plans.merge import (
    MERGE_VIOLATIONS,
    Batch,
    get_merged_staging,
    open_rejects_layer,
)
from starmart.plans.refresh import get_warehouse_calendar
from starmart.plans.star import StoredStar
from starmart.quality import audits, staging_checks
from starmart.reports import (
    baskets,
    customers,
    estimates,
    extracts,
    fulfilment,
    geography,
    payments,
    products,
    revenue,
    sellers,
)
from starmart.schemas import ORDER_UPDATES_SCHEMA, PRODUCT_UPDATES_SCHEMA, STAGING
from starmart.scratch import discarding_intermediates
from starmart.session import build_session
from starmart.sources.csv_files import MalformedCsv
from starmart.sources.layer import Layer, MissingTable
from starmart.sources.staging import Staging

log = logging.getLogger(__name__)

# Report inputs are injected by parameter name: ``star``, ``staging`` or ``calendar``.
REPORTS_BY_NAME = {
    report.__name__: report
    for report in (
        revenue.monthly_revenue_yoy,
        revenue.monthly_revenue_trend,
        revenue.yearly_revenue_trend,
        revenue.daily_revenue_rolling,
        revenue.sales_cube,
        sellers.top_sellers_per_state,
        sellers.top_sellers,
        sellers.seller_monthly_yoy,
        sellers.seller_scorecard,
        products.top_categories,
        products.top_products_per_category,
        products.product_abc_classes,
        products.revenue_bridge,
        baskets.product_pairs,
        baskets.product_families,
        baskets.product_centrality,
        baskets.frequent_category_sets,
        customers.customers_by_state,
        customers.customer_order_frequency,
        customers.customer_cohort_retention,
        customers.customer_rfm,
        payments.payment_method_mix,
        payments.installment_distribution,
        payments.item_payment_allocation,
        fulfilment.order_status_breakdown,
        fulfilment.delivery_performance,
        fulfilment.fulfilment_stage_times,
        fulfilment.seller_shipping_deadlines,
        fulfilment.review_score_by_delay,
        fulfilment.open_order_backlog,
        fulfilment.shipping_lanes,
        fulfilment.sales_and_late_orders,
        geography.sales_by_state,
        geography.freight_by_distance,
        geography.seller_coverage,
        geography.delivery_hubs,
        estimates.order_value_quantiles,
        extracts.dashboard_extract,
        extracts.customer_sample,
        orders.fact_orders,
        orders.address_history,
        places.city_name_variants,
        staging_checks.column_profiles,
        staging_checks.missing_values,
        staging_checks.duplicate_keys,
        staging_checks.broken_references,
        staging_checks.domain_violations,
        audits.dropped_items,
        audits.grain_warnings,
        audits.price_outliers,
        audits.timeline_anomalies,
        delivery.delivery_days,
        delivery.late_delivery_risk,
        freight.freight_quotes,
        reviews.low_review_probabilities,
        reviews.review_topics,
        forecast.revenue_forecast,
        segments.customer_segments,
        recommendations.recommend_products,
    )
}

# Schemas of the Parquet inputs accepted by the merge command.
CHANGE_SCHEMAS = {
    "order_updates": ORDER_UPDATES_SCHEMA,
    "product_updates": PRODUCT_UPDATES_SCHEMA,
    "orders": STAGING["orders"].schema,
    "customers": STAGING["customers"].schema,
}


class NoPeriod(ValueError):
    """Raised when a period is given for a report that doesn't support date filtering."""


def get_report_inputs(name: str) -> set[str]:
    """Return which of ``star``, ``staging`` and ``calendar`` a report accepts."""
    return inspect.signature(REPORTS_BY_NAME[name]).parameters.keys() & {
        "star",
        "staging",
        "calendar",
    }


def run_report(
    name: str, staging: Staging, warehouse: Layer, period: Calendar | None = None
) -> DataFrame:
    """Run the named report over the full warehouse calendar or the purchases in ``period``."""
    if period and get_report_inputs(name) == {"staging"}:
        raise NoPeriod(
            f"{name} reads all of staging, and can't be limited to a period."
        )
    providers = {
        "staging": lambda: staging,
        "star": lambda: StoredStar(warehouse, period),
        "calendar": lambda: period or get_warehouse_calendar(warehouse),
    }
    return REPORTS_BY_NAME[name](
        **{param: providers[param]() for param in get_report_inputs(name)}
    )


@discarding_intermediates()
def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        return options.run(build_session(), options)
    except (MalformedCsv, MissingTable, NoPeriod) as error:
        log.error("%s", *error.args)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    mart_args = ArgumentParser(add_help=False)
    mart_args.add_argument(
        "mart", help="the folder that holds the staging and warehouse layers"
    )
    period_args = ArgumentParser(add_help=False)
    period_args.add_argument(
        "--first-day", type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    period_args.add_argument(
        "--last-day", type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=100, help="how many rows to print otherwise"
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[mart_args, *parents], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    catalog_args = ArgumentParser(add_help=False)
    catalog_args.add_argument(
        "--database", help="the catalog database that is to show the warehouse"
    )
    refresh = add_command("refresh", _refresh, period_args, catalog_args)
    refresh.add_argument("csv_folder", help="the folder of the nine <table>.csv inputs")
    refresh.add_argument(
        "--file", nargs=2, action="append", metavar=("TABLE", "NAME"), default=[]
    )
    add_command("transform", _transform, period_args, catalog_args)
    merge = add_command("merge", _merge)
    merge.add_argument(
        "order_updates", nargs="?", help="Parquet files of the orders' change log"
    )
    merge.add_argument(
        "--product-updates", help="Parquet files of the products' change log"
    )
    merge.add_argument("--orders", help="Parquet files of further order rows")
    merge.add_argument("--customers", help="Parquet files of further customer rows")
    add_command("report", _report, period_args, output_args).add_argument(
        "name", choices=REPORTS_BY_NAME
    )
    add_command("diff", _diff, output_args).add_argument(
        "--since", type=int, help="a warehouse version"
    )
    add_command("sql", _sql, output_args).add_argument("statement")
    return parser


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Rebuild staging, the warehouse and the standing reports from CSV files."""
    calendar = _resolve_period(options, DEFAULT_CALENDAR)
    file_names = dict(options.file)
    folders = options.csv_folder, options.mart
    return _show_audit(
        run_full_refresh(spark, *folders, calendar, file_names, options.database)
    )


def _transform(spark: SparkSession, options: Namespace) -> int:
    """Rebuild the warehouse and the standing reports from the stored staging, loading nothing."""
    warehouse = Layer(spark, f"{options.mart}/warehouse")
    default = (
        get_warehouse_calendar(warehouse)
        if "calendar" in warehouse.notes
        else DEFAULT_CALENDAR
    )
    calendar = _resolve_period(options, default)
    return _show_audit(run_transform(spark, options.mart, calendar, options.database))


def _show_audit(result: FullRefresh) -> int:
    result.audit.orderBy("section", "name").show(100, truncate=False)
    return 0 if result.published else 1


def _merge(spark: SparkSession, options: Namespace) -> int:
    """Bring the warehouse up to date with a batch of changes, unless that has a fault."""
    paths = {name: path for name in CHANGE_SCHEMAS if (path := getattr(options, name))}
    changes = {
        name: spark.read.schema(CHANGE_SCHEMAS[name]).parquet(paths[name])
        for name in paths
    }
    staging, warehouse = _load_layers(spark, options.mart)
    batch = Batch(" ".join(paths.values()), **changes)
    if run_merge(
        warehouse, staging, Layer(spark, f"{options.mart}/reports"), batch
    ).published:
        return 0
    violations = open_rejects_layer(warehouse)[MERGE_VIOLATIONS]
    violations.filter(violations.batch == batch.name).drop(
        "batch", "record"
    ).distinct().show(truncate=False)
    return 1


def _report(spark: SparkSession, options: Namespace) -> int:
    """Run a report, quality check or model on the published tables."""
    # Staging checks read the latest batch so they can explain why it was rejected.
    is_check = inspect.getmodule(REPORTS_BY_NAME[options.name]) in (
        audits,
        staging_checks,
    )
    is_staging_check = is_check and "star" not in get_report_inputs(options.name)
    staging, warehouse = _load_layers(
        spark, options.mart, newest_staging=is_staging_check
    )
    has_period = options.first_day or options.last_day
    period = (
        _resolve_period(options, get_warehouse_calendar(warehouse))
        if has_period
        else None
    )
    if staging.version == warehouse.notes.get("staging_version"):
        staging = get_merged_staging(warehouse, staging)
    _save_or_show(run_report(options.name, staging, warehouse, period), options)
    return 0


def _diff(spark: SparkSession, options: Namespace) -> int:
    """List the fact rows changed by the last refresh or merge, or by all since a version."""
    _, warehouse = _load_layers(spark, options.mart)
    baseline = Layer(
        spark, warehouse.root, options.since or max(warehouse.version - 1, 0)
    )
    _save_or_show(
        audits.diff_facts(StoredStar(baseline), StoredStar(warehouse)), options
    )
    return 0


def _sql(spark: SparkSession, options: Namespace) -> int:
    """Run a Spark SQL statement on the published tables, which go by their own names."""
    for layer in _load_layers(spark, options.mart):
        for name, df in layer.items():
            df.createOrReplaceTempView(name)
    _save_or_show(spark.sql(options.statement), options)
    return 0


def _load_layers(
    spark: SparkSession, mart: str, newest_staging: bool = False
) -> tuple[Layer, Layer]:
    """Return the staging and warehouse layers.

    Staging is pinned to the version the warehouse was built from unless ``newest_staging`` is set.
    """
    warehouse = Layer(spark, f"{mart}/warehouse")
    version = None if newest_staging else warehouse.notes.get("staging_version")
    return Layer(spark, f"{mart}/staging", version), warehouse


def _resolve_period(options: Namespace, default: Calendar) -> Calendar:
    return Calendar(
        options.first_day or default.first_day, options.last_day or default.last_day
    )


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)
