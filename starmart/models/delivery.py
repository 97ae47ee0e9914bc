"""Predict delivery duration and late-delivery risk at purchase time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from starmart.functions.dates import days_between, seconds_between
from starmart.models import training
from starmart.models.training import DEFAULT_CUTOFF, RIDGE, soft_clip
from starmart.operators.joins import lookup_join
from starmart.plans import dimensions
from starmart.plans.orders import with_customer_attributes
from starmart.plans.places import (
    CUSTOMER_ZIP,
    SELLER_ZIP,
    with_distance,
    build_zip_positions,
)
from starmart.reports.fulfilment import get_delivered_orders
from starmart.scratch import materialize
from starmart.session import run_concurrently
from starmart.sources.staging import Staging

FEATURES = ["log_promised_days", "km", "root_km", "seller_pace", "log_sellers"]
# Smoothing pseudo-count that shrinks the pace of sellers with few orders toward the global mean.
PRIOR_ORDERS = 5
SECONDS_PER_DAY = 86_400


def delivery_days(staging: Staging, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return actual and predicted delivery days for orders purchased on or after the cutoff.

    The linear model is fitted to log-transformed days, so that rare, very slow deliveries don't
    skew predictions for typical orders.
    """
    orders = get_delivered_orders(staging).filter(
        col("purchased_at") <= col("delivered_at")
    )
    actual_days = days_between("purchased_at", "delivered_at")
    dataset = build_order_features(orders, staging, cutoff)
    dataset = dataset.withColumns(
        {"actual_days": actual_days, "label": log1p(actual_days)}
    )
    train_df, test_df = training.split_at_cutoff(dataset, "purchased_at", cutoff)
    model = training.fit(train_df, FEATURES, LinearRegression(regParam=RIDGE))
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    predictions = training.predict(model, test_df, "predicted_days", predicted_days)
    return predictions.select("order_id", "actual_days", "predicted_days")


def late_delivery_risk(staging: Staging, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the late flag and predicted risk for orders purchased on or after the cutoff."""
    orders = get_delivered_orders(staging, "purchased_at", "estimated_at")
    is_late = days_between("estimated_at", "delivered_at") > 0
    dataset = build_order_features(orders, staging, cutoff)
    dataset = dataset.withColumns({"is_late": is_late, "label": is_late.cast("double")})
    train_df, test_df = training.split_at_cutoff(dataset, "purchased_at", cutoff)
    model = training.fit(
        train_df, FEATURES, LogisticRegression(regParam=RIDGE, tol=1e-5)
    )
    predictions = training.predict(model, test_df, "risk", training.probability())
    return predictions.select("order_id", "is_late", "risk")


def build_order_features(
    orders: DataFrame, staging: Staging, cutoff: date
) -> DataFrame:
    """Return order timelines with the purchase-time ``FEATURES``.

    Each order takes the maximum distance and pace across its sellers. Seller pace measures
    purchase-to-shipment handling time on orders purchased before the cutoff.
    """
    handling_days = seconds_between("purchased_at", "shipped_at") / SECONDS_PER_DAY
    is_handling_known = training.is_before("purchased_at", cutoff) & (
        handling_days >= 0
    )
    enriched_orders = with_customer_attributes(orders, staging["customers"]).select(
        "order_id",
        "purchased_at",
        "delivered_at",
        "estimated_at",
        CUSTOMER_ZIP,
        when(is_handling_known, log1p(handling_days)).alias("handling"),
    )
    materialized_orders, zip_positions = run_concurrently(
        orders.sparkSession,
        lambda: materialize(enriched_orders),
        lambda: build_zip_positions(staging["geolocation"]),
    )
    shipment_features = (
        _with_seller_pace(_build_shipments(materialized_orders, staging, zip_positions))
        .groupBy("order_id")
        .agg(
            F.max("km").alias("km"),
            F.max("seller_pace").alias("seller_pace"),
            log1p(count("*")).alias("log_sellers"),
        )
    )
    promised_days = days_between("purchased_at", "estimated_at")
    features_df = materialized_orders.drop(CUSTOMER_ZIP, "handling").join(
        shipment_features, "order_id", "left"
    )
    derived_features = {
        "log_promised_days": soft_clip(promised_days),
        "root_km": sqrt("km"),
    }
    return materialize(
        features_df.withColumns(derived_features).fillna(0, ["log_sellers"])
    )


def _build_shipments(
    orders: DataFrame, staging: Staging, zip_positions: DataFrame
) -> DataFrame:
    """Materialize one row per order and seller, with handling time and shipping distance."""
    order_sellers = staging["order_items"].select("order_id", "seller_id").distinct()
    origins = dimensions.build_seller_members(staging["sellers"]).select(
        "seller_id", SELLER_ZIP
    )
    destinations = orders.select("order_id", CUSTOMER_ZIP, "handling")
    shipments = lookup_join(
        lookup_join(order_sellers, origins, "seller_id"), destinations, "order_id"
    )
    return materialize(
        with_distance(shipments, zip_positions).drop(SELLER_ZIP, CUSTOMER_ZIP)
    )


def _with_seller_pace(shipments: DataFrame) -> DataFrame:
    """Add ``seller_pace``, the seller's smoothed leave-one-out mean handling-time residual."""
    global_mean = shipments.agg(avg("handling")).first()[0] or 0.0
    residual = coalesce(col("handling") - global_mean, lit(0.0))
    seller_stats = shipments.groupBy("seller_id").agg(
        F.sum(residual).alias("all_excess"), count("handling").alias("all_orders")
    )
    other_order_count = col("all_orders") - isnotnull("handling").cast("int")
    pace = (col("all_excess") - residual) / (other_order_count + PRIOR_ORDERS)
    return lookup_join(shipments, seller_stats, "seller_id").withColumn(
        "seller_pace", pace
    )
