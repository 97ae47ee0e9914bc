"""Geographic reports: sales by state, shipping distance, seller coverage and hub placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, lit

from starmart.functions import geo
from starmart.functions.amounts import average
from starmart.operators.dedup import filter_non_empty
from starmart.operators.meeting_points import compute_geometric_medians
from starmart.operators.spatial import find_nearest_and_radius_weight
from starmart.plans.places import (
    CUSTOMER_ZIP,
    SELLER_ZIP,
    with_zip_position,
    with_distance,
    build_zip_positions,
)
from starmart.plans.star import Star
from starmart.reports import measures
from starmart.scratch import materialize
from starmart.sources.staging import Staging


def sales_by_state(star: Star) -> DataFrame:
    """Return revenue, freight, item count and order count per customer state for the sales map."""
    return (
        star.sales("customer_state", "order_id", "price", "freight_value")
        .groupBy("customer_state")
        .agg(
            measures.revenue(),
            measures.total_freight(),
            measures.items_sold(),
            measures.orders_count(),
        )
    )


def freight_by_distance(star: Star, staging: Staging, band_km: int = 250) -> DataFrame:
    """Return item count, revenue and freight per seller-to-customer distance band."""
    sales = star.sales(SELLER_ZIP, CUSTOMER_ZIP, "price", "freight_value")
    distance_band = (floor(col("km") / band_km) * band_km).cast("int")
    return (
        with_distance(sales, build_zip_positions(staging["geolocation"]))
        .groupBy(distance_band.alias("band_km"))
        .agg(
            measures.items_sold(),
            measures.revenue(),
            measures.total_freight(),
            average(F.sum("freight_value"), count("*")).alias("avg_freight"),
            avg("km").alias("avg_km"),
        )
    )


def seller_coverage(star: Star, staging: Staging, radius_km: int = 50) -> DataFrame:
    """Return customer count, sellers within the radius and nearest seller per customer zip prefix."""
    positions = build_zip_positions(staging["geolocation"])
    customer_zips = (
        star.dimension("dim_customer").groupBy(col(CUSTOMER_ZIP).alias("place")).count()
    )
    customer_zips = materialize(
        with_zip_position(customer_zips, positions, "place").dropna(subset="position")
    )
    seller_zips = (
        star.dimension("dim_seller")
        .groupBy(SELLER_ZIP)
        .agg(F.min("seller_id").alias("site"), count("*").alias("weight"))
    )
    seller_zips = with_zip_position(seller_zips, positions, SELLER_ZIP).dropna(
        subset="position"
    )
    return customer_zips.join(
        find_nearest_and_radius_weight(customer_zips, seller_zips, radius_km),
        "place",
        "left",
    ).select(
        col("place").alias("zip_code_prefix"),
        col("count").alias("customers"),
        coalesce("weight_within", lit(0)).alias(f"sellers_within_{radius_km}km"),
        col("nearest_site").alias("nearest_seller_id"),
        "nearest_km",
    )


def delivery_hubs(star: Star, staging: Staging) -> DataFrame:
    """Compute the geometric median of delivered order locations for each customer state."""
    customer_key = star.key("dim_customer")
    order_counts = (
        star.sales(customer_key, "order_id")
        .groupBy(customer_key)
        .agg(measures.orders_count())
    )
    demand = (
        filter_non_empty(
            star.describe(order_counts, "customer_state", CUSTOMER_ZIP),
            "customer_state",
        )
        .groupBy("customer_state", CUSTOMER_ZIP)
        .agg(F.sum("orders_count").alias("weight"))
    )
    demand_points = with_zip_position(
        demand, build_zip_positions(staging["geolocation"]), CUSTOMER_ZIP
    )
    return compute_geometric_medians(
        demand_points.dropna(subset="position"), "customer_state"
    ).select(
        "customer_state",
        col("weight").alias("orders_count"),
        geo.latitude_of("point").alias("hub_latitude"),
        geo.longitude_of("point").alias("hub_longitude"),
        "mean_km",
    )
