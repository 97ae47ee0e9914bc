"""Zip prefix positions and standardized city names, from noisy address and geolocation data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, when

from starmart.functions import geo
from starmart.functions.parsing import parse_valid_rows
from starmart.functions.text import normalize_name
from starmart.operators.dedup import filter_non_empty, null_safe_max_by
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.ranking import compute_exact_medians
from starmart.operators.skew import apply_with_skew_isolation
from starmart.schemas import STAGING
from starmart.scratch import materialize
from starmart.sources.staging import Staging

ZIP = "zip_code_prefix"
CUSTOMER_ZIP = "customer_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"

# The staging tables that hold addresses, mapped to their column name prefixes.
ADDRESS_TABLES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}


def select_geolocation_points(geolocation: DataFrame) -> DataFrame:
    """Select the staged geolocation points that have a zip prefix, with short column names."""
    df = geolocation.select(STAGING["geolocation"].columns)
    return filter_non_empty(df.toDF(ZIP, "latitude", "longitude", "city", "state"), ZIP)


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude of each zip prefix's distinct in-range points.

    The median is robust to outliers caused by a missing minus sign.
    """
    return apply_with_skew_isolation(
        select_geolocation_points(geolocation), ZIP, _compute_median_coordinates
    )


def _compute_median_coordinates(rows: DataFrame, hot: bool) -> DataFrame:
    axes = ["latitude", "longitude"]
    in_range = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    points = parse_valid_rows(
        rows.select(ZIP, *axes), dict.fromkeys(axes, "number")
    ).filter(in_range)
    if not hot:
        # Repartition once so that the following steps need no further shuffle.
        points = points.repartition(ZIP)
    axis_values = points.distinct().select(
        ZIP, posexplode(array(*axes).cast("array<double>")).alias("axis", "degrees")
    )
    return (
        compute_exact_medians(axis_values, [ZIP, "axis"], "degrees", hot)
        .groupBy(ZIP)
        .agg(
            *(
                F.max(when(col("axis") == index, col("median"))).alias(axis)
                for index, axis in enumerate(axes)
            ),
            F.max("value_count").alias("point_count"),
        )
    )


def build_dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return the coordinates and most frequent city and state per zip prefix with a valid point."""
    df = compute_zip_coordinates(geolocation)
    for column in ("city", "state"):
        value_counts = (
            filter_non_empty(select_geolocation_points(geolocation), column)
            .groupBy(ZIP, column)
            .count()
        )
        most_frequent = value_counts.groupBy(ZIP).agg(
            null_safe_max_by(column, col("count")).alias(column)
        )
        df = df.join(most_frequent, ZIP, "left")
    return df


def build_zip_positions(geolocation: DataFrame) -> DataFrame:
    """Materialize the ``position`` of each zip prefix, for use with ``with_zip_position``."""
    position = geo.position("latitude", "longitude").alias("position")
    return materialize(compute_zip_coordinates(geolocation).select(ZIP, position))


def with_zip_position(
    rows: DataFrame, positions: DataFrame, zip_column: str, alias: str = "position"
) -> DataFrame:
    """Add the position of the zip prefix in ``zip_column``; null if it has none."""
    return lookup_join(rows, positions.toDF(zip_column, alias), zip_column, "left")


def with_distance(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the ``km`` between seller and customer zip prefixes; null if either has no position."""
    rows = with_zip_position(
        with_zip_position(rows, positions, SELLER_ZIP, "origin"),
        positions,
        CUSTOMER_ZIP,
        "goal",
    )
    return rows.withColumn("km", geo.distance_km("origin", "goal")).drop(
        "origin", "goal"
    )


def union_addresses(staging: Staging) -> DataFrame:
    """Union the state and city of all customer, seller and geolocation rows, tagged by ``source``."""
    return union_all(
        staging[table]
        .select(lit(table), f"{prefix}_state", f"{prefix}_city")
        .toDF("source", "state", "city")
        for table, prefix in ADDRESS_TABLES.items()
    )


def city_name_variants(staging: Staging) -> DataFrame:
    """Map every spelling of a city within a state to that city's most frequent spelling."""
    variants = materialize(
        filter_non_empty(union_addresses(staging), "state", "city")
        .groupBy("state", "city")
        .agg(count("*").alias("row_count"))
        .withColumn("city_key", normalize_name("city"))
    )
    keyed = variants.withColumn("place", struct("state", "city_key"))
    standard_city = null_safe_max_by("city", col("row_count")).alias("standard_city")
    return lookup_join(keyed, keyed.groupBy("place").agg(standard_city), "place").drop(
        "place"
    )
