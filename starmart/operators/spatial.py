"""Nearest-neighbour and radius searches over sites. Positions use the ``functions.geo`` format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starmart.functions import geo
from starmart.functions.geo import AXES
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

# Cells per axis of the globe's bounding cube, from octants down to cells of about 1.5 km.
GRID_RESOLUTIONS = (2, 8, 32, 128, 512, 2048, 8192)
# In earth radii. Prevents floating-point error from affecting which cells are searched.
EPSILON = 1e-12


def find_nearest_and_radius_weight(
    places: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Find each place's nearest site at any distance and the total site weight within a radius.

    ``places`` has a unique ``place`` and a ``position``; ``sites`` has ``site``, ``position`` and
    ``weight``. The result has ``place``, ``weight_within``, ``nearest_site`` and ``nearest_km``,
    and is empty if there are no sites. Ties are broken by the smallest ``site``.

    The search traverses a hierarchical grid from coarse to fine. A cell fully inside the radius is
    counted as a whole. A cell is expanded only if it crosses the radius boundary or may contain the
    nearest site, so each place is compared with few sites and the result is still exact.
    """
    locations = materialize(
        sites.groupBy(col("position").alias("spot")).agg(
            F.min("site").alias("site"), F.sum("weight").alias("weight")
        )
    )
    cells = materialize(_summarize_cells(locations))
    frontier = places.select(
        "place",
        "position",
        explode(
            sequence(lit(0), lit(GRID_RESOLUTIONS[0] ** 3 - 1).cast("bigint"))
        ).alias("parent"),
        lit(True).alias("undecided"),
        lit(0).alias("counted"),
    )
    for resolution in GRID_RESOLUTIONS[1:]:
        children = cells.filter(col("grid") == resolution)
        frontier = _prune_candidate_cells(
            lookup_join(frontier, children, "parent"), geo.km_to_chord(radius_km)
        )

    candidates = lookup_join(
        frontier,
        locations.withColumn("parent", _cell_id(col("spot"), GRID_RESOLUTIONS[-1])),
        "parent",
    )
    candidates = candidates.withColumn("km", geo.distance_km("position", "spot"))
    boundary_weight = when(
        col("undecided") & (col("km") <= radius_km), col("weight")
    ).otherwise(0)
    nearest = F.min(struct("km", "site"))
    return candidates.groupBy("place").agg(
        (F.max("counted") + F.sum(boundary_weight)).alias("weight_within"),
        nearest["site"].alias("nearest_site"),
        nearest["km"].alias("nearest_km"),
    )


def _cell_id(point: Column, resolution: int) -> Column:
    """Return the ID of the cell containing ``point`` in a grid of ``resolution`` cells per axis."""
    x, y, z = (
        least(floor((point[axis] + 1) * (resolution / 2)), lit(resolution - 1))
        for axis in AXES
    )
    return (x * resolution + y) * resolution + z


def _summarize_cells(locations: DataFrame) -> DataFrame:
    """Compute each non-empty cell's parent, weight, bounding box and sample point in every grid."""
    position = col("spot")
    containing_cells = [
        struct(
            lit(resolution).alias("grid"),
            _cell_id(position, parent_resolution).alias("parent"),
            _cell_id(position, resolution).alias("cell"),
        )
        for parent_resolution, resolution in zip(GRID_RESOLUTIONS, GRID_RESOLUTIONS[1:])
    ]
    return (
        locations.select("spot", "weight", inline(array(*containing_cells)))
        .groupBy("grid", "parent", "cell")
        .agg(
            F.sum("weight").alias("weight"),
            F.min(position).alias("sample"),
            geo.vector(*(F.min(position[axis]) for axis in AXES)).alias("low"),
            geo.vector(*(F.max(position[axis]) for axis in AXES)).alias("high"),
        )
    )


def _prune_candidate_cells(candidates: DataFrame, radius: float) -> DataFrame:
    """Accumulate the weight of cells fully inside each place's radius and keep those to expand."""
    low_deltas = [col(f"low.{axis}") - col(f"position.{axis}") for axis in AXES]
    high_deltas = [col(f"position.{axis}") - col(f"high.{axis}") for axis in AXES]
    with_distances = candidates.withColumns(
        {
            "near": geo.length(
                *(greatest(lo, hi, lit(0.0)) for lo, hi in zip(low_deltas, high_deltas))
            ),
            "far": geo.length(
                *(least(lo, hi) for lo, hi in zip(low_deltas, high_deltas))
            ),
        }
    )
    min_distance = col("near") - EPSILON
    is_undecided = col("undecided")
    is_inside = col("far") + EPSILON <= radius
    place_window = Window.partitionBy("place")
    added_weight = F.sum(
        when(is_undecided & is_inside, col("weight")).otherwise(0)
    ).over(place_window)
    classified = with_distances.select(
        "place",
        "position",
        col("cell").alias("parent"),
        (is_undecided & ~is_inside & (min_distance <= radius)).alias("undecided"),
        (col("counted") + added_weight).alias("counted"),
        (
            min_distance
            <= F.min(geo.chord_distance("position", "sample")).over(place_window)
        ).alias("may_be_nearest"),
    )
    return classified.filter(is_undecided | col("may_be_nearest")).drop(
        "may_be_nearest"
    )
