"""Test building the geolocation dimension from noisy coordinates. All points are synthetic."""

from starmart.plans.places import build_dim_geolocation
from tests import sample_shop
from tests.helpers import collect_sorted_rows


def test_coordinates_are_compared_as_exact_decimals(spark):
    points = [
        "equal,1.5,0,b,",
        "equal, +01.500 ,-0.0,a,",
        "close,1.000000000000000001,2,a,SP",
        "close,1.000000000000000002,2,b,SP",
        "close,999,2,b,RJ",
        "edge,90,-180,,",
        "edge,89.999999999999999999,-180.000,,",
        "beyond,90.000000000000000001,0,a,SP",
        "beyond,0,-180.000000000000000001,a,SP",
        "beyond,1e1,NaN,a,SP",
    ]
    assert collect_sorted_rows(
        build_dim_geolocation(
            sample_shop.create_staging_df(spark, "geolocation", points)
        )
    ) == [
        ("close", 1.0, 2.0, 2, "b", "SP"),
        ("edge", 90.0, -180.0, 2, None, None),
        ("equal", 1.5, 0.0, 1, "a", None),
    ]
