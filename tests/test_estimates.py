"""Compare approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, theta_sketch_agg

from starmart.reports import estimates, queries
from starmart.session import map_concurrently
from starmart.sql_checks import with_dependencies
from tests.helpers import run_sql, assert_same_rows, collect_sorted_rows


def test_customer_reach_is_exact_within_sketch_capacity(spark, rough_export):
    expected_sql = """
        SELECT category, period, count(*) AS items_sold,
            count(DISTINCT customer_unique_id) AS approx_customers
        FROM delivered_rows,
            unnest([strftime(date_actual, '%Y-%m'), year::VARCHAR, 'all']) p(period)
        GROUP BY ALL"""
    actual = queries.approx_customer_reach(spark, rough_export).toArrow()
    assert_same_rows(actual, rough_export, with_dependencies(expected_sql))


def test_merged_sketches_count_returning_customers_once(spark):
    months = explode(array(lit(1), (col("id") % 2 + 2).cast("int"))).alias("month")
    sketches = (
        spark.range(200_000)
        .select(lit("books").alias("category"), lit(2018).alias("year"), months, "id")
        .groupBy("category", "year", "month")
        .agg(
            F.count("*").alias("items_sold"),
            theta_sketch_agg("id", estimates.SKETCH_BITS).alias("buyers"),
        )
    )
    actual = dict(
        collect_sorted_rows(
            estimates.estimate_customer_reach(sketches), "period", "approx_customers"
        )
    )
    expected = {"2018-01": 2e5, "2018-02": 1e5, "2018-03": 1e5, "2018": 2e5, "all": 2e5}
    assert actual == pytest.approx(expected, rel=0.04)


def test_quantiles_are_order_values_within_rank_tolerance(spark, rough_export):
    order_values_sql = "SELECT customer_state, sum(price) AS v FROM delivered_rows GROUP BY 1, order_id"
    values_by_state = dict(
        run_sql(
            rough_export,
            f"SELECT #1, list(v ORDER BY v) FROM ({order_values_sql}) GROUP BY 1",
        )
    )
    actual = queries.approx_order_value_quantiles(spark, rough_export).collect()
    assert {row[0]: row[1] for row in actual} == {
        state: len(values) for state, values in values_by_state.items()
    }
    for state, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values_by_state[state], value) + 1
            max_rank = bisect_right(values_by_state[state], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_samples_ten_percent_of_customers_by_id_with_all_their_orders(
    spark, export, rough_export
):
    population_sql = """
        SELECT customer_unique_id, count(*), count(DISTINCT order_id), sum(price)
        FROM star_rows GROUP BY ALL"""
    sampled_ids, excluded_ids = set(), set()
    for export_dir in (export, rough_export):
        population = set(run_sql(export_dir, population_sql))
        sample = set(collect_sorted_rows(queries.customer_sample(spark, export_dir)))
        assert sample <= population
        assert abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(
            len(population)
        )
        sampled_ids |= {row[0] for row in sample}
        excluded_ids |= {row[0] for row in population - sample}
    assert not sampled_ids & excluded_ids


def test_hubs_cover_all_geolocated_orders_in_their_state(spark, rough_export):
    expected_sql = """
        SELECT customer_state, count(DISTINCT (order_id, customer_unique_id)) AS orders_count
        FROM delivered_rows JOIN dim_geolocation ON zip_code_prefix = customer_zip_code_prefix
        WHERE customer_state <> '' GROUP BY ALL"""
    hubs = queries.delivery_hubs(spark, rough_export).toArrow()
    assert_same_rows(hubs.select([0, 1]), rough_export, with_dependencies(expected_sql))
    assert hubs.drop_null().num_rows == hubs.num_rows


def test_empty_input_returns_no_rows(spark, empty_export):
    jobs = [
        queries.approx_customer_reach,
        queries.approx_order_value_quantiles,
        queries.customer_sample,
        queries.delivery_hubs,
    ]
    assert not any(
        map_concurrently(spark, lambda job: job(spark, empty_export).collect(), jobs)
    )
