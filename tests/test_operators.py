"""Test each operator against a Python reference, with a hot key spanning several partitions."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, groupby, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from starmart.functions import geo
from starmart.operators import (
    constraints,
    cooccurrence,
    dedup,
    graphs,
    ranking,
    sequences,
)
from starmart.operators.meeting_points import compute_geometric_medians
from starmart.operators.skew import (
    find_hot_keys,
    apply_with_skew_isolation,
    make_salted_join,
)
from starmart.operators.spatial import find_nearest_and_radius_weight
from tests.helpers import collect_sorted_rows, create_df

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def draw():
    return random.Random(4)


def skewed_keys(draw, count, others=("a", "b", "c", "d", "", None)):
    return ["hot" if draw.random() < 0.6 else draw.choice(others) for _ in range(count)]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_rows_are_numbered_without_gaps_in_byte_order(spark, draw):
    names = [
        *(f"n{draw.random()}" for _ in range(300)),
        "Z",
        "é",
        "\uffee",
        "\U0001f4e6",
    ]
    df = create_df(spark, [(name,) for name in names], "name string")
    ordered_df = ranking.number_rows(df, "number", ["name"], start=10)
    assert collect_sorted_rows(ordered_df, "number", "name") == list(
        enumerate(sorted(names, key=str.encode), 10)
    )
    unordered_df = ranking.number_rows(df, "number")
    assert collect_sorted_rows(unordered_df, "number") == [
        (i + 1,) for i in range(len(names))
    ]


def test_running_totals_carry_across_partitions(spark, draw):
    rows = [
        (key, i, draw.randint(-5, 9)) for i, key in enumerate(skewed_keys(draw, 400))
    ]
    expected = []
    for entries in group_by_key((key, entry) for key, *entry in rows).values():
        indices, amounts = zip(*entries)
        expected += [
            (i, running_total, sum(amounts))
            for i, running_total in zip(indices, accumulate(amounts))
        ]
    df = create_df(spark, rows, "key string, nth int, amount int")
    totals_df = ranking.add_running_totals(df, ["key"], ["nth"], paid=col("amount"))
    assert collect_sorted_rows(totals_df, "nth", "paid", "paid_total") == sorted(
        expected
    )


def test_medians_are_exact_for_hot_and_non_hot_keys(spark, draw):
    rows = [(key, draw.randint(0, 60)) for key in skewed_keys(draw, 400)]
    rows += [("one", 7), ("two", 1), ("two", 2)]
    expected = {
        key: (statistics.median(values), len(values))
        for key, values in group_by_key(rows).items()
    }
    df = create_df(
        spark, [*rows, ("hot", None), ("none", None)], "key string, value int"
    )
    assert collect_sorted_rows(find_hot_keys(df, "key", hot_rows=100)) == [("hot",)]

    def compute_medians(subset_df, hot):
        return ranking.compute_exact_medians(subset_df, ["key"], "value", hot)

    for hot_threshold in (0, 100, 1000):
        actual = apply_with_skew_isolation(
            df, "key", compute_medians, hot_threshold
        ).collect()
        assert Counter(actual) == Counter(
            (key, *stats) for key, stats in expected.items()
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(900).select(
        greatest(col("id") - 599, lit(0)).alias("key"), "id"
    )
    lookup_df = spark.range(301).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salted_join = make_salted_join(skewed_df, "key", hot_rows=100)
    joined_rows = (
        salted_join(lookup_df).withColumn("task", spark_partition_id()).collect()
    )
    assert sorted(row.id for row in joined_rows if row.value == -row.key) == list(
        range(900)
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 400


def test_first_row_per_key_keeps_whole_row_and_sorts_nulls_last(spark):
    rows = [
        ("k", None, "a"),
        ("k", "b", None),
        ("k", "b", "z"),
        (None, "", "y"),
        (None, "a", "a"),
    ]
    deduplicated_df = dedup.get_first_row_per_key(
        create_df(spark, rows, "key string, x string, y string"), "key"
    )
    assert collect_sorted_rows(deduplicated_df) == [("k", "b", "z"), (None, "", "y")]


def test_null_safe_max_by_handles_ties_and_nulls(spark):
    rows = [
        (1, "b", 5),
        (1, "a", 5),
        (1, None, 5),
        (2, "c", None),
        (3, None, 2),
        (3, "d", None),
    ]
    df = create_df(spark, rows, "key int, label string, amount int")
    result_df = df.groupBy("key").agg(dedup.null_safe_max_by("label", col("amount")))
    assert collect_sorted_rows(result_df) == [(1, "a"), (2, "c"), (3, None)]


def test_duplicate_and_orphan_integer_keys_are_counted(spark, draw):
    primary_keys = [draw.randint(-70, 200) for _ in range(150)] + [2**40 + 63]
    foreign_keys = [draw.randint(-70, 200) for _ in range(150)] + [2**40 + 62]
    parent_df = create_df(
        spark, [(key, i) for i, key in enumerate(primary_keys)], "a bigint, b int"
    )
    child_df = create_df(spark, [(key,) for key in [*foreign_keys, None]], "a bigint")
    violations_df = constraints.find_integer_key_violations(
        {"b": parent_df, "a": parent_df}, child_df
    )
    expected = (
        "a",
        len(primary_keys) - len(set(primary_keys)),
        len(set(foreign_keys) - set(primary_keys)),
    )
    assert collect_sorted_rows(violations_df) == [expected, ("b", 0, 0)]


def random_events(draw):
    keys = skewed_keys(draw, 300, others="abcdefghijklmnopqrstuvwxyz")
    times = [
        datetime(2018, 5, 1) + timedelta(minutes=10 * draw.randint(0, 400))
        for _ in keys
    ]
    values = draw.choices(["x", "", None], [8, 1, 1], k=len(keys))
    return sorted(zip(keys, times, range(len(keys)), values))


EVENT_SCHEMA = "key string, time timestamp_ntz, id int, place string"


def test_scd2_history_collapses_consecutive_equal_values(spark, draw):
    events = random_events(draw)
    events += [
        ("steady", datetime(2018, 5, 1), event_id, None) for event_id in range(300, 600)
    ]
    expected = set()
    for key, key_events in groupby(events, lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        starts = [*(run[0][1] for run in runs), None]
        for i, run in enumerate(runs):
            expected.add((key, i + 1, run[0][3], starts[i], starts[i + 1], len(run)))
    history_df = sequences.build_scd2_history(
        create_df(spark, events, EVENT_SCHEMA), "key", "time", "id", ["place"]
    )
    assert Counter(collect_sorted_rows(history_df)) == Counter(expected)


def test_sessionize_splits_when_gap_is_exceeded_and_counts_distinct_items(spark, draw):
    events = [
        (key, time, draw.randint(0, 5), place)
        for key, time, _, place in random_events(draw)
    ]
    sessions = []
    for key, time, item, _ in events:
        if (
            not sessions
            or key != sessions[-1][0]
            or time - sessions[-1][1][-1] > timedelta(minutes=30)
        ):
            sessions.append((key, [], set()))
        sessions[-1][1].append(time)
        sessions[-1][2].add(item)
    result_df = sequences.sessionize(
        create_df(spark, events, EVENT_SCHEMA), "key", "time", "id", 1800
    )
    assert collect_sorted_rows(result_df) == [
        (key, times[0], times[-1], len(ids)) for key, times, ids in sessions
    ]


@pytest.fixture
def baskets(draw):
    """Return small baskets, half sharing a popular item, plus two large overlapping baskets."""
    small_baskets = [
        {*draw.sample(range(60), draw.randint(1, 3)), draw.choice([0, 1])}
        for _ in range(60)
    ]
    return [*small_baskets, set(range(10, 50)), set(range(30, 70)), {99}]


def compute_cooccurrence(spark, baskets):
    basket_items = [
        (f"b{i}", item) for i, items in enumerate(baskets) for item in items
    ]
    return cooccurrence.get_multi_item_baskets(
        create_df(spark, basket_items, "basket string, item int")
    )


def pair_counts(baskets):
    return Counter(pair for items in baskets for pair in permutations(items, 2))


def test_pairs_and_neighbours_are_exact_with_large_baskets(spark, baskets):
    baskets_df = compute_cooccurrence(spark, baskets)
    counts = pair_counts(baskets)
    expected_pairs = sorted(
        (a, b, count) for (a, b), count in counts.items() if a < b and count > 1
    )
    expected_neighbours = sorted(Counter(item for item, _ in counts).items())
    assert (
        collect_sorted_rows(cooccurrence.find_frequent_pairs(baskets_df, tile_size=4))
        == expected_pairs
    )
    assert (
        collect_sorted_rows(cooccurrence.count_neighbours(baskets_df, tile_size=4))
        == expected_neighbours
    )


def test_neighbour_counts_are_exact_for_very_large_overlapping_baskets(spark):
    baskets_df = compute_cooccurrence(
        spark, [range(21_000), range(1_000, 23_000), [0, 22_999, 30_000]]
    )
    counts = Counter(
        count for _, count in cooccurrence.count_neighbours(baskets_df).collect()
    )
    assert counts == {
        22_999: 20_000,
        20_999: 999,
        21_999: 1_999,
        21_001: 1,
        22_001: 1,
        2: 1,
    }


def test_hot_key_count_is_not_capped(spark):
    df = spark.range(24_000).select((col("id") % 12_000).alias("key"))
    assert find_hot_keys(df, "key", hot_rows=1).count() == 12_000


def test_pagerank_matches_adjacency_matrix_reference(spark, baskets):
    counts = pair_counts(baskets)
    items = sorted({item for item, _ in counts})
    weights = np.array([[counts[a, b] for b in items] for a in items])
    scores = np.full(len(items), 1 / len(items))
    for _ in range(5):
        scores = 0.15 / len(items) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    pagerank_df = graphs.basket_pagerank(
        compute_cooccurrence(spark, baskets), steps=5, damping=0.85, hot_rows=20
    )
    assert dict(pagerank_df.collect()) == pytest.approx(
        dict(zip(items, scores)), rel=1e-12
    )


def test_connected_components_handle_long_chains(spark, draw):
    chain = draw.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(150, 170)),
        (300, 301),
    ]
    expected = [(node, 0, 100) for node in range(100)]
    expected += [(node, 150, 21) for node in [*range(150, 170), 200]]
    components_df = graphs.connected_components(create_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components_df) == [
        *expected,
        (300, 300, 2),
        (301, 300, 2),
    ]


def pairwise_distances_km(a, b):
    """Return the great-circle distance matrix for two lists of (latitude, longitude) points."""
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a).T[:, :, None], np.radians(b).T
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    half_chord = np.sqrt(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term)
    return 2 * geo.EARTH_RADIUS_KM * np.arcsin(half_chord.clip(max=1))


def random_points_near(draw, lat, lon, stddev, count):
    return [(draw.gauss(lat, stddev), draw.gauss(lon, stddev)) for _ in range(count)]


def create_positions_df(spark, rows, key):
    df = create_df(spark, rows, f"{key} int, north double, east double, weight bigint")
    return df.withColumn("position", geo.position("north", "east"))


def test_nearest_sites_and_radius_counts_are_exact(spark, draw):
    sites = [
        *random_points_near(draw, -23, -46, 0.5, 150),
        *random_points_near(draw, 0, 180, 0.3, 20),
        (90.0, 0.0),
    ]
    sites += sites[:10]
    query_points = [
        *random_points_near(draw, -23, -46, 1, 60),
        *random_points_near(draw, 0, 0, 25, 20),
        (0.0, -179.9),
        sites[3],
    ]
    distances_km = pairwise_distances_km(query_points, sites)
    result_df = find_nearest_and_radius_weight(
        create_positions_df(
            spark, [(i, *point, 1) for i, point in enumerate(query_points)], "place"
        ),
        create_positions_df(
            spark, [(i, *site, 2) for i, site in enumerate(sites)], "site"
        ),
        radius_km=50,
    )
    _, radius_weights, nearest_sites, nearest_km = zip(*collect_sorted_rows(result_df))
    assert list(radius_weights) == list(2 * (distances_km <= 50).sum(axis=1))
    assert list(nearest_sites) == list(distances_km.argmin(axis=1))
    assert nearest_km == pytest.approx(distances_km.min(axis=1))


def test_geometric_medians_are_optimal_within_tolerance(spark, draw):
    groups = [
        [(-23.5, -46.6)],
        [(10.0, 20.0), (-10.0, -160.0)],
        random_points_near(draw, 0, 180, 2, 40),
        [(89.5, float(lon)) for lon in range(-180, 180, 60)],
        [*random_points_near(draw, -23, -46, 0.01, 30), (23.0, 46.0), (23.0, -46.0)],
        [(draw.uniform(-80, 80), draw.uniform(-180, 180)) for _ in range(25)],
    ]
    weights = [[draw.randint(1, 9) for _ in sites] for sites in groups]
    rows = [
        (key, *site, weight)
        for key, sites in enumerate(groups)
        for site, weight in zip(sites, weights[key])
    ]
    medians_df = compute_geometric_medians(
        create_positions_df(spark, rows, "key"), "key"
    )
    columns = [
        "key",
        geo.latitude_of("point"),
        geo.longitude_of("point"),
        "mean_km",
        "weight",
    ]
    medians = collect_sorted_rows(medians_df, *columns)
    assert len(medians) == len(groups)
    global_grid = [
        (lat, lon) for lat in range(-90, 91, 2) for lon in range(-180, 180, 2)
    ]
    for key, lat, lon, mean_km, weight in medians:
        candidates = [
            (lat, lon),
            *groups[key],
            *global_grid,
            *random_points_near(draw, lat, lon, 0.5, 500),
        ]
        means = np.average(
            pairwise_distances_km(candidates, groups[key]), axis=1, weights=weights[key]
        )
        assert (mean_km, weight) == (
            pytest.approx(means[0], abs=1e-3),
            sum(weights[key]),
        )
        assert mean_km <= max(1.01 * means.min(), means.min() + 0.1)
