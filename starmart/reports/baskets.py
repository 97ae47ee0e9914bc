"""Market basket analysis. A basket is the set of distinct products in an order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count_distinct, size, sort_array

from starmart.operators.cooccurrence import (
    count_neighbours,
    find_frequent_pairs,
    get_multi_item_baskets,
)
from starmart.operators.graphs import basket_pagerank, connected_components
from starmart.operators.joins import lookup_join
from starmart.plans.star import Star
from starmart.scratch import materialize


def _build_baskets(star: Star) -> DataFrame:
    return materialize(
        star.sales("order_id", "product_id").toDF("basket", "item").distinct()
    )


def product_pairs(star: Star) -> DataFrame:
    """Return product pairs that co-occur in at least two orders.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two sold independently.
    """
    baskets = _build_baskets(star)
    total_orders = baskets.select(count_distinct("basket")).scalar()
    order_counts = baskets.groupBy("item").count()
    pairs = find_frequent_pairs(get_multi_item_baskets(baskets)).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_orders, orders_a = (
        col(name).cast("double") for name in ("pair_orders", "orders_a")
    )
    lift = pair_orders * total_orders / (orders_a * col("orders_b"))
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def product_families(star: Star) -> DataFrame:
    """Return the connected components of ``product_pairs``, labelled by smallest product ID."""
    edges = find_frequent_pairs(get_multi_item_baskets(_build_baskets(star))).toDF(
        "a", "b", "orders"
    )
    return connected_components(edges).toDF("product_id", "family_id", "family_size")


def product_centrality(star: Star, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each product in the co-purchase graph."""
    baskets = get_multi_item_baskets(_build_baskets(star))
    ranked = count_neighbours(baskets).join(
        basket_pagerank(baskets, steps, damping), "item"
    )
    return ranked.withColumnRenamed("item", "product_id")


def frequent_category_sets(
    star: Star, min_orders: int = 5, one_order_in: int = 5000
) -> DataFrame:
    """Find category itemsets in at least ``min_orders`` orders, with support >= 1 / ``one_order_in``."""
    order_categories = materialize(star.sales("order_id", "category").distinct())
    total_orders = order_categories.select(count_distinct("order_id")).first()[0]
    min_count = max(min_orders, -(-total_orders // one_order_in))

    # An infrequent category cannot be in a frequent itemset, and pruning them bounds basket size.
    frequent_categories = (
        order_categories.groupBy("category").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(order_categories, frequent_categories, "category")
        .groupBy("order_id")
        .agg(collect_list("category").alias("items"))
        .select("items")
    )
    # FPGrowth rounds fractional support up to a count; subtract 0.5 to absorb floating-point error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("orders_count"),
    )
