"""Connected components and PageRank as iterative joins and aggregations on materialized tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.operators.ranking import ROW_INDEX, materialize_indexed
from starmart.operators.skew import HOT_KEY_THRESHOLD, make_salted_join
from starmart.scratch import materialize

STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its component's smallest node and ``size``.

    Uses randomised contraction (Bögeholz et al., 2020): each node merges into a nearby node with a
    low hash until no edges remain. The graph shrinks by a constant factor per iteration, regardless
    of its diameter.
    """
    merges = []
    edges = materialize(edges.select("a", "b"))
    while not merges or not edges.isEmpty():
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1]))

    labels = merges.pop()
    for merge in reversed(merges):
        final_labels = labels.toDF("target", "final")
        labels = lookup_join(merge, final_labels, "target", "left").select(
            "node", coalesce("final", "target").alias("target")
        )
    labels = materialize(labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "target").drop("target")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target by following the lowest-hash neighbour for three hops.

    The walk soon enters a two-node cycle, so the lower-hash node of the last two is chosen. Even a
    low-hash node must hop to a neighbour, so a hub and all its leaves merge in one iteration.
    """

    def hash_sort_key(node_col: str) -> Column:
        return struct(xxhash64(lit(seed), node_col), col(node_col).alias("node"))

    adjacency = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    hops = materialize(
        adjacency.groupBy("node").agg(
            F.min(hash_sort_key("other"))["node"].alias("first")
        )
    )
    walks = lookup_join(hops, hops.toDF("first", "second"), "first")
    walks = lookup_join(walks, hops.toDF("second", "third"), "second")
    return walks.select(
        "node",
        least(hash_sort_key("second"), hash_sort_key("third"))["node"].alias("target"),
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(edges, targets.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def basket_pagerank(
    basket_items: DataFrame,
    steps: int,
    damping: float,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute the PageRank ``score`` per ``item``, weighting edges by basket co-occurrence count.

    ``basket_items`` comes from ``cooccurrence.get_multi_item_baskets``. Item-to-item edges are
    never built. Scores are summed per basket and propagated back to the items, so each iteration is
    linear in the number of input rows.
    """
    items = materialize_indexed(
        basket_items.groupBy("item").agg(
            F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets")
        )
    ).select("item", "weight", "baskets", col(ROW_INDEX).alias("node"))
    transitions = _build_transition_weights(basket_items, items)

    uniform_score = 1 / max(items.count(), 1)
    contribution_sum = F.sum(col("score") * col("share")).alias("paid")
    updated_score = ((1 - damping) * uniform_score + damping * F.sum("paid")).alias(
        "score"
    )
    scores = items.select("node", lit(uniform_score).alias("score"))
    join_on_node = make_salted_join(transitions, "node", hot_rows)
    join_on_pool = make_salted_join(transitions.drop("share"), "pool", hot_rows)
    for remaining_steps in reversed(range(steps)):
        pool_totals = join_on_node(scores).groupBy("pool").agg(contribution_sum)
        scores = join_on_pool(pool_totals).groupBy("node").agg(updated_score)
        if remaining_steps % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return items.join(scores, "node").select("item", "score")


def _build_transition_weights(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the ``share`` of its score that each ``node`` contributes to each ``pool``.

    Both are numeric IDs. There is one pool per basket, plus one per item whose negative share
    cancels the item's contribution to itself.
    """
    basket_weights = lookup_join(basket_items, items, "item").select(
        "node", col("basket").alias("pool"), (1 / col("weight")).alias("share")
    )
    self_loop_corrections = items.select(
        "node", -1 - col("node"), -col("baskets") / col("weight")
    )
    return materialize(basket_weights.union(self_loop_corrections))
