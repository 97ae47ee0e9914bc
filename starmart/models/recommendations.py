"""Item-to-item product recommendations based on co-purchases.

Each product a customer bought is an anchor, and products that share any order with it are
candidates. A candidate's score increases with its buyer count, and decreases with the basket size
and the anchor's buyer count. Its final score is the maximum over all anchors and baskets. An
anchor's top candidates are therefore among the top few products of each of its baskets, which
avoids generating all product pairs in an order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from starmart.models.training import DEFAULT_CUTOFF, is_before
from starmart.operators.cooccurrence import get_multi_item_baskets
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.ranking import number_rows, top_k_per_group
from starmart.operators.skew import make_salted_join
from starmart.plans.star import Star
from starmart.scratch import materialize

CUSTOMER_KEY = "customer_unique_id"
RANK_COLUMN = "recommendation_rank"
# Pseudo-count added to a product's buyer count, so one order of a rare product is weak evidence.
PRIOR_BUYERS = 5
# The first pass fetches this multiple of k candidates per anchor, as some may be already purchased.
OVERFETCH_FACTOR = 3


def recommend_products(
    star: Star, k: int = 5, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, based on sales before the cutoff.

    The co-purchase ranking is exact. Any remaining slots are filled with best sellers.
    """
    columns = [CUSTOMER_KEY, "order_id", "product_id"]
    sales = star.sales(*columns, "date_actual").filter(is_before("date_actual", cutoff))
    raw_history = materialize(sales.select(columns).distinct(), dense=True)
    # Encode string IDs as integers until the end. Product ID order is preserved for tie-breaking.
    customer_index = number_rows(raw_history.select(CUSTOMER_KEY).distinct(), "other")
    product_index = number_rows(
        raw_history.select("product_id").distinct(), "other", ["product_id"]
    )
    history = materialize(
        _remap_key(
            _remap_key(raw_history, product_index, "product_id"),
            customer_index,
            CUSTOMER_KEY,
        ),
        dense=True,
    )
    purchased = materialize(history.select(CUSTOMER_KEY, "product_id").distinct())
    buyer_counts = purchased.groupBy("product_id").agg(count("*").alias("buyers"))

    co_purchases = materialize(
        _top_k_unpurchased(
            _co_purchase_candidates(history, purchased, buyer_counts, k), purchased, k
        ).drop(RANK_COLUMN)
    )
    candidates = co_purchases.unionByName(
        _best_seller_candidates(co_purchases, purchased, buyer_counts, k)
    )
    top_products = _top_k_unpurchased(candidates, purchased, k)
    for mapping, key in ((product_index, "product_id"), (customer_index, CUSTOMER_KEY)):
        top_products = _remap_key(
            top_products, mapping.select("other", key).toDF(key, "other"), key
        )
    return top_products.select(CUSTOMER_KEY, RANK_COLUMN, "product_id")


def _remap_key(rows: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Replace each value of ``key`` with the corresponding ``other`` value in ``mapping``."""
    return lookup_join(rows, mapping, key).drop(key).withColumnRenamed("other", key)


def _top_k_by_score(scored_df: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_per_group(
        scored_df, [key], [desc("score"), "product_id"], k, RANK_COLUMN
    )


def _top_k_unpurchased(
    candidates: DataFrame, purchased: DataFrame, k: int
) -> DataFrame:
    best_score = when(every(isnotnull("score")), F.max("score")).alias("score")
    scored_df = (
        union_all([candidates, purchased])
        .groupBy(CUSTOMER_KEY, "product_id")
        .agg(best_score)
    )
    return _top_k_by_score(scored_df.filter(isnotnull("score")), CUSTOMER_KEY, k)


def _co_purchase_candidates(
    history: DataFrame, purchased: DataFrame, buyer_counts: DataFrame, k: int
) -> DataFrame:
    """Return scored co-purchase candidates that include each customer's top ``k`` new products."""
    order_items = (
        history.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
    baskets = get_multi_item_baskets(materialize(order_items, dense=True))
    baskets = baskets.withColumnRenamed("item", "product_id")
    weight = 1 / (col("buyers") + PRIOR_BUYERS)
    score_columns = {
        "weight": weight,
        "score": col("buyers") * weight / (col("size") - 1),
    }
    scored_items = materialize(
        lookup_join(baskets, buyer_counts, "product_id").withColumns(score_columns)
    )
    anchors = scored_items.select(col("product_id").alias("anchor"), "basket", "weight")
    basket_items = scored_items.select("basket", "product_id", "score")
    score = col("weight") * col("score")
    fetch_limit = OVERFETCH_FACTOR * k

    pairs = lookup_join(
        anchors, _top_k_by_score(basket_items, "basket", fetch_limit), "basket"
    )
    pair_scores = pairs.groupBy("anchor", "product_id").agg(F.max(score).alias("score"))
    top_pairs = _top_k_by_score(pair_scores, "anchor", fetch_limit)
    # For a customer with n purchased products, the top n + k candidates include k unpurchased ones.
    rank_limits = purchased.groupBy(CUSTOMER_KEY).agg((count("*") + k).alias("reach"))
    purchases_with_limit = materialize(
        lookup_join(purchased, rank_limits, CUSTOMER_KEY)
    )
    candidates = lookup_join(
        purchases_with_limit.withColumnRenamed("product_id", "anchor"),
        top_pairs,
        "anchor",
    )
    candidates = materialize(
        candidates.filter(col(RANK_COLUMN) <= col("reach")).drop(RANK_COLUMN),
        dense=True,
    )

    # If a truncated list has fewer than k new products, scan its full baskets once per customer.
    exceeds_limit = col("reach") > fetch_limit
    purchase_flags = purchases_with_limit.filter(exceeds_limit).select(
        CUSTOMER_KEY, "product_id", lit(True).alias("is_owned")
    )
    flagged_candidates = candidates.filter(exceeds_limit).join(
        purchase_flags, [CUSTOMER_KEY, "product_id"], "left"
    )
    needs_fallback = (count("*") == fetch_limit) & (count("is_owned") > fetch_limit - k)
    fallback_anchors = (
        flagged_candidates.groupBy(CUSTOMER_KEY, "anchor")
        .agg(needs_fallback.alias("is_short"))
        .filter("is_short")
    )
    basket_groups = fallback_anchors.join(anchors, "anchor").groupBy(
        CUSTOMER_KEY, "basket"
    )
    fallback_baskets = basket_groups.agg(F.max("weight").alias("weight"))
    fallback_candidates = fallback_baskets.join(basket_items, "basket").select(
        CUSTOMER_KEY, "product_id", score
    )
    return candidates.select(CUSTOMER_KEY, "product_id", "score").union(
        fallback_candidates
    )


def _best_seller_candidates(
    co_purchases: DataFrame, purchased: DataFrame, buyer_counts: DataFrame, k: int
) -> DataFrame:
    """Return best sellers for customers short of ``k`` candidates, scored below any co-purchase."""
    candidate_count = count("score")
    purchased_count = count_if(isnull("score"))
    rank_limits = union_all([co_purchases, purchased]).groupBy(CUSTOMER_KEY)
    rank_limits = rank_limits.agg(
        when(candidate_count < k, purchased_count + k).alias("depth")
    )
    required_ranks = rank_limits.select(
        CUSTOMER_KEY, explode(sequence(lit(1), "depth")).alias("place")
    )
    best_sellers = number_rows(buyer_counts, "place", [desc("buyers"), "product_id"])
    candidates = make_salted_join(materialize(required_ranks), "place")(best_sellers)
    return candidates.select(
        CUSTOMER_KEY, "product_id", (-col("place")).cast("double").alias("score")
    )
