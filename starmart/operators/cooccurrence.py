"""Exact item co-occurrence counts without generating all pairs in every basket.

The input is one row per ``basket`` and ``item``. Each item's largest basket is excluded from pair
generation and only probed, as in prefix filtering for set-similarity joins (Chaudhuri et al.,
2006). A basket far larger than the rest is the largest for all its items, so it is never expanded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.operators.ranking import ROW_INDEX, materialize_sorted
from starmart.scratch import materialize

# Target partners per join key. Larger baskets are salted into tiles of about this size.
TILE_SIZE = 1024


def get_multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    """Materialize the rows of baskets with at least two items, adding the basket's ``size``.

    Each ``basket`` is replaced with a zero-based index, assigned in ascending order of size.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    indexed_baskets = materialize_sorted(sizes.filter(col("size") > 1), ["size"])
    joined_df = lookup_join(basket_items, indexed_baskets, "basket")
    return materialize(joined_df.select(col(ROW_INDEX).alias("basket"), "item", "size"))


def find_frequent_pairs(
    basket_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item`` < ``partner`` sharing two or more baskets, with a ``baskets`` count.

    The smaller of two shared baskets is neither item's largest, so every such pair passes the
    prefix filter. The filter can only miss the smaller of the two items' largest baskets, which is
    probed separately.
    """
    prefix_items = materialize(_exclude_largest_basket(basket_items))
    partners = prefix_items.withColumnsRenamed(
        {"item": "partner", "largest": "partner_largest"}
    )
    should_probe_partner = col("largest") < col("partner_largest")
    candidate_pairs = (
        _join_basket_partners(prefix_items, partners, tile_size)
        .filter(col("item") < col("partner"))
        .groupBy(
            "item",
            "partner",
            least("largest", "partner_largest").alias("basket"),
            when(should_probe_partner, col("partner"))
            .otherwise(col("item"))
            .alias("guest"),
        )
        .count()
    )
    memberships = basket_items.select(
        "basket", col("item").alias("guest"), lit(1).alias("missed")
    )
    basket_count = col("count") + coalesce("missed", lit(0))
    return (
        candidate_pairs.join(memberships, ["basket", "guest"], "left")
        .select("item", "partner", basket_count.alias("baskets"))
        .filter(col("baskets") > 1)
    )


def count_neighbours(basket_items: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the distinct other items that share a basket with each ``item``, as ``neighbours``.

    Neighbours are the other items in its largest basket, plus those found only in its remaining
    baskets. Items with identical basket sets are collapsed into one representative, so two very
    large overlapping baskets reduce to three items.
    """
    # Two independent 64-bit hashes form the signature of an item's basket set.
    hashes = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
    signatures = materialize(
        basket_items.groupBy("item").agg(struct(*hashes).alias("baskets"))
    )
    representatives = signatures.groupBy("baskets").agg(
        F.min("item").alias("item"), count("*").alias("twins")
    )
    collapsed_items = materialize(lookup_join(basket_items, representatives, "item"))

    partners = collapsed_items.select(
        "basket", col("item").alias("partner"), "size", "twins"
    )
    partners_outside_largest = (
        _join_basket_partners(
            _exclude_largest_basket(collapsed_items.drop("twins")), partners, tile_size
        )
        .select("baskets", col("largest").alias("basket"), "partner", "twins")
        .distinct()
        .join(partners.drop("twins"), ["basket", "partner"], "left")
        .filter(isnull("size"))
    )
    counts = collapsed_items.groupBy("baskets").agg(
        (F.max("size") - 1).alias("neighbours")
    )
    counts = counts.union(partners_outside_largest.select("baskets", "twins"))
    totals = counts.groupBy("baskets").agg(F.sum("neighbours").alias("neighbours"))
    return lookup_join(signatures, totals, "baskets").select("item", "neighbours")


def _exclude_largest_basket(basket_items: DataFrame) -> DataFrame:
    """Return each item's rows outside its largest basket, with that basket's ID as ``largest``."""
    largest_baskets = basket_items.groupBy("item").agg(F.max("basket").alias("largest"))
    return lookup_join(basket_items, largest_baskets, "item").filter(
        col("basket") < col("largest")
    )


def _join_basket_partners(
    items: DataFrame, partners: DataFrame, tile_size: int
) -> DataFrame:
    """Join items to the partners in their basket using a salted join.

    Each partner is hashed to one tile, and items are replicated across all tiles.
    """
    num_tiles = ceil(col("size") / tile_size)
    salted_partners = partners.withColumn(
        "tile", pmod(xxhash64("partner"), num_tiles)
    ).drop("size")
    replicated_items = items.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    # Force a shuffle join: a broadcast join would generate all of a basket's pairs in one task.
    return replicated_items.join(
        salted_partners.hint("shuffle_hash"), ["basket", "tile"]
    )
