"""Skew-tolerant joins and multi-table unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter size in 64-bit words. Three million keys set about 10% of the bits.
SIEVE_WORDS = 2**19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows``, tolerating skew in the join key of ``rows``.

    Spark broadcasts ``lookup`` if it is below the size threshold. Otherwise, adaptive execution
    splits a hot key across tasks, but only if both sides come directly from a shuffle. A table that
    was just grouped by ``key`` would keep its partitioning and prevent that, so the key is wrapped
    in a no-op expression that the optimizer doesn't simplify, forcing a separate shuffle.
    """
    return rows.join(lookup.withColumn(key, greatest(key, key)), key, how)


def semi_join(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``filter_keys``. Either side may have many duplicate keys."""
    return lookup_join(rows, filter_keys.select(key).distinct(), key, "left_semi")


def bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may be in ``filter_keys``, without shuffling ``rows``.

    Each key sets one bit in a bounded-size bitmap, which can be broadcast even when the key set is
    too large. An exact join must follow to remove false positives. ``key`` must have the same type
    on both sides. ``left_anti`` returns the remaining rows, which are guaranteed not to match.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), SIEVE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap), is_set, how)


def bloom_semi_join(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Run a selective ``semi_join``, using a Bloom filter to avoid shuffling most unmatched rows."""
    return semi_join(bloom_filter(rows, filter_keys, key), filter_keys, key)


def bloom_anti_join(rows: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Anti-join a materialized table with ``excluded_keys`` without shuffling most of its rows."""
    unmatched, candidates = (
        bloom_filter(rows, excluded_keys, key, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(
        lookup_join(candidates, excluded_keys, key, "left_anti")
    )


def probe(bucketed_table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a ``scratch.bucketed`` table with a batch's keys, without shuffling the table."""
    return bucketed_table.join(
        batch.select(key).distinct().hint("shuffle_hash"), key, "left_semi"
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
