"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003).

Each level splits the text into groups of three symbols and samples the suffixes at the second and
third position of each group. It sorts their leading triples and replaces each with its dense rank.
If any ranks tie, it recurses on the string of ranks, which is a third shorter. Every suffix is
within two symbols of a sampled one, so the unsampled suffixes are merged by comparing short tuples.

``distributed_suffix_ranks`` runs these levels as Spark sorts and joins while the string is too
long for one task (Kulla and Sanders, 2007), and ``suffix_ranks`` runs them inside a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from starmart.operators.joins import lookup_join
from starmart.operators.ranking import number_rows, add_running_totals
from starmart.scratch import materialize

# The text is padded with sentinels 0, 1, ... and its symbols are shifted above them. This makes any
# triple that extends past the end unique, so no comparison crosses from one sample into the other.
_PADDING = 5


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each suffix of a sequence of non-negative integers."""
    size = len(symbols)
    num_groups = size // 3 + 1
    padded = np.append(
        symbols.astype(np.int32) + _PADDING, np.arange(_PADDING, dtype=np.int32)
    )
    s0, s1, s2, s3, s4 = (padded[offset::3][:num_groups] for offset in range(5))

    triple_ranks = _dense_ranks(_tuple_keys((s1, s2, s3), (s2, s3, s4)))
    sample_ranks = (
        triple_ranks
        if triple_ranks.max() + 1 == len(triple_ranks)
        else suffix_ranks(triple_ranks)
    )
    r1, r2 = np.split(sample_ranks, 2)
    r4 = np.roll(r1, -1)

    mod0_keys, mod1_keys = np.split(_tuple_keys((s0, r1), (s1, r2)), 2)
    order = np.argsort(mod0_keys)
    mod0_ranks = np.arange(num_groups) + np.searchsorted(
        np.sort(mod1_keys), mod0_keys[order]
    )
    mod0_keys, mod2_keys = np.split(_tuple_keys((s0, s1, r2), (s2, s3, r4)), 2)
    mod0_ranks += np.searchsorted(np.sort(mod2_keys), mod0_keys[order])

    is_sampled = np.ones(3 * num_groups, bool)
    is_sampled[mod0_ranks] = False
    free_ranks = np.flatnonzero(is_sampled)
    ranks = np.empty(3 * num_groups, np.int32)
    ranks[3 * order], ranks[1::3], ranks[2::3] = (
        mod0_ranks,
        free_ranks[r1],
        free_ranks[r2],
    )
    return ranks[:size] - (3 * num_groups - size)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks


def _tuple_keys(
    top_cols: tuple[np.ndarray, ...], bottom_cols: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Stack two columnar tables and encode each row as an order-preserving integer sort key."""
    keys = np.concatenate([top_cols[0], bottom_cols[0]], dtype=np.int64)
    for column in map(np.concatenate, zip(top_cols[1:], bottom_cols[1:])):
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = _dense_ranks(keys).astype(np.int64)
        keys *= base
        keys += column
    return keys


def distributed_suffix_ranks(
    text: DataFrame, size: int, task_symbols: int
) -> DataFrame:
    """Return the ``rank`` of the suffix at each position (``place``) of a text of any length.

    ``text`` must have a ``symbol`` for each ``place`` below ``size``. No task holds more than
    ``task_symbols`` symbols in memory.
    """
    if size <= task_symbols:
        return text.repartition(1).mapInArrow(
            _local_suffix_ranks, "place bigint, rank bigint"
        )

    num_groups = size // 3 + 1
    position, symbol = col("place"), col("symbol")
    padding = text.sparkSession.range(_PADDING).select(col("id") + size, "id")
    padded = text.select(position, (symbol + _PADDING).alias("value")).union(padding)
    symbols = materialize(_pivot_by_group(padded, "s", (0, 1, 2, 3, 4), num_groups))
    ranks = _pivot_by_group(
        _sample_ranks(symbols, num_groups, task_symbols), "r", (1, 2, 4), num_groups
    )
    merged = _merge_suffix_ranks(symbols.join(ranks, "group")).filter(position < size)
    return merged.select(
        position, (col("rank") - (3 * num_groups - size)).alias("rank")
    )


def _local_suffix_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).sort_by("place")
    ranks = suffix_ranks(table["symbol"].to_numpy()).astype(np.int64)
    yield from pa.table({"place": table["place"], "rank": ranks}).to_batches(1 << 16)


def _pivot_by_group(
    df: DataFrame, prefix: str, offsets: tuple[int, ...], num_groups: int
) -> DataFrame:
    """Pivot to one row per ``group`` of three positions, with a column per offset from its start."""
    offset = col("place") % 3
    exploded = df.select(
        "place", "value", explode(array(offset, offset + 3)).alias("step")
    )
    exploded = exploded.withColumn("group", expr("(place - step) div 3"))
    return (
        exploded.filter(
            col("step").isin(*offsets) & col("group").between(0, num_groups - 1)
        )
        .groupBy("group")
        .agg(
            *(
                F.max(when(exploded.step == i, exploded.value)).alias(f"{prefix}{i}")
                for i in offsets
            )
        )
    )


def _sample_ranks(symbols: DataFrame, num_groups: int, task_symbols: int) -> DataFrame:
    """Rank the sampled suffixes, returning each ``place`` with its rank as ``value``."""
    mod1_triples = symbols.select(
        col("group").alias("place"), array("s1", "s2", "s3").alias("triple")
    )
    triples = mod1_triples.union(
        symbols.select(col("group") + num_groups, array("s2", "s3", "s4"))
    )
    triple_ranks = number_rows(
        triples.select("triple").distinct(), "symbol", ["triple"], start=0
    )
    ranks = lookup_join(triples, triple_ranks, "triple").select("place", "symbol")
    if triple_ranks.count() < 2 * num_groups:
        ranks = distributed_suffix_ranks(ranks, 2 * num_groups, task_symbols)
    index = col("place")
    position = when(index < num_groups, 3 * index + 1).otherwise(
        3 * (index - num_groups) + 2
    )
    return ranks.toDF("place", "value").withColumn("place", position)


def _merge_suffix_ranks(groups: DataFrame) -> DataFrame:
    """Compute the ``rank`` of every ``place`` by sorting the unsampled suffixes with each sample."""
    null_rank = lit(None).cast("bigint")

    def make_entry(
        sample: int, offset: int, key_cols: tuple[str, ...], sample_rank: Column
    ) -> Column:
        return struct(
            lit(sample).alias("sample"),
            (3 * col("group") + offset).alias("place"),
            array(*key_cols).alias("key"),
            sample_rank.alias("own_rank"),
        )

    entries = array(
        make_entry(1, 0, ("s0", "r1"), null_rank),
        make_entry(1, 1, ("s1", "r2"), col("r1")),
        make_entry(2, 0, ("s0", "s1", "r2"), null_rank),
        make_entry(2, 2, ("s2", "s3", "r4"), col("r2")),
    )
    is_sampled = isnotnull("own_rank")
    running_counts = add_running_totals(
        groups.select(inline(entries)),
        ["sample"],
        ["key"],
        sampled=is_sampled.cast("bigint"),
        others=(~is_sampled).cast("bigint"),
    )
    # An unsampled suffix appears in both sorts, so count its unsampled predecessors only in the first.
    partial_rank = (
        when(is_sampled, col("own_rank") + col("others"))
        .when(col("sample") == 1, col("sampled") + col("others") - 1)
        .otherwise(col("sampled"))
    )
    return running_counts.groupBy("place").agg(F.sum(partial_rank).alias("rank"))
