"""Data skew handling: hot key detection, isolation and salting."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, pmod, sequence

from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

HOT_KEY_THRESHOLD = 100_000
SALTS_PER_PARTITION = 4


def find_hot_keys(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return all non-null keys with more than ``hot_rows`` rows.

    The result is materialized so that Spark knows its size and broadcasts it when small enough.
    """
    key_counts = rows.filter(isnotnull(key)).groupBy(key).count()
    return materialize(key_counts.filter(col("count") > hot_rows).select(key))


def apply_with_skew_isolation(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply a per-key transform to regular and hot keys separately, and union the results.

    ``transform`` is told whether its keys are hot, so only those incur the cost of skew handling.
    """
    hot_keys = find_hot_keys(rows, key, hot_rows)
    if hot_keys.isEmpty():
        return transform(rows, False)
    regular_result = transform(lookup_join(rows, hot_keys, key, "left_anti"), False)
    return regular_result.unionByName(
        transform(lookup_join(rows, hot_keys, key, "left_semi"), True)
    )


def make_salted_join(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a table with one row per ``key`` to ``rows``, for use in a loop.

    Rows with a hot key are salted across all partitions, and the matching lookup row is replicated
    for each salt. All such joins in one query reuse a single shuffle of ``rows``.
    """
    hot_keys = find_hot_keys(rows, key, hot_rows)
    if hot_keys.isEmpty():
        return lambda lookup: rows.join(lookup.hint("shuffle_hash"), key)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = hot_keys.withColumn("_salt", lit(SALTS_PER_PARTITION * num_partitions))
    num_salts = coalesce("_salt", lit(1))
    row_salt = pmod(F.hash(*rows.columns), num_salts)
    salted = lookup_join(rows, hot_keys, key, "left").withColumn("_salt", row_salt)

    def salted_join(lookup: DataFrame) -> DataFrame:
        exploded_salts = explode(sequence(lit(0), num_salts - 1))
        replicated = lookup_join(lookup, hot_keys, key, "left").withColumn(
            "_salt", exploded_salts
        )
        return salted.join(replicated.hint("shuffle_hash"), [key, "_salt"]).drop(
            "_salt"
        )

    return salted_join
