"""Deduplication operators that select one row or value per key.

Each selection is an aggregate over a total order, so results are deterministic and partial
aggregation reduces a hot key to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from starmart.functions import all_of, alias_columns
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize


def nulls_last_sort_key(**columns: Column) -> Column:
    """Build a struct that sorts by each column in turn, ascending, with nulls last."""
    fields = []
    for name, column in columns.items():
        fields += [isnull(column), column.alias(name)]
    return struct(*fields)


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows where none of the given columns is null or empty."""
    return df.filter(all_of(col(column) != "" for column in columns))


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a string column, excluding nulls and empty strings."""
    return filter_non_empty(df, column).select(column).distinct()


def get_first_row_per_key(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Return the first row per key, ordered by the non-key columns from left to right, nulls last.

    ``aggregates`` are computed over all rows of the key and added as columns.
    """
    non_key_columns = {name: col(name) for name in df.columns if name not in keys}
    first_row = F.min(nulls_last_sort_key(**non_key_columns)).alias("lowest")
    output_columns = [
        f"lowest.{name}" if name in non_key_columns else name for name in df.columns
    ]
    return (
        df.groupBy(*keys)
        .agg(first_row, *alias_columns(aggregates))
        .select(*output_columns, *aggregates)
    )


def split_duplicate_candidates(
    df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with guaranteed unique keys and candidates that include all duplicate keys.

    Only key hashes are counted, so a hash collision can put unique keys among the candidates.
    """
    hashed_df = df.withColumn("_digest", xxhash64(*keys))
    hash_counts = hashed_df.groupBy("_digest").count()
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).select("_digest")
    )
    unique_df, candidates_df = (
        lookup_join(hashed_df, duplicate_hashes, "_digest", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop("_digest"), candidates_df.drop("_digest")


def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key of a materialized table that has few duplicate keys.

    Only duplicate candidates go through ``get_first_row_per_key``; other rows skip its shuffle.
    """
    unique_df, candidates_df = split_duplicate_candidates(df, *keys)
    return unique_df.unionByName(get_first_row_per_key(candidates_df, *keys))


def null_safe_max_by(label: str, amount: Column) -> Column:
    """Aggregate to the label with the largest amount, breaking ties by the smallest label.

    Null amounts and labels rank last, so unlike ``max_by`` this still returns a label when every
    amount is null.
    """
    return F.min(nulls_last_sort_key(shortfall=-amount, label=col(label)))["label"]
