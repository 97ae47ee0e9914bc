"""Queries that find violations of database-style integrity constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from starmart.functions import any_of, alias_columns
from starmart.operators.joins import union_all


def aggregate_per_column(
    df: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate many columns in one pass, returning one row of measures per ``column_name``."""
    summaries = [
        struct(lit(column).alias("column_name"), *alias_columns(column_measures))
        for column, column_measures in measures.items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def find_rule_violations(
    df: DataFrame, rules: Mapping[tuple[str, str], Column], *context: Column
) -> DataFrame:
    """Return one row per rule violation, with ``context``, ``column_name``, ``rule`` and ``value``.

    ``rules`` maps a (column, rule name) pair to a condition that is true for violating rows.
    """

    def build_violation(column: str, rule: str) -> Column:
        value = col(column).cast("string")
        return struct(
            *alias_columns(
                {"column_name": lit(column), "rule": lit(rule), "value": value}
            )
        )

    violations = [
        when(is_violated, build_violation(*rule)) for rule, is_violated in rules.items()
    ]
    invalid_df = df.filter(any_of(rules.values()))
    return invalid_df.select(*context, inline(array(*violations))).filter(
        isnotnull("rule")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the child's non-null foreign keys missing from the parent, with their ``row_count``.

    Both sides are reduced to one row per key first, so hot keys can't skew the join.
    """
    child_groups = child.filter(col(column).isNotNull()).groupBy(column)
    parent_keys = parent.select(column).distinct()
    return child_groups.agg(count("*").alias("row_count")).join(
        parent_keys, column, "left_anti"
    )


def find_integer_key_violations(
    parent_tables: Mapping[str, DataFrame], foreign_keys: DataFrame | None = None
) -> DataFrame:
    """Check uniqueness and referential integrity of several integer keys in one small shuffle.

    ``parent_tables`` maps each primary key column to its table; ``foreign_keys`` holds a subset of
    these columns. Per ``column_name``, ``repeated`` counts parent rows beyond the first for each
    key, and ``unknown`` counts distinct foreign key values missing from the parent.

    Each range of 64 keys is packed into one bitmap, so dense keys shrink 64-fold before shuffling.
    """
    fk_columns = [] if foreign_keys is None else foreign_keys.columns
    key_columns = [
        *fk_columns,
        *(name for name in parent_tables if name not in fk_columns),
    ]
    key_dfs = [
        parent_tables[name].select(lit(index), col(name).cast("bigint"), lit(True))
        for index, name in enumerate(key_columns)
    ]
    if fk_columns:
        fk_values = posexplode(array(*fk_columns).cast("array<bigint>"))
        key_dfs.append(foreign_keys.select(fk_values, lit(False)))
    keys = union_all(df.toDF("column", "key", "own") for df in key_dfs).filter(
        isnotnull("key")
    )

    bitmask = expr("shiftleft(1L, int(key & 63))")
    bucket_counts = keys.groupBy("column", shiftright("key", 6)).agg(
        count_if("own").alias("own_rows"),
        bit_count(bit_or(when(col("own"), bitmask).otherwise(0))).alias("own_keys"),
        bit_count(bit_or(bitmask)).alias("all_keys"),
    )
    return bucket_counts.groupBy(
        get(lit(key_columns), "column").alias("column_name")
    ).agg(
        F.sum(col("own_rows") - col("own_keys")).alias("repeated"),
        F.sum(col("all_keys") - col("own_keys")).alias("unknown"),
    )
