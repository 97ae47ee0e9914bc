"""Skew-tolerant row numbers, running totals, medians and top-k rankings.

A plain window sends each group, or the whole table, to one task. These operators range-partition
the rows evenly instead, so a large group spans several sorted partitions. Each partition is
processed independently, then adjusted using one small summary row per neighbouring partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starmart.functions import ColumnOrName
from starmart.scratch import materialize

PARTITION_ID = "_slice"
ROW_INDEX = "_place"
# The lower bits of ROW_INDEX hold the row's zero-based offset within its partition.
_ROW_INDEX_MASK = 2**33 - 1


def materialize_indexed(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize the rows with their ``PARTITION_ID`` and a per-partition counter, ``ROW_INDEX``.

    Both could change on recomputation, so they are persisted before use.
    """
    index_columns = {
        PARTITION_ID: spark_partition_id(),
        ROW_INDEX: monotonically_increasing_id(),
    }
    return materialize(rows.withColumns(index_columns), dense=dense)


def materialize_sorted(
    rows: DataFrame, order_by: Sequence[ColumnOrName], dense: bool = False
) -> DataFrame:
    """Materialize the rows so that ``PARTITION_ID`` and ``ROW_INDEX`` both increase in sort order.

    Ties are broken by source partition, so even many equal rows are spread across partitions.
    """
    partitioned = rows.withColumn(
        PARTITION_ID, spark_partition_id()
    ).repartitionByRange(*order_by, PARTITION_ID)
    return materialize_indexed(
        partitioned.drop(PARTITION_ID).sortWithinPartitions(*order_by), dense
    )


def number_indexed_rows(
    indexed: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` to materialized, indexed rows.

    ``indexed`` may have been filtered, provided only trailing rows of each partition were removed.
    """
    row_number = col(ROW_INDEX).bitwiseAND(_ROW_INDEX_MASK) + start
    # A single file holds a single partition, so no offset is needed.
    if len(indexed.inputFiles()) > 1:
        partition_sizes = indexed.groupBy(PARTITION_ID).count()
        offset = F.sum("count").over(Window.orderBy(PARTITION_ID)) - col("count")
        # One row per partition, so the window and the broadcast are bounded by the number of tasks.
        indexed = indexed.join(
            broadcast(partition_sizes.select(PARTITION_ID, offset.alias("_before"))),
            PARTITION_ID,
        )
        row_number += col("_before")
    return indexed.withColumn(output_col, row_number).drop(
        PARTITION_ID, ROW_INDEX, "_before"
    )


def number_rows(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName] = (),
    start: int = 1,
    dense: bool = False,
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. Rows are shuffled only with ``order_by``."""
    indexed = (
        materialize_sorted(rows, order_by, dense)
        if order_by
        else materialize_indexed(rows, dense)
    )
    return number_indexed_rows(indexed, output_col, start)


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add running and group totals of each measure, grouped by ``keys``, which may be empty.

    A measure named ``n`` adds the columns ``n``, its cumulative sum including the current row, and
    ``n_total``, its sum over the whole group. Measures must not be null.
    """
    indexed = materialize_sorted(rows.withColumns(measures), [*keys, *order_by])
    # A struct join key matches even when some of its fields are null.
    keyed = indexed.withColumn("_piece", struct(PARTITION_ID, *keys))
    subtotals = indexed.groupBy(PARTITION_ID, *keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    global_window = Window.partitionBy(*keys).orderBy(PARTITION_ID)
    preceding_frame = global_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        struct(PARTITION_ID, *keys).alias("_piece"),
        count("*").over(group_frame).alias("pieces"),
        struct(
            *(F.sum(name).over(preceding_frame).alias(name) for name in measures)
        ).alias("_before"),
        struct(*(F.sum(name).over(group_frame).alias(name) for name in measures)).alias(
            "_total"
        ),
    )
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = broadcast(offsets.filter(col("pieces") > 1).drop("pieces"))

    local_window = Window.partitionBy(PARTITION_ID, *keys).orderBy(ROW_INDEX)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in measures:
        totals[name] = F.sum(name).over(running_frame) + coalesce(
            f"_before.{name}", lit(0)
        )
        totals[f"{name}_total"] = coalesce(
            f"_total.{name}", F.sum(name).over(local_frame)
        )
    with_totals = keyed.join(offsets, "_piece", "left").withColumns(totals)
    return with_totals.drop(PARTITION_ID, ROW_INDEX, "_piece", "_before", "_total")


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, is_skewed: bool = True
) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` of each group's non-null values.

    For an even count, the median is the mean of the two middle values. If ``is_skewed`` is false
    (see ``skew.apply_with_skew_isolation``), a plain window is used instead of range partitioning.
    """
    values = rows.select(*keys, value_col).filter(isnotnull(value_col))
    if is_skewed:
        frequencies = values.groupBy(*keys, value_col).count()
        ranked = add_running_totals(frequencies, keys, [value_col], seen=col("count"))
    else:
        value_window = Window.partitionBy(*keys).orderBy(value_col)
        group_frame = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranks = {
            "seen": F.row_number().over(value_window),
            "seen_total": count("*").over(group_frame),
        }
        ranked = values.withColumns({"count": lit(1), **ranks})
    cumulative_count = col("seen")
    midpoint = col("seen_total") / 2
    middle_rows = ranked.filter(
        midpoint.between(cumulative_count - col("count"), cumulative_count)
    )
    return middle_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        F.max("seen_total").alias("value_count"),
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows and their ranks per group, or overall if ``keys`` is empty.

    Spark applies the limit in each task before the shuffle, so large groups add no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
