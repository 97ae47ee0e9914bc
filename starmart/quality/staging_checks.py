"""Data quality checks and profiles for staging tables. They report bad data without failing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from starmart.functions.parsing import is_non_empty, exceeds_length, is_unparseable
from starmart.operators.constraints import find_orphan_keys, aggregate_per_column
from starmart.operators.dedup import filter_non_empty, null_safe_max_by
from starmart.operators.joins import union_all
from starmart.schemas import STAGING, Field
from starmart.scratch import materialize
from starmart.sources.staging import Staging


def _compute_column_metrics(
    staging: Staging,
    field_filter: Callable[[Field], object],
    build_metrics: Callable[[Field], dict[str, Column]],
) -> DataFrame:
    """Return a row of metrics per column matching ``field_filter``, scanning each table once."""
    summaries = []
    for name, table in STAGING.items():
        metrics = {
            field.name: build_metrics(field)
            for field in table.fields
            if field_filter(field)
        }
        if metrics:
            summary = aggregate_per_column(staging[name], metrics)
            summaries.append(summary.select(lit(name).alias("table_name"), "*"))
    return union_all(summaries)


def missing_values(staging: Staging) -> DataFrame:
    """Count nulls and empty strings in each required column."""

    def build_metrics(field: Field) -> dict[str, Column]:
        null_count = count_if(isnull(field.name))
        empty_count = count_if(col(field.name) == "")
        return {
            "row_count": count("*"),
            "null_count": null_count,
            "empty_count": empty_count,
            "passed": null_count + empty_count == 0,
        }

    return _compute_column_metrics(staging, lambda field: field.required, build_metrics)


def domain_violations(staging: Staging) -> DataFrame:
    """Count too-long or unparseable values in each column with a declared length or type."""

    def build_metrics(field: Field) -> dict[str, Column]:
        if field.reads_as:
            is_invalid = is_unparseable(field.name, field.reads_as)
        else:
            is_invalid = exceeds_length(field.name, field.length)
        invalid_value = when(is_invalid, col(field.name))
        return {
            "checked_count": count_if(is_non_empty(field.name)),
            "violation_count": count(invalid_value),
            "smallest_violation": F.min(invalid_value),
        }

    return _compute_column_metrics(
        staging, lambda field: field.reads_as or field.length, build_metrics
    )


def duplicate_keys(staging: Staging) -> DataFrame:
    """Find duplicate natural keys. ``distinct_rows`` is 1 when the rows are exact duplicates."""
    row_counts = union_all(
        filter_non_empty(staging[name], *table.key)
        .groupBy(table.columns)
        .count()
        .select(
            lit(name).alias("table_name"),
            *(
                col(column).alias(f"key_{index}")
                for index, column in enumerate(table.key, 1)
            ),
            "count",
        )
        for name, table in STAGING.items()
        if table.key
    )
    return (
        row_counts.groupBy("table_name", "key_1", "key_2")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def broken_references(staging: Staging) -> DataFrame:
    """Find foreign key values missing from their parent table, with a row count for each."""
    return union_all(
        find_orphan_keys(staging[name], staging[field.references], field.name).select(
            lit(name).alias("child_table"),
            lit(field.name).alias("child_column"),
            col(field.name).alias("missing_value"),
            col("row_count").alias("orphan_rows"),
        )
        for name, table in STAGING.items()
        for field in table.fields
        if field.references
    )


def column_profiles(staging: Staging) -> DataFrame:
    """Profile each staging column: non-empty and distinct counts, min/max length and mode."""
    all_columns = [
        (name, column) for name, table in STAGING.items() for column in table.columns
    ]
    # Tag values with a column index, which is far cheaper to shuffle than table and column names.
    unpivoted = union_all(
        staging[name]
        .select(posexplode(array(*table.columns)).alias("place", "value"))
        .select(
            (col("place") + all_columns.index((name, table.columns[0]))).alias(
                "number"
            ),
            "value",
        )
        for name, table in STAGING.items()
    )
    frequencies = (
        filter_non_empty(unpivoted, "value").groupBy("number", "value").count()
    )
    profiles = frequencies.groupBy("number").agg(
        F.sum("count").alias("filled_count"),
        count("*").alias("distinct_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        null_safe_max_by("value", col("count")).alias("top_value"),
        F.max("count").alias("top_count"),
    )
    labels = [
        struct(lit(table).alias("table_name"), lit(column).alias("column_name"))
        for table, column in all_columns
    ]
    column_lookup = unpivoted.sparkSession.tvf.posexplode(array(*labels))
    return (
        column_lookup.select(col("pos").alias("number"), "col.*")
        .join(profiles, "number", "left")
        .drop("number")
        .fillna(0, ["filled_count", "distinct_count", "top_count"])
    )


def find_heavy_hitters(
    rows: DataFrame, columns: list[str], min_share: float = 0.005
) -> DataFrame:
    """Find skewed join keys: values in at least ``min_share`` of a column's non-empty rows.

    The first pass builds a fixed-size frequent-items sketch per column, with no false negatives.
    The second pass counts only those candidates, so shuffle size does not grow with the table.
    """
    frequent_items = union_all(
        filter_non_empty(rows, name)
        .freqItems([name], support=min_share / 2)
        .select(
            lit(name).alias("column_name"),
            explode(f"{name}_freqItems").alias("key_value"),
        )
        for name in columns
    )
    # Safe to broadcast: at most 2 / min_share candidates per column.
    candidates = broadcast(
        materialize(frequent_items).withColumn("suspect", col("key_value"))
    )
    unpivoted = filter_non_empty(
        rows.unpivot([], columns, "column_name", "key_value"), "key_value"
    )
    counts = unpivoted.join(candidates, ["column_name", "key_value"], "left")
    counts = counts.groupBy("column_name", "suspect").count()
    return counts.select(
        "column_name",
        col("suspect").alias("key_value"),
        col("count").alias("approx_rows"),
        F.sum("count").over(Window.partitionBy("column_name")).alias("total_rows"),
    ).filter(
        isnotnull("key_value") & (col("approx_rows") / col("total_rows") >= min_share)
    )
