"""Skew-tolerant sessionization and SCD Type 2 history over each key's events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from starmart.functions.dates import epoch_seconds, seconds_between
from starmart.operators.ranking import ROW_INDEX, PARTITION_ID, materialize_sorted
from starmart.scratch import materialize


def sessionize(
    events: DataFrame, key: str, time: str, item: str, gap_seconds: int
) -> DataFrame:
    """Return each key's sessions: ``session_start``, ``session_end`` and distinct ``items`` count.

    Inactivity longer than ``gap_seconds`` ends a session, so events in a time bucket of that length
    always share a session. The windows therefore run over buckets, whose number per key is bounded
    by its time span. An item is counted in a bucket unless it was last seen in the same session.
    """
    time_bucket = floor(epoch_seconds(time) / gap_seconds).alias("slot")
    last_seen = lag("slot").over(Window.partitionBy(key, item).orderBy("slot"))
    spans = (
        events.groupBy(key, item, time_bucket)
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
        .withColumn("last_seen", last_seen)
        .groupBy(key, "slot", "last_seen")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("*").alias("n"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("first")
    preceding_frame = key_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_seconds = seconds_between(F.max("last").over(preceding_frame), "first")
    new_items = when(col("last_seen") >= col("session"), 0).otherwise(col("n"))
    return (
        spans.withColumn(
            "opens",
            when(idle_seconds.isNull() | (idle_seconds > gap_seconds), col("slot")),
        )
        .withColumn("session", F.max("opens").over(key_window))
        .groupBy(key, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum(new_items).alias("items"),
        )
        .drop("session")
    )


def build_scd2_history(
    events: DataFrame, key: str, time: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    """Build one SCD Type 2 row per run of a key's consecutive events with equal ``tracked`` values.

    Runs are numbered by ``version`` and last from ``valid_from`` to ``valid_to``, the start of the
    next run or null. The ``events`` column is the run's event count. Keys and timestamps must not
    be null.

    Runs are first detected within sorted partitions. Only a key's first and last runs in a
    partition can cross its boundaries, so only those two are compared across partitions.
    """
    runs = materialize(_find_partition_runs(events, key, time, tie_break, tracked))
    run_number = col("piece")
    value = col("value")
    valid_to = col("valid_to")
    is_boundary = (run_number == 1) | valid_to.isNull()

    global_window = Window.partitionBy(key).orderBy(PARTITION_ID, "piece")
    is_continuation = value.eqNullSafe(lag(value).over(global_window))
    boundary_runs = runs.filter(is_boundary).withColumns(
        {
            "step": when(run_number > 1, run_number - 1)
            .when(is_continuation, 0)
            .otherwise(1),
            "valid_to": coalesce(valid_to, lead("valid_from").over(global_window)),
        }
    )
    boundary_runs = boundary_runs.withColumn(
        "version", F.sum("step").over(global_window)
    )
    merged_runs = boundary_runs.groupBy(key, "version", "value").agg(
        F.min("valid_from").alias("valid_from"),
        when(every(valid_to.isNotNull()), F.max(valid_to)).alias("valid_to"),
        F.sum("events").alias("events"),
    )

    # Only the first key of a partition can have earlier versions: at most one row per partition.
    start_versions = boundary_runs.filter(
        (run_number == 1) & (col("version") > 1)
    ).select(PARTITION_ID, key, "version")
    interior_runs = runs.filter(~is_boundary).join(
        broadcast(start_versions), [PARTITION_ID, key], "left"
    )
    interior_runs = interior_runs.withColumn(
        "version", run_number + coalesce("version", lit(1)) - 1
    )

    return merged_runs.unionByName(interior_runs.select(merged_runs.columns)).select(
        key, col("version").cast("int"), "value.*", "valid_from", "valid_to", "events"
    )


def _find_partition_runs(
    events: DataFrame, key: str, time: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    values = events.select(key, time, tie_break, struct(*tracked).alias("value"))
    local_window = Window.partitionBy(PARTITION_ID, key).orderBy(ROW_INDEX)
    local_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_events = materialize_sorted(values, [key, time, tie_break]).withColumns(
        {
            "starts": ~col("value").eqNullSafe(lag("value").over(local_window)),
            "end": F.max(ROW_INDEX).over(local_frame) + 1,
        }
    )
    return flagged_events.filter("starts").select(
        PARTITION_ID,
        key,
        "value",
        row_number().over(local_window).alias("piece"),
        col(time).alias("valid_from"),
        lead(time).over(local_window).alias("valid_to"),
        (coalesce(lead(ROW_INDEX).over(local_window), "end") - col(ROW_INDEX)).alias(
            "events"
        ),
    )
