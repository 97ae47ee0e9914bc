"""Streaming jobs for order states, hourly status changes, unsettled orders and sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from starmart.functions.dates import epoch_seconds, truncate_to_hour, seconds_between
from starmart.functions.parsing import parse_valid_rows
from starmart.operators.dedup import filter_non_empty
from starmart.operators.joins import lookup_join, probe
from starmart.operators.sequences import sessionize
from starmart.plans.orders import deduplicate_customers
from starmart.plans.payments import compute_order_balances
from starmart.plans.star import DELIVERED
from starmart.scratch import bucketed, materialize
from starmart.sources.layer import Layer, Layout
from starmart.streaming.job import StreamJob

ORDER_STATES = "order_states"
STATUS_HOURS = "status_hours"
UNSETTLED_ORDERS = "unsettled_orders"
PURCHASES = "purchases"
SESSIONS = "purchase_sessions"

CUSTOMER_KEY = "customer_unique_id"
SESSION_BOUND_COLUMNS = ("session_start", "session_end")
PERIOD_BOUND_COLUMNS = ("first_period", "last_period")
HOUR_SECONDS = 3600
PERIOD_SECONDS = 28 * 24 * HOUR_SECONDS


def _build_upsert_job(
    table: str, aggregate: DataFrame, keys: list[str], root: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate in each micro-batch."""
    return StreamJob(
        table,
        aggregate,
        root,
        lambda layer, batch: layer.upsert(table, batch, keys),
        "update",
    )


def track_order_states(updates: DataFrame, root: str) -> StreamJob:
    """Maintain ``order_states``: each order's latest status and milestone timestamps."""
    latest = F.max(struct("changed_at", "update_id", "order_status"))
    delivered_at = when(col("order_status") == DELIVERED, col("changed_at"))
    states = (
        filter_non_empty(updates, "order_id")
        .select("update_id", "order_id", "order_status", "changed_at")
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            latest["order_status"].alias("order_status"),
            latest["update_id"].alias("last_update_id"),
            latest["changed_at"].alias("last_changed_at"),
            F.min("changed_at").alias("first_changed_at"),
            F.min(delivered_at).alias("first_delivered_at"),
            count("*").alias("updates_count"),
        )
    )
    return _build_upsert_job(ORDER_STATES, states, ["order_id"], root)


def count_status_changes(
    updates: DataFrame, root: str, late_seconds: int = 3600
) -> StreamJob:
    """Maintain ``status_hours``: update counts and export delays by event hour and status."""
    hourly_stats = (
        updates.select(
            "update_id",
            truncate_to_hour("changed_at").alias("hour_start"),
            "order_status",
            seconds_between("changed_at", "exported_at").alias("delay"),
        )
        .dropDuplicates(["update_id"])
        .groupBy("hour_start", "order_status")
        .agg(
            count("*").alias("updates_count"),
            count_if(col("delay") > late_seconds).alias("late_updates"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return _build_upsert_job(
        STATUS_HOURS, hourly_stats, ["hour_start", "order_status"], root
    )


def track_unsettled_orders(
    items: DataFrame, payments: DataFrame, root: str
) -> StreamJob:
    """Maintain ``unsettled_orders``: the orders whose payments don't match their items.

    The state is one running balance per order, not the rows a stream-stream join would buffer.
    An order is deleted once it is matched, and reinserted if a later row unbalances it.
    """

    def upsert_unsettled_orders(layer: Layer, batch: DataFrame) -> None:
        changed = materialize(batch)
        unsettled = changed.filter(col("outcome") != "matched")
        layer.upsert(UNSETTLED_ORDERS, unsettled, ["order_id"], replaced=changed)

    balances = compute_order_balances(items, payments).drop("difference")
    return StreamJob(
        UNSETTLED_ORDERS, balances, root, upsert_unsettled_orders, "update"
    )


def track_purchase_sessions(
    orders: DataFrame, customers: DataFrame, root: str, gap_minutes: int = 30
) -> StreamJob:
    """Maintain ``purchase_sessions``: each customer's orders, sessionized by ``gap_minutes``.

    A late order can merge two existing sessions, which Spark's session windows allow only within
    the watermark. Instead, purchases are persisted and each micro-batch rebuilds the sessions
    within the gap of any of its purchases. Both tables are partitioned by four-week period, so a
    batch scans only the partitions it overlaps. Use ``read_sessions`` to read the result.
    """
    gap_seconds = gap_minutes * 60
    customer_keys = filter_non_empty(
        deduplicate_customers(customers), CUSTOMER_KEY
    ).select("customer_id", CUSTOMER_KEY)
    customer_lookup = bucketed(customer_keys, "customer_id")

    def rebuild_sessions(layer: Layer, batch: DataFrame) -> None:
        enriched = lookup_join(
            batch, probe(customer_lookup, batch, "customer_id"), "customer_id"
        )
        new_purchases = enriched.select(
            CUSTOMER_KEY, "order_id", "purchased_at", _time_bucket("purchased_at")
        )
        events = layer.append(
            PURCHASES, new_purchases.hint("rebalance", "period"), Layout(["period"])
        )
        affected_sessions = session_filter = None
        if SESSIONS in layer:
            session_filter = _overlaps_time_buckets(
                _collect_time_buckets(
                    events, "purchased_at", "purchased_at", gap_seconds
                )
            )
            affected_sessions = materialize(
                _find_nearby_sessions(
                    events, layer[SESSIONS].filter(session_filter), gap_seconds
                )
            )
            purchase_filter = col("period").isin(
                _collect_time_buckets(affected_sessions, *SESSION_BOUND_COLUMNS)
            )
            stored_purchases = _join_nearby_sessions(
                layer[PURCHASES].filter(purchase_filter), affected_sessions, margin=0
            )
            events = events.union(stored_purchases.select(events.columns))

        sessions = sessionize(
            events, CUSTOMER_KEY, "purchased_at", "order_id", gap_seconds
        )
        sessions = sessions.withColumns(
            dict(zip(PERIOD_BOUND_COLUMNS, map(_time_bucket, SESSION_BOUND_COLUMNS)))
        )
        rebalanced = sessions.withColumnRenamed("items", "orders_count").hint(
            "rebalance", *PERIOD_BOUND_COLUMNS
        )
        layer.upsert(
            SESSIONS,
            rebalanced,
            [CUSTOMER_KEY, "session_start"],
            affected_sessions,
            session_filter,
            Layout(PERIOD_BOUND_COLUMNS),
        )

    purchased_at = col("order_purchase_timestamp").alias("purchased_at")
    purchases = filter_non_empty(orders, "order_id").select(
        "order_id", "customer_id", purchased_at
    )
    valid_purchases = parse_valid_rows(purchases, {"purchased_at": "time"})
    return StreamJob(SESSIONS, valid_purchases, root, rebuild_sessions)


def read_sessions(layer: Layer) -> DataFrame:
    """Return each customer's sessions with their first and last purchase times and order count."""
    return layer[SESSIONS].drop(*PERIOD_BOUND_COLUMNS)


def _time_bucket(time: str) -> Column:
    return floor(epoch_seconds(time) / PERIOD_SECONDS).alias("period")


def _explode_time_buckets(
    start: str, end: str, margin: int, bucket_seconds: int
) -> Column:
    """Emit one row per time bucket that overlaps ``[start - margin, end + margin]``."""
    lower = epoch_seconds(start) - margin
    upper = epoch_seconds(end) + margin
    return explode(
        sequence(floor(lower / bucket_seconds), floor(upper / bucket_seconds))
    )


def _collect_time_buckets(
    df: DataFrame, start: str, end: str, margin: int = 0
) -> list[int]:
    periods = df.select(
        _explode_time_buckets(start, end, margin, PERIOD_SECONDS)
    ).distinct()
    return [period for (period,) in periods.collect()]


def _overlaps_time_buckets(periods: list[int]) -> Column:
    return arrays_overlap(
        sequence(*PERIOD_BOUND_COLUMNS), lit(periods).cast("array<bigint>")
    )


def _join_nearby_sessions(
    purchases: DataFrame, sessions: DataFrame, margin: int
) -> DataFrame:
    """Join each purchase to the same customer's sessions within ``margin`` seconds of it.

    The range join is binned by hour, which limits fan-out even for very frequent customers.
    """
    event_time, (start, end) = epoch_seconds("purchased_at"), map(
        epoch_seconds, SESSION_BOUND_COLUMNS
    )
    session_hours = sessions.select(
        CUSTOMER_KEY,
        *SESSION_BOUND_COLUMNS,
        _explode_time_buckets(*SESSION_BOUND_COLUMNS, margin, HOUR_SECONDS).alias(
            "hour"
        )
    )
    candidates = purchases.withColumn("hour", floor(event_time / HOUR_SECONDS)).join(
        session_hours, [CUSTOMER_KEY, "hour"]
    )
    return candidates.filter(event_time.between(start - margin, end + margin))


def _find_nearby_sessions(
    purchases: DataFrame, sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    return (
        _join_nearby_sessions(purchases, sessions, gap_seconds)
        .select(CUSTOMER_KEY, *SESSION_BOUND_COLUMNS)
        .distinct()
    )
