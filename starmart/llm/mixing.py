"""Mix data sources to target weights that follow a curriculum during training.

A source's schedule lists its weights at evenly spaced points from the start to the end of training,
with linear interpolation between them. The schedule's integral sets the source's share of the word
budget, and its cumulative integral gives the number of words required over time. Each source
supplies its documents in a fixed random order that repeats every epoch. A document's position is
the time at which the required word count reaches its midpoint. Sorting by position gives the
training order.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    element_at,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starmart.llm.documents import text_bytes
from starmart.llm.tasks import get_shuffle_partitions, stored_result
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import number_rows, add_running_totals
from starmart.scratch import materialize

Schedule = Sequence[float]
# Either a mapping from source to schedule, or a list assigned round-robin to the sources in code
# point order, nulls last. Sources without a schedule are excluded.
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]

_BUCKETS_PER_TASK = 8


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array((len(value.as_py().split()) for value in texts), pa.int64())

    return count_words(text_bytes(text))


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    budget: float,
    max_epochs: int,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return one row per use of a document in training, range-sorted by ``position`` (0 to 1).

    The total word budget is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed to the others by
    weight. Documents are never split, so a source misses its target by at most half a document.

    The output has the ``keep`` columns in the struct ``row``, the document's ``size`` in words, its
    source's ``source_size`` and ``target``, its number of ``uses``, and the zero-based ``epoch`` of
    this use. Unused documents, including all those without words, get one row at the end with a
    null epoch and position. A null source is treated like any other, and duplicate rows are counted
    separately. The result is deterministic for the same rows and ``seed``.
    """
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    # Bucket each source by hash range (the ``lot`` column) to spread large sources across all tasks.
    bucket_bits = (_BUCKETS_PER_TASK * get_shuffle_partitions(docs)).bit_length()
    sized = docs.select(
        struct(*keep).alias("row"),
        struct("source", shiftright(doc_hash, 64 - bucket_bits).alias("range")).alias(
            "lot"
        ),
        doc_hash.alias("draw"),
        word_count(col("text")).alias("size"),
    )
    buckets = _plan_buckets(sized, schedules, budget, max_epochs)

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    running_window = (
        Window.partitionBy("lot")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("words_before") + F.sum(size).over(running_window) - size / 2
    num_uses = when(size > 0, ceil((target - col("middle")) / source_size)).otherwise(0)
    epochs = when(col("uses") > 0, sequence(lit(0), col("uses") - 1))
    quantile = (col("epoch") * source_size + col("middle")) / target
    return (
        sized.join(buckets.hint("shuffle_hash"), "lot")
        .withColumn("middle", midpoint)
        .withColumn("uses", num_uses.cast("int"))
        .withColumn("epoch", explode_outer(epochs))
        .withColumn(
            "position", when(col("uses") > 0, _inverse_cdf(quantile, col("curve")))
        )
        .orderBy(asc_nulls_last("position"), "draw")
        .select("row", "size", "source_size", "target", "uses", "epoch", "position")
    )


def mix_sources(
    docs: DataFrame, schedules: Schedules, budget: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """Return the documents in training order, repeated once per use in ``plan_curriculum``."""
    plan = plan_curriculum(docs, schedules, budget, max_epochs, seed)
    return plan.filter(col("uses") > 0).select("row.*")


@stored_result
def _plan_buckets(
    sized: DataFrame, schedules: Schedules, budget: float, max_epochs: int
) -> DataFrame:
    """Return each bucket's word offset within its source, and that source's size, curve and target."""
    buckets = sized.groupBy("lot").agg(F.sum("size").alias("words"))
    # Wrap the source in a struct to make the join key null-safe.
    buckets = materialize(buckets.withColumn("origin", struct("lot.source")))
    sources = buckets.groupBy("origin").agg(F.sum("words").alias("source_size"))
    targets = _with_targets(
        materialize(_with_curves(sources, schedules)), budget, max_epochs
    )
    running_totals = add_running_totals(
        buckets, ["origin"], ["lot.range"], reach=col("words")
    )
    words_before = (col("reach") - col("words")).alias("words_before")
    buckets_with_targets = lookup_join(running_totals, targets, "origin")
    return buckets_with_targets.select(
        "lot", words_before, "source_size", "curve", "target"
    )


def _schedule_curve(schedule: Schedule) -> Column:
    """Build a struct of a schedule's ``weights`` and cumulative ``areas``, at unit time steps."""
    if not schedule or min(schedule) < 0:
        raise ValueError(f"A schedule needs weights, none of them negative: {schedule}")
    weights = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    areas = [0.0, *accumulate((left + right) / 2 for left, right in pairwise(weights))]
    return struct(lit(weights).alias("weights"), lit(areas).alias("areas"))


def _with_curves(sources: DataFrame, schedules: Schedules) -> DataFrame:
    source = col("origin.source")
    if isinstance(schedules, Mapping):
        curves = (
            when(source.eqNullSafe(key), _schedule_curve(value))
            for key, value in schedules.items()
        )
        return sources.withColumn("curve", coalesce(*curves, _schedule_curve([0])))
    numbered = number_rows(sources, "turn", [source.asc_nulls_last()], start=0)
    schedule_index = (col("turn") % len(schedules)).cast("int")
    return numbered.withColumn(
        "curve", get(array(*map(_schedule_curve, schedules)), schedule_index)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, allocated by water-filling.

    The words per unit of weight increase until the budget is exhausted or every source is capped.
    """
    weight = element_at("curve.areas", -1) / (F.size("curve.areas") - 1)
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_words, uncapped_weight = sources.agg(
            budget * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, words_per_weight * weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _inverse_cdf(quantile: Column, curve: Column) -> Column:
    """Return the time (0 to 1) at which the area under a curve reaches ``quantile`` of its total."""
    weights, areas = curve["weights"], curve["areas"]
    num_segments = F.size(areas) - 1
    target_area = quantile * element_at(areas, -1)
    segment = F.size(
        F.filter(F.slice(areas, 2, num_segments - 1), lambda area: area < target_area)
    )
    intercept = get(weights, segment)
    remainder = target_area - get(areas, segment)
    slope = get(weights, segment + 1) - intercept
    # Solve intercept * x + slope * x**2 / 2 = remainder, in a form that is numerically stable at slope 0.
    x = (
        2
        * remainder
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * remainder, lit(0.0)))
        )
    )
    return (segment + x) / num_segments
