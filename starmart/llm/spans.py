"""Helpers for merging a document's duplicate ranges into spans and removing them."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set

from starmart.llm.documents import KEY, KEY_SCHEMA

S = TypeVar("S", bound=Sequence)

RANGE_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def group_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    """Collect the distinct [start, end] pairs for each ``KEY`` into a ``stretches`` column.

    A document has at most one range per symbol.
    """
    return ranges_df.groupBy(*KEY).agg(
        collect_set(array("start", "end")).alias("stretches")
    )


def merge_into_spans(ranges: list[list[int]] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges into sorted spans. Ends are exclusive."""
    spans = []
    for start, end in sorted(ranges or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def split_around_spans(sequence: S, spans: list[tuple[int, int]]) -> list[S]:
    """Return the slices of a sequence before, between and after the spans."""
    bounds = [0, *(bound for span in spans for bound in span), len(sequence)]
    return [sequence[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
