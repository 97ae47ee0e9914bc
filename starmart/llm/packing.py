"""Sequence packing using exact-fit matching, with a best-fit decreasing fallback.

Pieces of equal length are interchangeable, so packing is planned on a length histogram whose size
depends on the capacity rather than the corpus. Each sequence starts with the longest remaining
piece. An index of the sums of one, two and three available lengths finds a combination that fills
the gap exactly, and that pattern is repeated as often as the counts allow. Pieces with no exact
complement are packed by best-fit decreasing. Each piece is then assigned a slot by its global rank.

Phases preserve the coarse training order. Each phase emits the sequences it can fill exactly and
carries its remaining pieces over to the next, so only the last phase leaves unused capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from starmart.llm.tasks import stored_result
from starmart.operators.ranking import number_rows
from starmart.scratch import materialize

CAPACITY = 4096
PHASES = 16

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


class PackingPattern(NamedTuple):
    """A layout repeated ``sequences`` times, with ``pieces[length]`` pieces of each length."""

    pieces: Counter
    sequences: int


def with_phases(df: DataFrame, phases: int = PHASES) -> DataFrame:
    """Add a ``phase`` column that splits a Parquet table into equal parts in write order.

    Phases are zero-based and overwrite any existing ``phase`` column. A DataFrame that is not read
    directly from files has no write order, so all its rows are assigned to phase 0.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("phase", lit(0))
    indexed_df = df.select(
        struct(df["*"]).alias("row"),
        file_metadata["file_path"].alias("file"),
        file_metadata["row_index"].alias("index"),
    )
    # Sort by path length first: Spark's part file numbers gain a digit at 100,000.
    file_window = Window.orderBy(F.length("file"), "file")
    total_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_offsets_df = (
        indexed_df.groupBy("file")
        .count()
        .select(
            "file",
            (F.sum("count").over(file_window) - col("count")).alias("before"),
            F.sum("count").over(total_window).alias("total"),
        )
    )
    phase = expr(f"int((before + index) * {phases} div total)")
    # One row per file, so the window and the broadcast are bounded by the table's file count.
    joined_df = indexed_df.join(broadcast(file_offsets_df), "file")
    return joined_df.select(col("row").withField("phase", phase).alias("row")).select(
        "row.*"
    )


@stored_result
def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, phases: int = 1
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity``
    tokens. Pieces of equal length are placed in id order, and duplicate rows each get a slot. Other
    columns are preserved unless they share a name with an output column. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``.

    If ``phases`` is greater than 1, each row must have a ``phase`` from 0 to ``phases - 1``, or
    ``ValueError`` is raised. Sequences are then numbered in phase order. A piece is never placed
    before its phase, and is deferred only if no exact complement was found for it.
    """
    phase = (col("phase") if phases > 1 else lit(0)).alias("phase")
    staged_df = materialize(pieces.select(struct("*").alias("row"), "length", phase))
    histograms = _collect_length_histograms(staged_df, capacity, phases)

    # Each pattern exhausts a length or splits another, so the capacity bounds the slots per phase.
    patterns = plan_phases(histograms, capacity)
    slots = np.array(
        list(_assign_slots(sum(histograms, Counter()), patterns)), np.int64
    )
    columns = dict(zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T))
    slots_df = broadcast(pieces.sparkSession.createDataFrame(pa.table(columns)))
    ranked_df = number_rows(
        staged_df, "rank", ["length", "phase", "row.doc_id", "row.piece"], start=0
    )
    assigned_df = ranked_df.join(slots_df, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div copies")
    offset = expr("first_offset + (rank - first_rank) % copies * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that hold exactly ``histogram[length]`` pieces of each length."""
    return plan_phases([histogram], capacity)


def plan_phases(
    histograms: Sequence[Mapping[int, int]], capacity: int
) -> list[PackingPattern]:
    """Plan patterns for each histogram in order, packing the previous phase's residuals first."""
    patterns, residuals = [], Counter()
    for histogram in histograms:
        carryover, residuals = residuals, Counter()
        inventory = _PieceInventory(carryover + Counter(histogram), capacity)
        for length in sorted(carryover, reverse=True):
            patterns += inventory.consume(
                length, capacity, spared=histogram.get(length, 0)
            )
        for length in sorted({*carryover, *histogram}, reverse=True):
            patterns += inventory.consume(length, capacity)
            if remaining := int(inventory.counts[length]):
                residuals[length] = remaining
                inventory.take(length, remaining)
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence with enough free space."""
    bins: list[tuple[int, PackingPattern]] = []

    def get_free_space(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, length, key=get_free_space)
            empty_bin = (capacity, PackingPattern(Counter(), remaining))
            free_space, (pieces, n_bins) = (
                bins.pop(index) if index < len(bins) else empty_bin
            )
            per_bin = free_space // length
            n_full, remainder = divmod(min(remaining, per_bin * n_bins), per_bin)
            remaining -= n_full * per_bin + remainder
            n_partial = int(remainder > 0)
            for added, count in (
                (per_bin, n_full),
                (remainder, n_partial),
                (0, n_bins - n_full - n_partial),
            ):
                if count and (added or pieces):
                    pattern = PackingPattern(pieces + Counter({length: added}), count)
                    insort(
                        bins, (free_space - added * length, pattern), key=get_free_space
                    )
    return [pattern for _, pattern in bins]


class _PieceInventory:
    """Remaining piece counts, and the number of ways to form each sum from one to three lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        singles = (self.counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)
        self._sums = {1: singles, 2: pairs, 3: np.convolve(pairs, singles)}

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces, dropping the length from the sum index if it is exhausted."""
        self.counts[length] -= count
        if self.counts[length]:
            return
        singles, pairs, triples = self._sums.values()
        singles[length] = 0
        pairs[length:][: len(singles)] -= 2 * singles
        pairs[2 * length] -= 1
        triples[length:][: len(pairs)] -= 3 * pairs
        triples[2 * length :][: len(singles)] -= 3 * singles
        triples[3 * length] -= 1

    def consume(
        self, seed_length: int, capacity: int, spared: int = 0
    ) -> Iterator[PackingPattern]:
        """Yield exact-fit patterns for ``seed_length`` while its count exceeds ``spared``."""
        while self.counts[seed_length] > spared and (
            pieces := self.exact_fill(seed_length, capacity)
        ):
            max_sequences = min(
                self.counts[length] // copies for length, copies in pieces.items()
            )
            n_sequences = int(min(max_sequences, self.counts[seed_length] - spared))
            for length, copies in pieces.items():
                self.take(length, copies * n_sequences)
            yield PackingPattern(pieces, n_sequences)

    def exact_fill(self, seed_length: int, capacity: int) -> Counter | None:
        """Find pieces that fill a sequence exactly, starting with one of ``seed_length``.

        A gap that up to three pieces cannot fill is first reduced greedily.
        """
        available = self.counts.copy()
        pieces = Counter()
        gap = capacity
        length, count = seed_length, 1
        while True:
            pieces[length] += count
            available[length] -= count
            gap -= length * count
            if not gap:
                return pieces
            for n_pieces in self._sums:
                if complement := self._complement(gap, n_pieces, available):
                    return pieces + Counter(complement)
            candidates = np.flatnonzero(available[: gap + 1])
            if not len(candidates):
                return None
            length = int(candidates[-1])
            count = int(min(available[length], max(gap // length - 3, 1)))

    def _complement(
        self, gap: int, n_pieces: int, available: np.ndarray
    ) -> list[int] | None:
        """Find ``n_pieces`` available lengths that sum to ``gap``.

        Similar lengths are preferred, which conserves short pieces.
        """
        if not self._sums[n_pieces][gap]:
            return None
        if n_pieces == 1:
            return [gap] if available[gap] else None
        candidates = np.flatnonzero(available[: gap // n_pieces + 1])
        for length in candidates[self._sums[n_pieces - 1][gap - candidates] > 0][
            ::-1
        ].tolist():
            available[length] -= 1
            other_lengths = self._complement(gap - length, n_pieces - 1, available)
            available[length] += 1
            if other_lengths:
                return [*other_lengths, length]
        return None


def _collect_length_histograms(
    pieces: DataFrame, capacity: int, phases: int
) -> list[Counter]:
    """Validate lengths and phases, and collect a piece length histogram for each phase."""
    is_valid = col("length").between(1, capacity) & col("phase").between(0, phases - 1)
    counts = dict(
        pieces.groupBy(when(is_valid, struct("phase", "length"))).count().collect()
    )
    if None in counts:
        expected = f"a length from 1 to {capacity} or a phase from 0 to {phases - 1}"
        raise ValueError(f"{counts[None]} pieces lack {expected}.")
    histograms = [Counter() for _ in range(phases)]
    for (phase, length), count in counts.items():
        histograms[phase][length] = count
    return histograms


def _assign_slots(
    histogram: Mapping[int, int], patterns: list[PackingPattern]
) -> Iterator[tuple]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    next_rank, rank = {}, 0
    for length in sorted(histogram):
        next_rank[length], rank = rank, rank + histogram[length]
    first_sequence = 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, copies in pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * n_sequences
            yield length, first_rank, next_rank[length], first_sequence, offset, copies
            offset += length * copies
        first_sequence += n_sequences
