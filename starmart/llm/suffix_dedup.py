"""Byte-level substring deduplication using a suffix array (Lee et al., 2022).

All occurrences of a substring are adjacent in suffix order. Suffixes are sorted with the
difference-cover algorithm and adjacent ones are compared by prefix. In each run of equal prefixes,
all but the earliest occurrence are duplicates.

Only suffixes that may share a prefix need to be sorted together, so the array is built in
independent shards. A suffix is sharded by its anchor, the minimiser of its prefix. Suffixes with a
unique anchor have no duplicates and are not sorted. An infrequent anchor is assigned to the shard
of the lowest-hashed passage that contains it, so a copied passage is shuffled in one piece. A hot
anchor gets its own shard. Shards are sorted in one task if they fit, and across the cluster if not.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    conv,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_on_key,
    select_keyed_texts,
    join_document_results,
)
from starmart.llm.sequences import (
    byte_window_hashes,
    byte_windows,
    expand_counts,
    merge_ranges,
    minimiser_runs,
    lengths_to_offsets,
)
from starmart.llm.spans import (
    SPANS_TYPE,
    RANGE_SCHEMA,
    merge_into_spans,
    split_around_spans,
    group_ranges_by_document,
)
from starmart.llm.suffix_sorting import distributed_suffix_ranks, suffix_ranks
from starmart.llm.tasks import (
    Rows,
    chunk_by_size,
    map_groups,
    map_rows,
    map_to_columns,
    stored_result,
)
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import add_running_totals
from starmart.scratch import materialize

MATCH_BYTES = 100
TASK_BYTES = 6_000_000

_HOT_ANCHOR_THRESHOLD = 64
_PASSAGE_BYTES = 4096
_CACHE_BYTES = 1 << 16
_LOCATION_KEY = (*KEY, "start")


def remove_repeated_bytes(
    docs: DataFrame, width: int = MATCH_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Remove all UTF-8 bytes covered by a ``width``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap, never cross
    document boundaries, and are detected on the original input, before any removal.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes, which may not be
    valid UTF-8. Nothing is removed from null, empty or short texts. Duplicate rows count as one
    document and are not deduplicated against each other. Different texts with the same id, or a
    null id, are ordered by hash. ``task_bytes`` is the maximum shard size sorted in a single task
    and does not affect the result.
    """

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, text, ranges in rows:
            data = text or b""
            spans = merge_into_spans(ranges)
            yield doc_id, len(data), spans, b"".join(split_around_spans(data, spans))

    joined_df = join_document_results(
        docs, _find_duplicate_ranges(docs, width, task_bytes)
    ).select(col("row.doc_id"), col("row.text").cast("binary"), "stretches")
    return map_rows(
        joined_df,
        remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary",
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = MATCH_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_bytes``, preserving all other columns.

    Partially removed multi-byte characters are dropped entirely. Null texts stay null.
    """

    @arrow_udf("string")
    def deduplicate_texts(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        def remove_spans(data: bytes, doc_ranges: list | None) -> str:
            parts = split_around_spans(data, merge_into_spans(doc_ranges))
            return "".join(part.decode(errors="ignore") for part in parts)

        return pa.array(
            (
                (
                    remove_spans(text.as_py(), doc_ranges.as_py())
                    if text.is_valid
                    else None
                )
                for text, doc_ranges in zip(texts, ranges)
            ),
            pa.string(),
        )

    joined_df = join_document_results(
        docs, _find_duplicate_ranges(docs, width, task_bytes)
    )
    text = deduplicate_texts(col("row.text").cast("binary"), "stretches")
    return joined_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@stored_result
def _find_duplicate_ranges(docs: DataFrame, width: int, task_bytes: int) -> DataFrame:
    sharded_df = join_on_key(
        select_keyed_texts(docs), _assign_shards(select_keyed_texts(docs), width)
    )
    schema = f"shard bigint, {RANGE_SCHEMA}, piece binary"
    pieces = materialize(
        map_rows(sharded_df, partial(_extract_shard_pieces, width), schema)
    )
    # Only sort the first occurrence of each piece. Later occurrences are duplicates in full.
    earliest_df = pieces.groupBy("shard", "piece").agg(
        F.min(struct(*_LOCATION_KEY, "end")).alias("at")
    )
    distinct_df = materialize(earliest_df.select("shard", "at.*", "piece"))
    duplicates_df = pieces.select(*_LOCATION_KEY, "end").join(
        distinct_df, [*_LOCATION_KEY], "left_anti"
    )

    sizes_df = distinct_df.groupBy("shard").agg(
        F.sum(col("end") - col("start")).alias("size")
    )
    is_small = col("size") <= task_bytes
    small_bytes, large_bytes = sizes_df.agg(
        *(F.sum(when(cond, col("size"))) for cond in (is_small, ~is_small))
    ).first()
    if large_bytes:
        large_shards_df = materialize(sizes_df.filter(~is_small).select("shard"))
        large_pieces_df = lookup_join(
            distinct_df, large_shards_df, "shard", "left_semi"
        )
        duplicates_df = duplicates_df.union(
            _find_duplicates_distributed(
                large_pieces_df, large_bytes, width, task_bytes
            )
        )
        distinct_df = lookup_join(distinct_df, large_shards_df, "shard", "left_anti")

    # Most shards are tiny, so hash them into buckets and sort each bucket as one text.
    n_buckets = (small_bytes or 0) // _CACHE_BYTES + 1
    bucketed_df = distinct_df.withColumn("shard", pmod(xxhash64("shard"), n_buckets))
    local_duplicates_df = map_groups(
        bucketed_df, "shard", partial(_find_duplicates_local, width), RANGE_SCHEMA
    )
    return group_ranges_by_document(duplicates_df.union(local_duplicates_df))


@stored_result
def _assign_shards(texts: DataFrame, width: int) -> DataFrame:
    """Assign a shard to each run of suffixes with a non-unique anchor, grouped by document."""
    schema = f"{KEY_SCHEMA}, start int, suffixes int, anchor bigint"
    runs_df = materialize(map_to_columns(texts, partial(_anchor_runs, width), schema))
    passage_hash = xxhash64("variant", floor(col("start") / _PASSAGE_BYTES))
    anchors_df = runs_df.groupBy("anchor").agg(
        count("*").alias("uses"), F.min(passage_hash).alias("first")
    )
    shard = when(col("uses") > _HOT_ANCHOR_THRESHOLD, col("anchor")).otherwise(
        col("first")
    )
    shards_df = materialize(
        anchors_df.filter(col("uses") > 1).select("anchor", shard.alias("shard"))
    )

    routes = collect_set(array("start", "suffixes", "shard")).alias("routes")
    return (
        lookup_join(runs_df, shards_df.hint("shuffle_hash"), "anchor")
        .groupBy(*KEY)
        .agg(routes)
    )


def _anchor_runs(width: int, rows: Rows) -> Iterator[tuple]:
    k = (width + 1) // 2
    for chunk in chunk_by_size(rows, lambda row: len(row[-1]), _CACHE_BYTES):
        positions, variants, texts = zip(*chunk)
        offsets = lengths_to_offsets([len(text) for text in texts])
        runs = minimiser_runs(byte_window_hashes(b"".join(texts), k), k, width, offsets)
        # Periodic text can repeat an anchor indefinitely. Two runs suffice to mark it non-unique.
        same_anchor = np.zeros(len(runs.start), bool)
        same_anchor[1:] = (np.diff(runs.minimiser) == 0) & (np.diff(runs.sequence) == 0)
        run_idx = np.flatnonzero(~(same_anchor & np.roll(same_anchor, 1)))
        keys = (
            np.array(column)[runs.sequence[run_idx]] for column in (positions, variants)
        )
        n_suffixes = np.add.reduceat(runs.windows, run_idx)
        yield *keys, runs.start[run_idx], n_suffixes, runs.minimiser[run_idx].view(
            np.int64
        )


def _extract_shard_pieces(width: int, rows: Rows) -> Rows:
    """Yield the maximal text ranges whose ``width``-byte prefixes all belong to one shard.

    Long ranges are split into pieces of at most ``_PASSAGE_BYTES`` prefixes.
    """
    for position, variant, text, routes in rows:
        starts, n_suffixes, shards = np.array(sorted(routes)).T
        merged = (
            column.tolist()
            for column in merge_ranges(shards, starts, starts + n_suffixes)
        )
        for shard, range_start, range_end in zip(*merged):
            for start in range(range_start, range_end, _PASSAGE_BYTES):
                end = min(start + _PASSAGE_BYTES, range_end) + width - 1
                yield shard, position, variant, start, end, text[start:end]


def _find_duplicates_local(width: int, pieces: list[tuple]) -> Rows:
    """Find duplicate ranges using a suffix array over the pieces concatenated in corpus order."""
    *metadata, strings = zip(*sorted(pieces))
    positions, variants, piece_starts, ends = map(np.array, metadata)
    text = b"".join(strings)
    offsets = lengths_to_offsets(ends - piece_starts)
    piece_idx, window_idx = expand_counts(ends - piece_starts - width + 1)
    suffix_starts = offsets[piece_idx] + window_idx

    by_rank = np.full(len(text), -1, np.int32)
    by_rank[suffix_ranks(np.frombuffer(text, np.uint8))[suffix_starts]] = np.arange(
        len(suffix_starts)
    )
    order = by_rank[by_rank >= 0]
    run_starts = np.flatnonzero(
        _differs_from_previous(byte_windows(text, f"S{width}"), suffix_starts[order])
    )
    is_dup = np.ones(len(suffix_starts), bool)
    is_dup[np.minimum.reduceat(order, run_starts)] = False

    starts = (piece_starts[piece_idx] + window_idx)[is_dup]
    piece_idx, starts, ends = merge_ranges(piece_idx[is_dup], starts, starts + width)
    return zip(
        *(
            column.tolist()
            for column in (positions[piece_idx], variants[piece_idx], starts, ends)
        )
    )


def _differs_from_previous(
    prefixes: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    differs = np.ones(len(suffix_array), bool)
    chunk_size = _CACHE_BYTES // 16
    for start in range(1, len(suffix_array), chunk_size):
        adjacent = prefixes[suffix_array[start - 1 : start + chunk_size]]
        differs[start : start + chunk_size] = adjacent[1:] != adjacent[:-1]
    return differs


def _find_duplicates_distributed(
    pieces: DataFrame, n_bytes: int, width: int, task_bytes: int
) -> DataFrame:
    """Find duplicate ranges in pieces whose total size, ``n_bytes``, is too large for one task.

    This is the distributed equivalent of ``_find_duplicates_local``.
    """
    length = col("end") - col("start")
    offset = col("step")
    piece = col("piece")
    offsets_df = materialize(
        add_running_totals(pieces, [], _LOCATION_KEY, reach=length.cast("bigint"))
    )

    def explode_prefixes(size: int) -> DataFrame:
        starts = sequence(lit(1), length - size + 1)
        prefixes = posexplode(
            transform(starts, lambda start: piece.substr(start, lit(size)))
        )
        exploded_df = offsets_df.select(
            *_LOCATION_KEY, "end", "reach", prefixes.alias("step", "prefix")
        )
        global_offset = (col("reach") - length + offset).alias("place")
        return exploded_df.select(
            global_offset, *KEY, (col("start") + offset).alias("start"), "prefix"
        )

    symbol = conv(F.hex("prefix"), 16, 10).cast("bigint").alias("symbol")
    ranks_df = distributed_suffix_ranks(
        explode_prefixes(1).select("place", symbol), n_bytes, task_bytes
    )
    suffixes_df = explode_prefixes(width).join(ranks_df, "place")
    indexed_df = materialize(
        add_running_totals(suffixes_df, [], ["rank"], index=lit(1).cast("bigint"))
    )

    previous_df = indexed_df.select(
        (col("index") + 1).alias("index"), col("prefix").alias("before")
    )
    is_run_start = ~col("prefix").eqNullSafe(col("before"))
    flagged_df = indexed_df.join(previous_df, "index", "left").select(
        "index", "place", *_LOCATION_KEY, is_run_start.cast("bigint").alias("run")
    )
    runs_df = materialize(add_running_totals(flagged_df, [], ["index"], run=col("run")))
    earliest_df = runs_df.groupBy("run").agg(F.min("place").alias("place"))
    duplicates_df = runs_df.join(earliest_df, "place", "left_anti")
    return duplicates_df.select(*_LOCATION_KEY, (col("start") + width).alias("end"))
