"""Word window deduplication using super-k-mer partitioning (Li et al., 2013; KMC 2, 2015).

Identical windows have the same minimiser, so partitioning by minimiser puts them in one bucket.
Consecutive windows usually share a minimiser and are shuffled as one string, a super-k-mer. Each
word is therefore shuffled about three times instead of twenty, and the strings that a task sends to
one bucket are compressed together. Each bucket sorts its windows by content: hashes only route
windows, so a collision never produces a false duplicate.

Two optimisations keep buckets small. Identical strings are deduplicated map-side, and a counting
pass detects hot minimisers that would cause skew. Their windows are partitioned individually by
window hash instead.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.llm.documents import KEY, select_keyed_texts, join_document_results
from starmart.llm.sequences import (
    MinimiserRuns,
    expand_counts,
    merge_ranges,
    minimiser_runs,
    lengths_to_offsets,
    mix64,
    window_hashes,
    word_hashes,
)
from starmart.llm.spans import (
    SPANS_TYPE,
    RANGE_SCHEMA,
    merge_into_spans,
    split_around_spans,
    group_ranges_by_document,
)
from starmart.llm.tasks import (
    Rows,
    chunk_by_size,
    map_groups,
    map_rows,
    map_to_columns,
    get_shuffle_partitions,
    stored_result,
)
from starmart.scratch import materialize

WINDOW_WORDS = 20
MINIMISER_WORDS = 5
BUCKET_WINDOWS = 400_000

_BUCKETS_PER_TASK = 4
_BATCH_BYTES = 1 << 23
_CACHE_BYTES = 1 << 18
# Metadata shuffled with each super-k-mer. ``tag`` is the low 32 bits of its routing hash.
_METADATA_DTYPE = np.dtype(
    [
        ("position", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("tag", "<u4"),
    ]
)


def remove_repeated_windows(
    docs: DataFrame, width: int = WINDOW_WORDS, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Remove all words covered by a ``width``-word window that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``,
    then by start offset. Duplicates are detected on the original input, before any removal.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the
    remaining words joined by spaces as ``text``. No words are removed from null, empty or short
    texts. Duplicate rows count as one document and are not deduplicated against each other.
    Different texts with the same id, or a null id, are ordered by hash. ``bucket_windows`` controls
    the bucket size and does not affect the result.
    """

    def remove_spans(rows: Rows) -> Rows:
        for doc_id, text, ranges in rows:
            words = (text or b"").split()
            spans = merge_into_spans(ranges)
            kept_words = list(chain.from_iterable(split_around_spans(words, spans)))
            yield doc_id, len(words), len(words) - len(kept_words), spans, b" ".join(
                kept_words
            )

    joined_df = join_document_results(
        docs, _find_duplicate_ranges(docs, width, bucket_windows)
    ).select(col("row.doc_id"), col("row.text").cast("binary"), "stretches")
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text binary"
    return map_rows(joined_df, remove_spans, schema).withColumn(
        "text", col("text").cast("string")
    )


@stored_result
def _find_duplicate_ranges(
    docs: DataFrame, width: int, bucket_windows: int
) -> DataFrame:
    texts_df = select_keyed_texts(docs)
    counts_df = materialize(
        map_to_columns(
            texts_df,
            partial(_count_minimiser_windows, width),
            "minimiser bigint, windows bigint",
        )
    )
    n_windows = counts_df.agg(F.sum("windows")).first()[0] or 0
    buckets = max(
        n_windows // bucket_windows, _BUCKETS_PER_TASK * get_shuffle_partitions(docs)
    )
    # Each hot minimiser exceeds the mean bucket size, so fewer than ``buckets`` are collected.
    totals_df = (
        counts_df.dropna().groupBy("minimiser").agg(F.sum("windows").alias("windows"))
    )
    hot = (
        totals_df.filter(col("windows") > n_windows / buckets)
        .toArrow()["minimiser"]
        .to_numpy()
    )

    build_payloads = partial(
        _build_bucket_payloads, width, buckets, hot.view(np.uint64)
    )
    # Payloads depend on which documents share a batch, so task retries need a deterministic order.
    sorted_df = texts_df.sortWithinPartitions(*KEY)
    payloads_df = map_rows(
        sorted_df, build_payloads, "bucket bigint, labels binary, strings binary"
    )
    duplicates_df = map_groups(
        payloads_df, "bucket", partial(_find_duplicates_in_bucket, width), RANGE_SCHEMA
    )
    return group_ranges_by_document(duplicates_df)


class _WordBuffer:
    """Concatenated words of several texts, indexed so any word range is a single slice."""

    def __init__(self, texts: list[bytes]) -> None:
        words_by_doc = [text.split() for text in texts]
        words = list(chain.from_iterable(words_by_doc))
        self.offsets = lengths_to_offsets(
            [len(doc_words) for doc_words in words_by_doc]
        )
        self.hashes = word_hashes(words)
        self._joined = b" ".join([b"", *words, b""])
        self._spaces = np.flatnonzero(np.frombuffer(self._joined, np.uint8) == ord(" "))

    def super_kmers(self, width: int) -> MinimiserRuns:
        k = min(MINIMISER_WORDS, width)
        return minimiser_runs(window_hashes(self.hashes, k), k, width, self.offsets)

    def strings(
        self, word_starts: np.ndarray, n_words: np.ndarray | int
    ) -> list[bytes]:
        starts = self._spaces[word_starts] + 1
        ends = self._spaces[word_starts + n_words]
        return [
            self._joined[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _text_size(row: tuple) -> int:
    return len(row[-1])


def _count_minimiser_windows(width: int, rows: Rows) -> Iterator[tuple]:
    """Count windows per minimiser in each batch, grouping minimisers seen only once under null."""
    for batch in chunk_by_size(rows, _text_size, _BATCH_BYTES):
        chunk_runs = [
            _WordBuffer([text for *_, text in chunk]).super_kmers(width)
            for chunk in chunk_by_size(batch, _text_size, _CACHE_BYTES)
        ]
        minimisers, inverse, counts = np.unique(
            np.concatenate([runs.minimiser for runs in chunk_runs]),
            return_inverse=True,
            return_counts=True,
        )
        n_windows = np.bincount(
            inverse, np.concatenate([runs.windows for runs in chunk_runs])
        ).astype(int)
        yield minimisers[counts > 1].view(np.int64), n_windows[counts > 1]
        yield [None], [n_windows[counts == 1].sum()]


def _extract_super_kmers(width: int, hot: np.ndarray, rows: list[tuple]) -> tuple:
    """Return the metadata, routing hashes and strings of the documents' super-k-mers."""
    positions, variants, texts = zip(*rows)
    words = _WordBuffer(texts)
    runs = words.super_kmers(width)
    is_hot = np.isin(runs.minimiser, hot)
    run_idx, window_idx = expand_counts(np.where(is_hot, runs.windows, 1))
    doc_idx = runs.sequence[run_idx]
    is_split = is_hot[run_idx]
    routing_hashes = runs.minimiser[run_idx]

    metadata = np.empty(len(run_idx), _METADATA_DTYPE)
    metadata["position"] = np.array(positions)[doc_idx]
    metadata["variant"] = np.array(variants)[doc_idx]
    metadata["start"] = runs.start[run_idx] + window_idx
    metadata["windows"] = np.where(is_split, 1, runs.windows[run_idx])
    word_starts = words.offsets[doc_idx] + metadata["start"]
    if is_split.any():
        routing_hashes[is_split] = window_hashes(words.hashes, width)[
            word_starts[is_split]
        ]
    metadata["tag"] = routing_hashes.astype(np.uint32)
    return (
        metadata,
        routing_hashes,
        words.strings(word_starts, metadata["windows"] + width - 1),
    )


def _build_bucket_payloads(
    width: int, buckets: int, hot: np.ndarray, rows: Rows
) -> Rows:
    """Yield the metadata and compressed, newline-delimited super-k-mers per batch and bucket.

    A string that occurs earlier in the batch is encoded as an empty line and can go to any bucket.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in chunk_by_size(rows, _text_size, _BATCH_BYTES):
        parts = map(
            partial(_extract_super_kmers, width, hot),
            chunk_by_size(batch, _text_size, _CACHE_BYTES),
        )
        metadata_parts, hash_parts, string_parts = zip(*parts)
        metadata = np.concatenate(metadata_parts)
        routing_hashes = np.concatenate(hash_parts)
        strings = np.fromiter(chain.from_iterable(string_parts), object, len(metadata))
        is_dup = _occurs_earlier(strings, _corpus_order_keys(metadata))
        strings[is_dup] = b""
        routing_hashes[is_dup] = (metadata["position"] ^ metadata["variant"])[
            is_dup
        ].view(np.uint64)

        bucket_ids = mix64(routing_hashes) % np.uint64(buckets)
        order = np.argsort(bucket_ids, kind="stable")
        nonempty_buckets, starts = np.unique(bucket_ids[order], return_index=True)
        for bucket, idx in zip(nonempty_buckets.tolist(), np.split(order, starts[1:])):
            yield bucket, metadata[idx].tobytes(), compressor.compress(
                b"\n".join(strings[idx])
            )


def _find_duplicates_in_bucket(width: int, parcels: list[tuple]) -> Rows:
    metadata = np.frombuffer(
        b"".join(metadata for metadata, _ in parcels), _METADATA_DTYPE
    )
    strings = [
        line
        for _, lines in parcels
        for line in zstandard.decompress(lines).split(b"\n")
    ]
    is_known_dup = np.array([not string for string in strings])
    yield from _to_document_ranges(
        metadata[is_known_dup], 0, metadata["windows"][is_known_dup] + width - 1
    )

    # Skip strings with a unique tag and windows with a unique hash: neither can have duplicates.
    needs_check = ~is_known_dup & _is_duplicated(metadata["tag"])
    metadata, words = metadata[needs_check], _WordBuffer(
        list(compress(strings, needs_check))
    )
    string_idx, window_idx = expand_counts(metadata["windows"])
    is_candidate = _is_duplicated(
        window_hashes(words.hashes, width)[words.offsets[string_idx] + window_idx]
    )
    string_idx = string_idx[is_candidate]
    window_idx = window_idx[is_candidate]

    windows = words.strings(words.offsets[string_idx] + window_idx, width)
    is_dup = _occurs_earlier(
        windows, _corpus_order_keys(metadata)[string_idx] + window_idx
    )
    string_idx, starts, ends = merge_ranges(
        string_idx[is_dup], window_idx[is_dup], window_idx[is_dup] + width
    )
    yield from _to_document_ranges(metadata[string_idx], starts, ends - starts)


def _to_document_ranges(
    metadata: np.ndarray, offsets: np.ndarray | int, lengths: np.ndarray
) -> Rows:
    """Convert super-k-mer ranges to document ranges, merging overlapping or adjacent ones."""
    sort_keys = _corpus_order_keys(metadata) + offsets
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    _, starts, ends = merge_ranges(
        sort_keys >> 32, sort_keys, sort_keys + lengths[order]
    )
    metadata = metadata[order[np.searchsorted(sort_keys, starts)]]
    columns = (
        metadata["position"],
        metadata["variant"],
        starts.astype(np.int32),
        ends.astype(np.int32),
    )
    return zip(*(column.tolist() for column in columns))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _corpus_order_keys(metadata: np.ndarray) -> np.ndarray:
    """Return integer sort keys in corpus order, reserving the low 32 bits for word offsets."""
    position_ranks, variant_ranks = (
        np.unique(metadata[name], return_inverse=True)[1]
        for name in ("position", "variant")
    )
    doc_ranks = np.unique(
        position_ranks * len(metadata) + variant_ranks, return_inverse=True
    )[1]
    return (doc_ranks << 32) + metadata["start"]


def _occurs_earlier(
    strings: list[bytes] | np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Rank the strings and flag those that also occur with a lower sort key."""
    ranks = pc.rank(pa.array(strings, pa.large_binary()), tiebreaker="dense").to_numpy()
    min_keys = np.full(len(sort_keys) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_keys, ranks, sort_keys)
    return sort_keys > min_keys[ranks]
