"""Cluster near-duplicate texts using Order MinHash and banded alignment.

Each text is represented as a sequence of word shingles. The similarity of two texts is the fraction
of matching columns in their optimal alignment. It equals the Jaccard similarity of their shingles
when order is preserved, and decreases when passages move. Texts at or above the threshold are
linked, and each connected component is a duplicate class.

Exact duplicates are collapsed first. Each value of a text's sketch is then used as an LSH bucket
key, and texts in the same bucket are aligned unless they share too few shingles or are already
connected.

An oversized bucket is first split into blocks, which connects a large group of near-duplicates in
linear time. If it still contains several classes, its texts are regrouped by their rarest shingles
(prefix filtering). This loses no links and separates texts that only share boilerplate. The
remaining texts are compared in tiles, skipping pairs within each group's largest class.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.llm.alignment import banded_lcs_length, pairwise_overlaps
from starmart.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_on_key,
    select_keyed_texts,
    join_document_results,
)
from starmart.llm.order_minhash import OrderMinHash, hash_kmer_occurrences
from starmart.llm.sequences import window_hashes, word_hashes
from starmart.llm.tasks import Rows, map_groups, map_rows, stored_result
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join, semi_join
from starmart.operators.ranking import ROW_INDEX, materialize_indexed
from starmart.scratch import materialize

_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Configuration for a near-duplicate search.

    A pair at the threshold shares none of the ``buckets`` with probability
    ``(1 - threshold**picks) ** buckets``, or one in 100,000 with the defaults. A block holds about
    ``block_texts`` texts, or fewer if they exceed ``block_words`` words. Neither block setting
    affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    buckets: int = 16
    block_texts: int = 400
    block_words: int = 2000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``kept`` flag.

        Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle
        only matches texts with the same words, so null and empty texts form one class. The document
        with the smallest id is kept, with nulls last and ties broken by text hash. Duplicate rows
        get identical results. A class with only null ids uses the maximum ``bigint`` as its id.
        """
        return join_document_results(
            docs, _assign_duplicate_classes(docs, self)
        ).select("row.doc_id", "class_id", "kept")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per class: the kept document, with all its columns."""
        representatives = join_document_results(
            docs, _assign_duplicate_classes(docs, self)
        ).filter("kept")
        unique = representatives.filter("copies = 1")
        duplicated = representatives.filter("copies > 1")
        return unique.union(duplicated.dropDuplicates([*KEY])).select("row.*")


@stored_result
def _assign_duplicate_classes(docs: DataFrame, search: NearDedupConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    schema = f"{KEY_SCHEMA}, content binary, shingles int, buckets array<bigint>"
    sketch_rows = partial(
        _compute_sketches,
        search.shingle_words,
        OrderMinHash(search.buckets, search.picks),
    )
    sketches = materialize(map_rows(texts, sketch_rows, schema))
    # ``load`` is the fraction of a block's capacity that a text occupies.
    load = greatest(col("shingles") / search.block_words, lit(1.0)) / search.block_texts
    first_doc = F.min(struct(*KEY, load.alias("load"), "buckets")).alias("first")
    nodes = materialize_indexed(
        sketches.groupBy("content").agg(first_doc).select("content", "first.*")
    )
    nodes = nodes.withColumnRenamed(ROW_INDEX, "node")

    bucket_members = materialize(_shared_bucket_members(nodes))
    candidate_keys = semi_join(nodes, bucket_members, "node").select(
        *KEY, "node", "load"
    )
    candidate_texts = join_on_key(texts, candidate_keys).select("node", "load", "text")
    hashed_texts = map_rows(
        candidate_texts, _with_word_hashes, "node bigint, load double, words binary"
    )
    candidates = materialize(hashed_texts.dropDuplicates(["node"]))

    block_id = xxhash64("bucket", pmod(xxhash64("bucket", "node"), col("blocks")))
    blocks = bucket_members.select("node", block_id.alias("tile")).join(
        candidates, "node"
    )
    labels = _label_tile_components(blocks.withColumn("label", col("node")), search)
    labels = _link_oversized_buckets(
        bucket_members.filter("blocks > 1"), candidates, labels, search
    )

    class_members = materialize(
        _with_labels(nodes, labels).select("content", "label", *KEY)
    )
    representatives = class_members.groupBy("label").agg(
        F.min(struct(*KEY)).alias("leader")
    )
    doc_counts = sketches.groupBy(*KEY, "content").agg(count("*").alias("copies"))
    representative_by_content = lookup_join(
        class_members, representatives, "label"
    ).select("content", "leader")
    return lookup_join(doc_counts, representative_by_content, "content").select(
        *KEY,
        "copies",
        col("leader.position").alias("class_id"),
        (struct(*KEY) == col("leader")).alias("kept"),
    )


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket's number of ``blocks``."""
    members = nodes.select("node", "load", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(F.sum("load")).alias("blocks"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    # Similar texts collide in many buckets, so deduplicate buckets that have the same members.
    by_membership = bucket_stats.filter("size > 1").groupBy("members", "blocks")
    shared_buckets = materialize(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("members")
    )
    return lookup_join(
        members.drop("load"), shared_buckets.hint("shuffle_hash"), "bucket"
    )


def _label_tile_components(tiles: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Align the texts in each tile and map each linked label (as ``node``) to its new ``label``."""
    texts = tiles.select("tile", "label", "words")
    find_links = partial(_find_tile_links, search.shingle_words, search.threshold)
    links = map_groups(texts, "tile", find_links, "a bigint, b bigint")
    return materialize(connected_components(links).drop("size").toDF("node", "label"))


def _with_labels(
    rows: DataFrame, labels: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Add each node's label, defaulting to the node id."""
    joined = lookup_join(rows, labels.toDF("node", label_col), "node", "left")
    return joined.withColumn(label_col, coalesce(label_col, "node"))


def _filter_multi_label_groups(rows: DataFrame, group_col: str) -> DataFrame:
    """Keep only the rows whose group has more than one distinct label."""
    group_flags = rows.groupBy(group_col).agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    return lookup_join(rows, group_flags.filter("mixed"), group_col, "left_semi")


def _link_oversized_buckets(
    bucket_members: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    search: NearDedupConfig,
) -> DataFrame:
    """Update the labels with all links between different blocks of oversized buckets."""
    if bucket_members.isEmpty():
        return labels
    unresolved = (
        _filter_multi_label_groups(_with_labels(bucket_members, labels), "bucket")
        .select("node", "label")
        .distinct()
    )
    texts = materialize(candidates.join(unresolved, "node"))
    if texts.isEmpty():
        return labels
    prefix_groups = connected_components(_prefix_filter_links(texts, search)).select(
        "node", "component"
    )
    members = _with_labels(texts.drop("words"), prefix_groups, "family")
    tiles = _assign_tiles(
        materialize(_filter_multi_label_groups(materialize(members), "family"))
    )
    merged_labels = _label_tile_components(tiles.join(texts, "node"), search)

    previous_labels = (
        labels.toDF("member", "node")
        .union(merged_labels.select("node", "node"))
        .distinct()
    )
    return materialize(
        _with_labels(previous_labels, merged_labels).select(
            col("member").alias("node"), "label"
        )
    )


def _prefix_filter_links(texts: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Return edges that connect all potentially similar texts, using prefix filtering.

    Similar texts share at least a ``threshold`` fraction of their shingles, so their rarest common
    shingle must be among the rarest ``floor((1 - threshold) * n) + 1`` of each text's ``n`` shingles.
    """
    number_shingles = partial(_numbered_shingles, search.shingle_words)
    schema = "node bigint, shingles array<bigint>"
    shingles = map_rows(texts.select("node", "words"), number_shingles, schema)
    max_unmatched = floor((1 - search.threshold) * size("shingles") + _EPSILON).alias(
        "spare"
    )
    postings = materialize(
        shingles.select("node", max_unmatched, explode("shingles").alias("shingle"))
    )
    with_counts = lookup_join(postings, postings.groupBy("shingle").count(), "shingle")
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "shingle")
    )
    ranked = with_counts.withColumn("rarity", rarity_rank)
    prefixes = materialize(
        ranked.filter("rarity <= spare + 1 AND count > 1").select("node", "shingle")
    )
    min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("b"))
    edges = lookup_join(prefixes, min_nodes, "shingle").select(
        col("node").alias("a"), "b"
    )
    return edges.filter("a != b").distinct()


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to every ``tile`` (pair of blocks in a group) that includes its block.

    Groups are keyed by ``family``. The blocks of a group's largest class are numbered last and are
    not paired with each other.
    """
    class_loads = members.groupBy("family", "label").agg(F.sum("load").alias("load"))
    group_stats = class_loads.groupBy("family").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("outer"),
        ceil(F.max("load")).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    node_hash = xxhash64("node")
    in_largest = col("label") == col("largest")
    block_id = when(in_largest, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    paired_blocks = F.sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    with_stats = lookup_join(members, materialize(group_stats), "family")
    tile_id = xxhash64(
        "family", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return with_stats.withColumn("partner", explode(paired_blocks)).select(
        "node", tile_id.alias("tile")
    )


def _with_word_hashes(rows: Rows) -> Rows:
    """Replace the text in each row's last field with the 32-bit hashes of its words."""
    for *fields, text in rows:
        yield *fields, word_hashes(text.split()).astype(np.uint32).tobytes()


def _hash_shingles(words: bytes, width: int) -> np.ndarray:
    return window_hashes(np.frombuffer(words, np.uint32).astype(np.uint64), width)


def _compute_sketches(width: int, sketcher: OrderMinHash, rows: Rows) -> Rows:
    for *key, words in _with_word_hashes(rows):
        shingles = _hash_shingles(words, width)
        buckets = sketcher.sketch(shingles).view(np.int64) if len(shingles) else []
        yield *key, xxhash.xxh3_128_digest(words), len(shingles), buckets


def _numbered_shingles(width: int, rows: Rows) -> Rows:
    for node, words in rows:
        yield node, hash_kmer_occurrences(_hash_shingles(words, width)).view(np.int64)


def _find_tile_links(width: int, threshold: float, tile: list[tuple]) -> Rows:
    """Yield enough links between labels to connect all similar texts in a tile."""
    labels = np.array([label for label, _ in tile])
    sequences = [_hash_shingles(words, width) for _, words in tile]
    lengths = np.array([len(sequence) for sequence in sequences])
    overlap_ratio = threshold / (1 + threshold)
    min_overlaps = np.ceil(
        overlap_ratio * (lengths[:, None] + lengths) - _EPSILON
    ).astype(int)
    is_candidate = np.triu(pairwise_overlaps(sequences) >= min_overlaps, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
            if labels[j] == labels[i]:
                continue
            min_lcs_length = int(min_overlaps[i, j])
            if (
                banded_lcs_length(sequences[i], sequences[j], min_lcs_length)
                >= min_lcs_length
            ):
                yield labels[i], labels[j]
                labels[labels == labels[j]] = labels[i]
