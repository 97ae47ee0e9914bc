"""Near-duplicate detection for embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each vector is indexed in its nearest (``home``) cell and
probes the next nearest cells as a query. Queries are verified against a cell's indexed vectors by
exact cosine similarity. Across cells, probes only go from lower to higher cell ids, so each pair is
considered at most once and links can be counted without materializing them.

The probe count is tuned empirically to the minimum that reaches the target recall on two sets of
pairs: sampled vectors with their least similar true match, found by brute force over all rows, and
the same vectors with random perturbations at exactly the threshold.

Large, dense clusters of near duplicates (the ``ball`` column) skip pairwise comparison: all vectors
within half the threshold angle of a centre are linked by the triangle inequality. Other large cells
are split into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.llm.multi_index import MultiIndex, normalize_rows
from starmart.llm.tasks import (
    Rows,
    bounded_sample,
    chunk_by_size,
    map_groups,
    map_rows,
    stored_result,
)
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import ROW_INDEX, materialize_indexed
from starmart.scratch import materialize

_NO_CLUSTER = -1
_CLUSTER_SAMPLE_SIZE = 2048
_MIN_CLUSTER_SIZE = 8
_SAMPLE_PER_CODE_WORD = 16
_BATCH_VALUES = 1 << 17


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Configuration for the near-duplicate embedding search.

    Codebooks are fitted on at most ``sample_size`` vectors and target ``cell_size`` vectors per
    cell, as far as the sample allows. Recall is measured on ``recall_queries`` sampled vectors. All
    rows are indexed. A task compares about ``block_size`` queries with as many indexed vectors at
    a time.
    """

    threshold: float = 0.9
    target_recall: float = 0.97
    sample_size: int = 16_384
    recall_queries: int = 1_000
    cell_size: int = 64
    block_size: int = 1_024

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

        Two rows are linked if their ``embedding`` cosine similarity is at least the threshold. The
        component id is the smallest id in the connected component, and rows with that id are kept.
        A vector has no links if it is null or zero, contains a null or non-finite value, or doesn't
        have the table's most common dimension. Duplicate rows are linked like any other vectors. A
        component's id is null only if it has no non-null ids.
        """
        return _assign_components(embeddings.select("vec_id", "embedding"), self)


@stored_result
def _assign_components(rows: DataFrame, search: EmbeddingDedupConfig) -> DataFrame:
    grouped = rows.filter(_is_valid_vector(col("embedding"))).groupBy("embedding")
    vectors = materialize_indexed(
        grouped.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors = vectors.filter(size("embedding") == dim).withColumnRenamed(
        ROW_INDEX, "node"
    )

    if n_vectors:
        linked = _aggregate_links(vectors, _find_links(vectors, n_vectors, search))
        rows = lookup_join(rows, linked, "embedding", "left")
    else:
        rows = rows.withColumns({"n_links": lit(None), "component_id": lit(None)})
    component = coalesce("component_id", "vec_id").cast("bigint")
    return rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _aggregate_links(vectors: DataFrame, partial_links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``embedding`` with a link or duplicate."""
    link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = partial_links.filter("node != root").select("node", "root").toDF("a", "b")
    linked_nodes = link_counts.join(connected_components(edges), "node", "left")
    members = materialize(
        vectors.join(linked_nodes, "node", "left")
        .select(
            "embedding",
            "first_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        .filter("n_links > 0")
    )
    ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(members, ids, "component").select(
        "embedding", "n_links", "component_id"
    )


def _find_links(
    vectors: DataFrame, n_vectors: int, search: EmbeddingDedupConfig
) -> DataFrame:
    """Return rows of a ``node``, a partial ``links`` count and a ``root`` it is connected to."""
    sample = _collect_unit_vectors(
        bounded_sample(vectors, col("embedding"), search.sample_size), "embedding"
    )
    codebook_size = min(
        math.sqrt(n_vectors / search.cell_size), len(sample) / _SAMPLE_PER_CODE_WORD
    )
    index = MultiIndex.fit(sample, math.ceil(codebook_size))
    probes = _tune_probe_count(vectors, index, sample[: search.recall_queries], search)
    ball_cosine = math.sqrt((1 + search.threshold) / 2) + 1e-9
    centres = _find_cluster_centres(sample[:_CLUSTER_SAMPLE_SIZE], ball_cosine)

    is_float32 = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    value_type = np.float32 if is_float32 else np.float64
    assign = partial(_assign_cells, index, probes, centres, ball_cosine, value_type)
    schema = "node bigint, copies bigint, ball int, home bigint, cells array<bigint>, vector binary"
    assignments = materialize(
        map_rows(vectors.select("node", "copies", "embedding"), assign, schema)
    )

    tile_members = _assign_tiles(assignments, search.block_size).join(
        assignments, "node"
    )
    tiles = tile_members.select("tile", "resides", "node", "copies", "home", "vector")
    verify = partial(_verify_tile, search.threshold, value_type)
    verified = map_groups(
        tiles, "tile", verify, "node bigint, links bigint, root bigint"
    )
    return materialize(verified.union(_intra_cluster_links(assignments)))


def _collect_unit_vectors(rows: DataFrame, column: str) -> np.ndarray:
    values = rows.select(column).toArrow()[column].combine_chunks()
    return normalize_rows(values.flatten().to_numpy().reshape(len(values), -1))


def _iter_vector_batches(rows: Rows) -> Iterator[tuple]:
    """Yield columnar batches of the rows, with the last column stacked into a matrix."""
    for batch in chunk_by_size(rows, lambda row: max(len(row[-1]), 64), _BATCH_VALUES):
        *columns, vectors = zip(*batch)
        yield *columns, np.array(vectors, np.float64)


def _tune_probe_count(
    vectors: DataFrame,
    index: MultiIndex,
    queries: np.ndarray,
    search: EmbeddingDedupConfig,
) -> int:
    """Return the number of cells to probe to reach the target recall."""
    threshold = search.threshold

    def find_farthest_links(rows: Rows) -> Rows:
        for (batch,) in _iter_vector_batches(rows):
            cosines = queries @ normalize_rows(batch).T
            cosines[(cosines < threshold) | (cosines > 1 - 1e-12)] = np.inf
            for query in np.flatnonzero(cosines.min(axis=1) < np.inf):
                yield query, cosines[query].min(), batch[cosines[query].argmin()]

    schema = "query int, cosine double, partner array<double>"
    links = map_rows(vectors.select("embedding"), find_farthest_links, schema)
    farthest = (
        links.groupBy("query")
        .agg(F.min(struct("cosine", "partner"))["partner"])
        .collect()
    )
    pairs = [(queries, _perturb_to_cosine(queries, threshold))]
    if farthest:
        query_ids, matches = map(np.array, zip(*farthest))
        pairs.append((queries[query_ids], normalize_rows(matches)))
    return max(index.probes_for(*pair, search.target_recall) for pair in pairs)


def _perturb_to_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    if vectors.shape[1] == 1:
        return vectors
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _find_cluster_centres(sample: np.ndarray, ball_cosine: float) -> np.ndarray:
    """Return the centres of dense clusters large enough to be detected in the sample."""
    adjacency = sample @ sample.T >= ball_cosine
    centres = []
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_CLUSTER_SIZE:
        centres.append(sample[members].mean(axis=0))
        adjacency[:, members] = False
    return normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def _assign_cells(
    index: MultiIndex,
    probes: int,
    centres: np.ndarray,
    ball_cosine: float,
    value_type: type,
    rows: Rows,
) -> Rows:
    for nodes, counts, batch in _iter_vector_batches(rows):
        normalized = normalize_rows(batch)
        # Column 0 represents no cluster, and is the argmax unless a centre is similar enough.
        cosines = np.column_stack(
            [np.full(len(normalized), ball_cosine), normalized @ centres.T]
        )
        clusters = cosines.argmax(axis=1) + _NO_CLUSTER
        for *row, cells, vector in zip(
            nodes, counts, clusters, index.probe(normalized, probes), batch
        ):
            yield *row, cells[0], cells[cells >= cells[0]], vector.astype(
                value_type
            ).tobytes()


def _assign_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Assign each ``node`` to its tiles, as either a query or an indexed vector (``resides``).

    A cell's queries and indexed vectors are each grouped by cluster and split into blocks. A tile
    pairs a query block with an indexed block, unless both belong to the same cluster.
    """
    queries = assignments.select(
        "node", "ball", explode("cells").alias("cell"), lit(False)
    )
    indexed = assignments.select("node", "ball", "home", lit(True))
    members = queries.union(indexed).toDF("node", "ball", "cell", "resides")
    members = members.select("node", struct("cell", "resides", "ball").alias("party"))
    block_counts = members.groupBy("party").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    # The list is bounded: a cell has at most two groups per cluster, and the cluster sample size
    # limits the number of clusters.
    cell_groups = collect_list(struct("party.resides", "party.ball", "blocks")).alias(
        "others"
    )
    block_counts = materialize(block_counts).withColumn("cell", col("party.cell"))
    tile_plans = block_counts.join(
        block_counts.groupBy("cell").agg(cell_groups), "cell"
    )

    group, other = col("party"), col("other")
    same_cluster = (other.ball == group.ball) & (other.ball != _NO_CLUSTER)
    own_key = array(group.ball, pmod(xxhash64("node"), col("blocks")))
    other_key = array(other.ball, col("block"))
    block_pair = when(group.resides, concat(own_key, other_key)).otherwise(
        concat(other_key, own_key)
    )
    return (
        lookup_join(members, tile_plans, "party")
        .withColumn("other", explode("others"))
        .filter((other.resides != group.resides) & ~same_cluster)
        .withColumn("block", explode(sequence(lit(0), other.blocks - 1)))
        .select(
            "node",
            xxhash64("cell", block_pair).alias("tile"),
            group.resides.alias("resides"),
        )
    )


def _verify_tile(threshold: float, value_type: type, tile: list[tuple]) -> Rows:
    *columns, packed = zip(*tile)
    is_indexed, nodes, counts, home_cells = map(np.array, columns)
    normalized = normalize_rows(
        np.frombuffer(b"".join(packed), value_type).reshape(len(tile), -1)
    )
    queries = np.flatnonzero(~is_indexed)
    indexed = np.flatnonzero(is_indexed)
    adjacency = normalized[queries] @ normalized[indexed].T >= threshold
    is_cross_cell = home_cells[queries, None] < home_cells[indexed]
    adjacency &= is_cross_cell | (nodes[queries, None] < nodes[indexed])
    query_has_link = adjacency.any(axis=1)
    indexed_has_link = adjacency.any(axis=0)
    if not query_has_link.any():
        return
    queries = queries[query_has_link]
    indexed = indexed[indexed_has_link]
    adjacency = adjacency[query_has_link][:, indexed_has_link]
    query_roots, indexed_roots = _bipartite_component_roots(adjacency)
    yield from zip(
        nodes[queries], adjacency @ counts[indexed], nodes[queries[query_roots]]
    )
    yield from zip(
        nodes[indexed], counts[queries] @ adjacency, nodes[queries[indexed_roots]]
    )


def _bipartite_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the smallest row index in its connected component."""
    row_labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], len(row_labels)).min(
            axis=0
        )
        new_labels = np.where(adjacency, column_labels, len(row_labels)).min(axis=1)
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]


def _intra_cluster_links(assignments: DataFrame) -> DataFrame:
    members = assignments.filter(col("ball") != _NO_CLUSTER)
    clusters = members.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return lookup_join(members, clusters, "ball").select(
        "node", col("size") - col("copies"), "root"
    )
