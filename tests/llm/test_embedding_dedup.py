import math

import numpy as np

from starmart.llm.embedding_dedup import EmbeddingDedupConfig
from starmart.llm.multi_index import MultiIndex, normalize_rows
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import create_documents_df

SCHEMA = "vec_id bigint, embedding array<float>"


def components(spark, vectors, **config):
    df = create_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return np.array(collect_sorted_rows(EmbeddingDedupConfig(**config).components(df)))


def expected_adjacency_matrix(vectors):
    normalized = normalize_rows(vectors)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool)


def test_probes_cells_in_ascending_distance_order():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6)
    row_codebook, column_codebook = index.codebooks
    centroids = np.array(
        [np.append(row, column) for row in row_codebook for column in column_codebook]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (index.probe(vectors, 100) == distances.argsort()).all()


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((1_500, 48))
    vectors = np.vstack(
        [originals, originals + 0.45 * rng.standard_normal(originals.shape)]
    )
    expected = expected_adjacency_matrix(vectors.astype(np.float32)).sum(axis=1)
    actual = components(spark, vectors, cell_size=8)[:, 1]
    assert 1_000 < expected.sum() < 2_900
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()


def test_degrees_and_components_are_exact_for_clusters_exceeding_block_size(
    spark, spread_out
):
    rng = np.random.default_rng(3)
    noise = np.repeat([0.02, 0.2, 0.4, 5], 120)[:, None] * rng.standard_normal(
        (480, 16)
    )
    vectors = (rng.standard_normal(16) + noise).astype(np.float32)
    vectors = rng.permutation(np.vstack([vectors, vectors[::7], 2 * vectors[::50]]))
    adjacency = expected_adjacency_matrix(vectors)
    labels = np.arange(len(vectors))
    for _ in range(20):
        labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
    actual = components(spark, vectors, cell_size=1_000, block_size=50)
    assert (actual[:, 1] == adjacency.sum(axis=1)).all() and (
        actual[:, 2] == labels
    ).all()


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    invalid_rows = [
        (vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    valid_rows = [(20, [1e38, 1e38]), (21, [1e-40, 1e-40]), (None, [1.0, 1.1])]
    valid_rows += [(22, [-1.0, 0.0])] * 2
    actual = collect_sorted_rows(
        EmbeddingDedupConfig().components(
            create_documents_df(spark, invalid_rows + valid_rows, SCHEMA)
        )
    )
    assert actual == [
        *((vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows),
        (20, 2, 20, True),
        (21, 2, 20, False),
        *[(22, 1, 22, True)] * 2,
        (None, 2, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        EmbeddingDedupConfig()
        .components(create_documents_df(spark, [], SCHEMA))
        .collect()
        == []
    )
