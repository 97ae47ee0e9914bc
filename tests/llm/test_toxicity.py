"""Toxicity filter tests, using synthetic nonsense words as toxic terms."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import create_documents_df, random_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def random_toxic_text(seed, suffixes=("", "s", "ish", "ed")):
    rng = random.Random(seed)
    insults = (rng.choice(["Zorbl", "wexyn"]) + rng.choice(suffixes) for _ in range(4))
    return " ".join(f"{random_text(rng.random(), 6)} {insult}!" for insult in insults)


def brute_force_maximal_segments(scores, start, end):
    """Find maximal segments by taking the highest-scoring one and recursing on either side."""
    spans = [
        (low, high) for low in range(start, end) for high in range(low + 1, end + 1)
    ]
    low, high = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[low:high]) <= 0:
        return []
    best_segment = (low, high, sum(scores[low:high]))
    return [
        *brute_force_maximal_segments(scores, start, low),
        best_segment,
        *brute_force_maximal_segments(scores, high, end),
    ]


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3.5]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -1) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            random_text(doc_id, 80) + " " + random_toxic_text(doc_id) * (doc_id < 60),
        )
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, f"harmless vocabulary {random_toxic_text(0)}")
        for doc_id in range(400, 440)
    ]
    labels = [(doc_id, int(not 60 <= doc_id < 400)) for doc_id, _ in rows]
    edge_case_labels = [(None, 1), (100, None), (5, 0), (900, 1), (901, 0), (999, 1)]
    docs = create_documents_df(
        spark, [*rows, (900, None), (901, ""), (None, random_toxic_text(1))]
    )
    return fit_toxicity(docs, create_df(spark, labels + edge_case_labels, LABEL_SCHEMA))


def test_detects_toxic_passages_in_long_text_and_with_unseen_inflections(spark, model):
    padding = random_text("padding", 40_000)
    texts = [
        f"{padding} {random_toxic_text(1)} {padding} {random_toxic_text(2)}",
        random_toxic_text(3, ["ing", "ers"]),
        padding,
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    padded, inflected, clean = scored_df.collect()
    assert [(passage.start, passage.end) for passage in padded.passages] == [
        (40_006, 40_028),
        (80_034, 80_056),
    ]
    assert padded.score > 0.9 and inflected.score > 0.9 and clean.score < 0.1


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "harmless vocabulary"),
        (None, "🙂"),
        (None, "🙂"),
    ]
    docs = create_documents_df(
        spark, [*clean_rows, (4, random_toxic_text(4)), (None, random_toxic_text(5))]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == [
        (*row, "score") for row in clean_rows
    ]


def test_model_trained_on_single_class_scores_zero(spark):
    docs = create_documents_df(spark, [(1, random_toxic_text(1))])
    model = fit_toxicity(docs, create_df(spark, [(1, 1)], LABEL_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs, model), "score") == [(0,)]
