from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import alignment
from starmart.llm.near_dedup import NearDedupConfig
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import create_documents_df, replace_random_words, random_text


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for symbol in left:
        prev_row, row = row, [0]
        for j, other in enumerate(right):
            row.append(
                prev_row[j] + 1 if symbol == other else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def brute_force_dedup(texts):
    words = [(text or "").split() for text in texts]
    shingles = [
        list(zip(*(doc_words[offset:] for offset in range(5)))) for doc_words in words
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        min_length, right_set = 4 * (len(left) + len(right)) / 9, set(right)
        if (
            labels[i] == labels[j]
            or sum(shingle in right_set for shingle in left) < min_length
        ):
            continue
        if words[i] == words[j] or 0 < min_length <= lcs_length(left, right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, label, doc_id == label) for doc_id, label in enumerate(labels)]


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2, st.integers(0, 26))
def test_banded_lcs_is_exact_at_or_above_min_length(left, right, min_length):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_ROWS_AT_ONCE", 3)
        actual = alignment.banded_lcs_length(
            np.array(left), np.array(right), min_length
        )
    expected = lcs_length(left, right)
    assert actual == expected if expected >= min_length else actual < min_length


@pytest.mark.parametrize("block_texts", [400, 2])
def test_clusters_match_brute_force_even_with_oversized_buckets(spark, block_texts):
    base = random_text("base", 150)
    boilerplate = random_text("notice", 60)
    words = random_text("chain", 400).split()
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 5) for seed in range(60)),
        *(f"{boilerplate} {random_text(seed, 4 + seed)}" for seed in range(25)),
        *(" ".join(words[start : start + 104]) for start in range(0, 200, 10)),
        *(" ".join(words[300:end]) for end in (354, 344, 335)),
        f"{random_text(1, 200)} {random_text(2, 200)}",
        f"{random_text(2, 200)} {random_text(1, 200)}",
        *("la " * count for count in (100, 110, 300)),
        *[None, "", " ", "a b", "a\nb", "a c"],
    ]
    actual = NearDedupConfig(block_texts=block_texts).classes(
        create_documents_df(spark, enumerate(texts))
    )
    assert collect_sorted_rows(actual) == brute_force_dedup(texts)


def test_keeps_one_row_per_cluster(spark, spread_out):
    long_text = random_text("long", 60_000)
    duplicate_text = random_text("twice", 50)
    rows = [
        (None, long_text),
        (9, replace_random_words(long_text, 1, 300)),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, "other"),
    ]
    rows.append((None, "x"))
    docs = create_documents_df(spark, rows)
    deduplicated = NearDedupConfig().drop(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        *sorted(rows[3:5]),
        rows[1],
        rows[5],
    ]
