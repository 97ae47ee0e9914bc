import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_passages
from starmart.llm.suffix_sorting import distributed_suffix_ranks, suffix_ranks
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import (
    find_duplicate_positions,
    create_documents_df,
    sort_rows,
    random_text,
    build_corpus_with_duplicates,
)


def naive_suffix_ranks(symbols):
    return np.argsort(
        sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    ).tolist()


def brute_force_dedup(rows, width):
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for (doc_id, data), duplicate_positions in zip(
        sequences, find_duplicate_positions(sequences, width)
    ):
        starts = sorted(
            pos for pos in duplicate_positions if pos - 1 not in duplicate_positions
        )
        ends = sorted(
            pos + 1 for pos in duplicate_positions if pos + 1 not in duplicate_positions
        )
        deduped = bytes(
            byte for pos, byte in enumerate(data) if pos not in duplicate_positions
        )
        yield doc_id, len(data), list(zip(starts, ends)), deduped


@given(st.lists(st.sampled_from([0, 1, 2**30]), max_size=120))
def test_local_suffix_ranks_match_naive_sort(symbols):
    assert suffix_ranks(np.array(symbols, np.int64)).tolist() == naive_suffix_ranks(
        symbols
    )


def test_distributed_suffix_ranks_match_naive_sort(spark, spread_out):
    symbols = [0, 1, 0, 0, 1] * 9 + [0] * 13
    symbols_df = create_df(
        spark, list(enumerate(symbols)), "place bigint, symbol bigint"
    )
    ranks = distributed_suffix_ranks(symbols_df, len(symbols), task_symbols=30)
    assert collect_sorted_rows(ranks) == list(enumerate(naive_suffix_ranks(symbols)))


@pytest.mark.parametrize("width", [100, 7])
def test_byte_dedup_matches_brute_force(spark, width):
    rows = build_corpus_with_duplicates()
    result = remove_repeated_bytes(create_documents_df(spark, rows), width)
    assert collect_sorted_rows(result) == sort_rows(brute_force_dedup(rows, width))


def test_shard_exceeding_task_size_matches_brute_force(spark):
    rows = [
        (1, "ab" * 400 + "é" * 90),
        (2, "x" + "ab" * 70),
        (3, random_text(3, 30)),
        (4, random_text(3, 25)),
    ]
    result = remove_repeated_bytes(create_documents_df(spark, rows), task_bytes=700)
    assert collect_sorted_rows(result) == sort_rows(brute_force_dedup(rows, 100))


def test_passage_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = random_text(1, 40)
    # In each pair, the accented letters share one of their two UTF-8 bytes.
    docs = create_documents_df(
        spark, [(1, f"é{passage}é"), (2, f"<ĩ{passage}è>"), (3, None), (4, passage)]
    )
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text", "stretches") == [
        (1, f"é{passage}é", "stretches"),
        (2, "<>", "stretches"),
        (3, None, "stretches"),
        (4, "", "stretches"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
