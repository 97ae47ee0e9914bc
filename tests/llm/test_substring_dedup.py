import pytest

from starmart.llm.substring_dedup import remove_repeated_windows
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    find_duplicate_positions,
    create_documents_df,
    sort_rows,
    random_text,
    build_corpus_with_duplicates,
)


def brute_force_dedup(rows, width):
    sequences = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    for (doc_id, words), duplicate_positions in zip(
        sequences, find_duplicate_positions(sequences, width)
    ):
        deduped = b" ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )
        yield doc_id, len(words), len(duplicate_positions), deduped.decode()


@pytest.mark.parametrize(
    ("width", "bucket_windows"), [(20, 400_000), (20, 60), (3, 500)]
)
def test_word_dedup_matches_brute_force_for_any_bucket_size(
    spark, width, bucket_windows
):
    rows = build_corpus_with_duplicates()
    result = remove_repeated_windows(
        create_documents_df(spark, rows), width, bucket_windows
    )
    actual = collect_sorted_rows(result, "doc_id", "n_words", "n_removed", "text")
    assert actual == sort_rows(brute_force_dedup(rows, width))


def test_keeps_shared_passage_once_when_doc_ids_are_duplicated(spark):
    passage = random_text(1, 30)
    docs = create_documents_df(spark, [(7, f"one {passage}"), (7, f"two {passage}")])
    actual = collect_sorted_rows(remove_repeated_windows(docs), "n_removed", "spans")
    assert actual == [(0, []), (30, [(1, 31)])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
