from collections import Counter

import numpy as np
import pytest

from starmart.llm.fingerprints import fingerprint, fingerprint_similarity
from starmart.llm.order_minhash import OrderMinHash, hash_kmer_occurrences
from starmart.llm.sequences import mix64, word_hashes
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import replace_random_words, random_text


def compute_similarities(spark, pairs):
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    df = create_df(spark, rows, "number int, a string, b string")
    scored_rows = collect_sorted_rows(
        df, "number", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    return [similarity for _, similarity in scored_rows]


@pytest.mark.parametrize("words", [1, 2, 50, 9_000])
def test_sketch_combines_min_hash_kmer_occurrences_in_text_order(words):
    kmers = word_hashes(random_text(1, words).encode().split())
    counts = Counter()
    occurrences = []
    for kmer in kmers.tolist():
        occurrences.append(counts[kmer])
        counts[kmer] += 1
    occurrence_hashes = mix64(kmers + np.array(occurrences, np.uint64))
    assert (hash_kmer_occurrences(kmers) == occurrence_hashes).all()

    for hash_index, actual in enumerate(OrderMinHash(size=5, picks=3).sketch(kmers)):
        state = word_hashes([b"%d" % hash_index])
        hashes = [
            (int(state[0]) | 1) * value % 2**32 for value in occurrence_hashes.tolist()
        ]
        for position in sorted(np.argsort(hashes)[:3]):
            state = mix64(state + occurrence_hashes[position])
        assert actual == state[0]


def test_similarity_decreases_with_edit_count(spark):
    text = random_text(1, 2_000)
    others = [
        text,
        *(replace_random_words(text, 1, num_edits) for num_edits in (60, 250, 600)),
        random_text(2, 2_000),
    ]
    similarities = compute_similarities(spark, [(text, other) for other in others])
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.8 and similarities[-1] < 0.15


def test_reordered_and_repeated_passages_lower_similarity_despite_same_kmers(spark):
    parts = [random_text(seed, 300) for seed in range(8)]
    pairs = [
        (" ".join(parts), " ".join(reversed(parts))),
        (parts[0], " ".join([parts[0]] * 8)),
    ]
    assert all(similarity < 0.55 for similarity in compute_similarities(spark, pairs))


def test_fingerprint_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    prefix = random_text(1, 50_000)
    pairs = [
        (None, ""),
        ("é", "é"),
        ("a", "b"),
        ("", " "),
        (prefix, prefix + random_text(2, 50_000)),
    ]
    *short_similarities, long_similarity = compute_similarities(spark, pairs)
    assert short_similarities == [1, 1, 0, 0] and 0.3 < long_similarity < 0.7
    assert compute_similarities(spark, []) == []
