import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    plan_packing,
    plan_phases,
    with_phases,
)
from starmart.llm.tokens import ID_TYPE, make_text_encoder, tokenize_into_pieces
from starmart.scratch import materialize
from tests.helpers import collect_sorted_rows, create_df
from tests.llm.corpora import create_documents_df, sort_rows, random_text

TEXT_FRAGMENTS = [
    *"aZÉßÿªİΣ .,!?'s\t\n\x1c\x85 ́̌J12🙂語\x00",
    "<|endoftext|>",
    "word",
    "n't",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = make_text_encoder(tokenizer)
    latin_text = " ".join(f"{chr(code)} a{chr(code)}b." for code in range(0x250))

    @settings(deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
            | st.text()
            | st.just(latin_text)
        )
    )
    def check_token_ids(texts):
        actual = encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected

    check_token_ids()


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_every_piece_once_within_capacity(histogram):
    packed_counts = Counter()
    for pieces, num_sequences in plan_packing(histogram, 40):
        assert num_sequences > 0 and 0 < sum(pieces.elements()) <= 40
        packed_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert packed_counts == histogram


def test_exact_fit_packing_outperforms_best_fit_decreasing():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12, 22: 6}
    assert count_sequences(plan_packing(histogram, 100)) <= count_sequences(
        best_fit_decreasing(histogram, 100)
    )
    worst_case = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        count_sequences(plan_packing(worst_case, 100)),
        count_sequences(best_fit_decreasing(worst_case, 100)),
    ) == (9, 11)


@pytest.mark.parametrize("typical", [30, 600])
def test_packing_is_near_optimal_for_realistic_lengths(typical):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 1, 20_000).astype(int)
        % 4096
        + 1
    )
    num_sequences = count_sequences(plan_packing(Counter(lengths.tolist()), 4096))
    assert num_sequences <= lengths.sum() / 4096 + 2


def test_sequences_contain_all_document_tokens_without_gaps(spark, spread_out):
    rows = [(index, random_text(index, index % 23)) for index in range(200)]
    rows += [
        (None, None),
        (300, "a " * 63),
        (301, "a " * 64),
        *[(302, random_text(1, 3_000))] * 2,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            )

    pieces = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_file(), end_id=1, capacity=64
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'x' AS rank", "'x' AS offset"), capacity=64
    )
    assert collect_sorted_rows(packed, "doc_id", "piece", "start", "ids") == sort_rows(
        expected
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64 * ID_TYPE.itemsize
    for piece in packed.collect():
        assert sequences[piece.sequence_id][
            piece.offset * ID_TYPE.itemsize :
        ].startswith(piece.ids)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                create_documents_df(spark, []), tokenizer_file(), 1, 64
            )
        ).collect()
        == []
    )
    invalid_pieces = create_df(
        spark, [(1, 0, 65), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(invalid_pieces, 64)


@given(st.lists(st.dictionaries(st.integers(1, 40), st.integers(1, 5)), max_size=5))
def test_phased_plan_packs_every_piece_once(histograms):
    packed_counts = Counter()
    for pieces, num_sequences in plan_phases(histograms, 40):
        assert num_sequences > 0 and 0 < sum(pieces.elements()) <= 40
        packed_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert packed_counts == sum(map(Counter, histograms), Counter())


def test_defers_piece_to_later_phase_only_without_exact_fit(spark, spread_out):
    rows = [
        (6, 0, 6, 0),
        (5, 0, 4, 0),
        (4, 0, 7, 0),
        (3, 0, 3, 2),
        (2, 0, 6, 2),
        (1, 0, 4, 2),
    ]
    pieces = create_df(spark, rows, "doc_id int, piece int, length int, phase int")
    packed = pack_pieces(pieces, capacity=10, phases=3)
    assert dict(collect_sorted_rows(packed, "doc_id", "sequence_id")) == {
        6: 0,
        5: 0,
        4: 1,
        3: 1,
        2: 2,
        1: 2,
    }
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, capacity=10, phases=2)


def test_phases_follow_write_order_despite_conflicting_column_names(spark, spread_out):
    # The later files are larger, so Spark reads them first.
    conflicting_columns = [
        f"repeat(md5(string(id)), id) AS {name}"
        for name in ("file", "phase", "_metadata")
    ]
    df = spark.range(200).selectExpr("id", *conflicting_columns)
    phased = with_phases(materialize(df.orderBy("id")), 4)
    assert phased.columns == df.columns
    assert dict(collect_sorted_rows(phased, "id", "phase")) == {
        row_id: row_id // 50 for row_id in range(200)
    }
    assert with_phases(materialize(df.limit(0)), 4).collect() == []
    assert collect_sorted_rows(with_phases(df, 4).select("phase").distinct()) == [(0,)]
