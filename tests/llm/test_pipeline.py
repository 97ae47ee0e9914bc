"""End-to-end pipeline tests on a corpus with injected test cases."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from starmart.llm.queries import read_table
from starmart.scratch import materialize
from tests.helpers import create_df
from tests.llm.corpora import replace_random_words, random_text

ORIGINAL = random_text("original", 300)
PASSAGE = random_text("passage", 60)
# Synthetic documents: an original, its exact and near duplicates, and two that share a passage.
INJECTED_DOCS = {
    -5: ORIGINAL,
    -4: ORIGINAL,
    -3: replace_random_words(ORIGINAL, 1, 4),
    -2: f"{random_text(1, 200)}\n{PASSAGE}",
    -1: f"{PASSAGE}\n{random_text(2, 200)}",
}


def run_stages(spark, docs, export_dir):
    results = {}
    for name, stage in STAGES:
        docs = results[name] = materialize(stage(spark, docs, export_dir))
    return results


@pytest.fixture(scope="module")
def stages(spark, export):
    docs = read_table(spark, export, "documents")
    rows = [
        (doc_id, text, None, "src1", len(text))
        for doc_id, text in INJECTED_DOCS.items()
    ]
    null_rows = [(None,) * len(docs.columns)] * 2
    injected_df = create_df(spark, rows + null_rows, docs.schema.toDDL())
    return run_stages(spark, docs.union(injected_df), export)


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def test_drops_held_out_toxic_documents_and_keeps_clean_ones(stages, export):
    retained_texts = collect_texts_by_id(stages["toxicity"])
    labels = pq.read_table(f"{export}/labels.parquet")
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_texts)
        for row in labels.to_pylist()
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    )
    assert outcomes[1, False] > 4 * outcomes[1, True]
    assert outcomes[0, True] > 30 * outcomes[0, False]


def test_removes_duplicates_and_keeps_first_occurrence_of_repeated_passage(stages):
    assert INJECTED_DOCS.keys() & collect_texts_by_id(stages["near_dedup"]).keys() == {
        -5,
        -2,
        -1,
    }
    deduped_df = stages["suffix_dedup"]
    expected = {
        -5: ORIGINAL,
        -2: INJECTED_DOCS[-2],
        -1: INJECTED_DOCS[-1].removeprefix(PASSAGE),
    }
    assert collect_texts_by_id(deduped_df.filter("doc_id < 0")) == expected
    assert deduped_df.filter("n_chars <> length(text)").isEmpty()


def test_packs_every_document_occurrence(stages):
    *document_stages, packed_df = stages.values()
    assert len({tuple(docs.dtypes) for docs in document_stages}) == 1
    occurrences = Counter(row.doc_id for row in stages["mixing"].collect())
    assert set(occurrences.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == occurrences
    )


def test_sequences_follow_curriculum_order(stages):
    packed_df = stages["packing"]
    assert packed_df.corr("phase", "sequence_id") > 0.95
    assert (
        packed_df.groupBy("sequence_id", "doc_id", "piece")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_every_stage_handles_empty_input(spark, export):
    results = run_stages(spark, read_table(spark, export, "documents").limit(0), export)
    assert all(docs.isEmpty() for docs in results.values())
