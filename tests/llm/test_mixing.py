from collections import Counter

import numpy as np
import pytest

from starmart.llm.mixing import mix_sources, plan_curriculum
from tests.helpers import settings
from tests.llm.corpora import create_documents_df, random_text

SCHEMA = "doc_id bigint, text string, source string"


def build_corpus(**doc_counts_by_source):
    sources = [
        name for name, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, random_text(doc_id, 10), name) for doc_id, name in enumerate(sources)
    ]


def test_caps_targets_at_max_epochs_and_redistributes_excess(spark, spread_out):
    edge_case_rows = [
        (None, None, "Z"),
        (1, " \n", "Z"),
        *[(2, "a b\vc " * 50, None)] * 4,
    ]
    docs = create_documents_df(
        spark, build_corpus(a=100, b=10, é=50) + edge_case_rows, SCHEMA
    )
    plan = plan_curriculum(docs, [[3], [1], [2]], budget=1.5, max_epochs=2).collect()
    # In code point order, Z, a, b, é and null get weights 3, 1, 2, 3 and 1 and share 3,000 words.
    targets = {
        "Z": (0, 0),
        "a": (1000, 1000),
        "b": (100, 200),
        "é": (500, 1000),
        None: (400, 800),
    }
    assert {
        entry.row.source: (entry.source_size, entry.target) for entry in plan
    } == targets
    sampled_words = Counter()
    for entry in plan:
        sampled_words[entry.row.source] += entry.size * (entry.epoch is not None)
    assert sampled_words == {source: target for source, (_, target) in targets.items()}
    assert [(entry.uses, entry.position) for entry in plan[-2:]] == [
        (0, None),
        (0, None),
    ]


def test_source_consumption_follows_integral_of_schedule(spark, spread_out):
    schedules = {"rising": [0, 2], "pausing": [3, 0, 0, 3], "even": [1]}
    docs = create_documents_df(
        spark, build_corpus(rising=300, pausing=200, even=500, unlisted=50), SCHEMA
    )
    plan = (
        plan_curriculum(docs, schedules, budget=1, max_epochs=3)
        .filter("uses > 0")
        .collect()
    )
    assert [entry.position for entry in plan] == sorted(
        entry.position for entry in plan
    )
    assert Counter(entry.row.source for entry in plan) == dict.fromkeys(schedules, 350)

    grid = np.linspace(0, 1, 100_001)
    for source, schedule in schedules.items():
        cumulative_weight = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        positions = [entry.position for entry in plan if entry.row.source == source]
        consumed_fractions = np.interp(
            positions, grid, cumulative_weight / cumulative_weight[-1]
        )
        assert consumed_fractions == pytest.approx(
            (np.arange(350) + 0.5) / 350, abs=1e-4
        )


def test_mix_is_independent_of_partitioning_and_close_to_budget(spark):
    rows = [
        (doc_id, random_text(doc_id, 1 + doc_id % 97), "only") for doc_id in range(300)
    ]
    docs = create_documents_df(spark, rows, SCHEMA)
    mixed = mix_sources(docs, [[1, 2]], budget=1.5, max_epochs=2)
    actual = mixed.collect()
    assert mixed.columns == docs.columns
    assert set(Counter(row.doc_id for row in actual).values()) == {1, 2}
    total_words = sum(len(text.split()) for _, text, _ in rows)
    assert (
        abs(sum(len(row.text.split()) for row in actual) - 1.5 * total_words) <= 97 / 2
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert mix_sources(docs.repartition(5), [[1, 2]], 1.5, 2).collect() == actual


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_sources(create_documents_df(spark, [], SCHEMA), [[1]], 1.5, 2).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_documents_df(spark, [], SCHEMA), {"a": [1, -1]}, 1.5, 2)
