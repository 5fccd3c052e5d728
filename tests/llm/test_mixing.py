"""Test data mixing targets against hand-computed values, and the fair queuing that fills them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repcadence.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from repcadence.session import create_local_df
from tests.comparing import to_sorted_tuples
from tests.llm.samples import documents


def make_sized_documents(sizes_by_source):
    sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]


def test_weights_follow_source_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        make_sized_documents(
            dict.fromkeys([None, "é", "a", "Z", "\U0001f600", "～"], [1])
        ),
    )
    weights = dict(assign_cyclic_weights(docs_df).collect())
    assert weights == {"Z": 1, "a": 2, "é": 3, "～": 1, "\U0001f600": 2, None: 3}


def test_excess_budget_is_redistributed_until_targets_are_feasible(spark):
    rows = make_sized_documents(
        {"a": [1] * 150, "b": [1] * 30, "c": [1] * 2, "d": [0], None: [1] * 58}
    )
    docs_df = documents(spark, [*rows, (None, None, "a")])
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    per_source_df = plan_df.groupBy("source", "source_size", "target").sum("taken")
    assert to_sorted_tuples(per_source_df) == [
        (None, 58, 96, 96),
        ("a", 150, 48, 48),
        ("b", 30, 90, 90),
        ("c", 2, 6, 6),
        ("d", 0, 0, 0),
    ]
    assert plan_df.count() == docs_df.count()
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_mix_is_fair_at_every_prefix_and_deterministic(spark, at_scale):
    rng = random.Random(3)
    rows = make_sized_documents(
        {s: [rng.randint(1, 9) for _ in range(n)] for s, n in zip("abc", (300, 60, 90))}
    )
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df)
    mixed_df = mix_documents(docs_df.repartition(5), weights_df)
    assert mixed_df.dtypes == docs_df.dtypes

    mixed_rows = mixed_df.collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        virtual_times = [
            word_counts[source] / weight for source, weight in zip("abc", (1, 2, 3))
        ]
        assert max(virtual_times) - min(virtual_times) <= 9
    physical_plan = (
        mixed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert physical_plan.count("Exchange hashpartitioning") == 2
    assert 0 <= sum(len(text.split()) for _, text, _ in rows) - word_counts.total() < 9
    plan_df = (
        plan_mix(docs_df, weights_df).where("copies > 0").select("doc_id", "copies")
    )
    assert Counter(row.doc_id for row in mixed_rows) == dict(plan_df.collect())


def test_mix_matches_serial_weighted_fair_queue(spark):
    rng = random.Random(4)
    weights = {"a": 1, "b": 2, "c": 3, "d": 1}
    counts = {"a": 150, "b": 40, "c": 9, "d": 25}
    rows = make_sized_documents(
        {source: [rng.randint(1, 60) for _ in range(n)] for source, n in counts.items()}
    )
    docs_df = documents(spark, rows)
    sizes = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    capacity = {
        s: 3 * sum(sizes[doc_id] for doc_id, _, source in rows if source == s)
        for s in weights
    }
    budget, capped = sum(sizes.values()), set()
    for _ in weights:
        uncapped_weight = sum(weights[s] for s in weights.keys() - capped)
        budget_per_weight = (
            budget - sum(capacity[s] for s in capped)
        ) / uncapped_weight
        capped = {s for s in weights if capacity[s] <= weights[s] * budget_per_weight}
    targets = {s: min(capacity[s], weights[s] * budget_per_weight) for s in weights}

    epoch_hashes = (F.xxhash64(F.lit(0), F.lit(epoch), "doc_id") for epoch in (1, 2, 3))
    queued_rows = docs_df.select(
        F.posexplode(F.array(*epoch_hashes)), "doc_id", "source"
    ).collect()
    word_counts, finish_times, expected = Counter(), [], []
    for _, _, doc_id, source in sorted(queued_rows):
        word_counts[source] += sizes[doc_id]
        finish_times.append((word_counts[source] / targets[source], source, doc_id))
    position = 0
    for _, _, doc_id in sorted(finish_times):
        expected += [(position, doc_id)] * (position + sizes[doc_id] <= budget)
        position += sizes[doc_id]

    weights_df = assign_cyclic_weights(docs_df)
    copies = Counter(doc_id for _, doc_id in expected)
    mixed_df = mix_documents(docs_df, weights_df, position="position")
    assert to_sorted_tuples(mixed_df, "position", "doc_id") == expected and capped == {
        "c"
    }
    assert to_sorted_tuples(
        plan_mix(docs_df, weights_df), "doc_id", "target", "taken"
    ) == [
        (doc_id, pytest.approx(targets[source]), copies[doc_id] * sizes[doc_id])
        for doc_id, _, source in rows
    ]


def test_duplicate_rows_long_texts_and_unweighted_sources(spark):
    rows = [
        *[(1, "a b", "kept")] * 2,
        (None, "c", "kept"),
        (2, "w " * 100_000, "unlisted"),
    ]
    weights_df = create_local_df(
        spark, [("kept", 1.0), ("kept", None)], "source string, weight double"
    )
    mixed_df = mix_documents(documents(spark, rows), weights_df, MixConfig(epochs=2))
    assert to_sorted_tuples(mixed_df, "doc_id") == [(None,)] * 2 + [(1,)] * 4


def test_empty_input_and_invalid_config(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df)).isEmpty()
    with pytest.raises(ValueError, match="epoch"):
        MixConfig(epochs=0)
