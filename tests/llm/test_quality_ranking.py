"""Tests for pairwise ranking, exact quantile thresholds and accuracy on held-out documents."""

import math

import numpy as np
import pytest

from repcadence.llm.quality_ranking import (
    BradleyTerry,
    build_preference_pairs,
    rank_by_quality,
    quantile_threshold,
)
from repcadence.session import create_local_df
from tests.comparing import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
)

# Synthetic corruptions that turn clean text into low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text[:9] * 60,
)


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


def test_preference_pairs_put_high_quality_document_first(spark):
    rows = [
        *((n, int(n > 2)) for n in range(30)),
        (50, 0),
        (50, 1),
        (51, None),
        (None, 1),
        (4, 1),
    ]
    pairs = to_sorted_tuples(
        build_preference_pairs(make_labels_df(spark, rows), rivals=2)
    )
    assert len(pairs) == 60
    assert [set(side) for side in zip(*pairs)] == [set(range(3, 30)), {0, 1, 2}]


def test_strength_difference_equals_log_odds_of_winning(spark):
    rows = [(n, [float(n % 2)]) for n in range(80)]
    features = create_local_df(spark, rows, "doc_id long, features array<double>")
    pairs = [(n + 1, n) if n % 8 else (n, n + 1) for n in range(0, 80, 2)] + [
        (1, None),
        (999, 0),
    ]
    preferences = create_local_df(spark, pairs, "better_id long, worse_id long")
    model = BradleyTerry.fit(features, preferences, ridge=0)
    assert model.weights == pytest.approx([math.log(3)], abs=1e-3)


def test_weights_match_newtons_method(spark):
    rng, ridge = np.random.default_rng(1), 0.01
    vectors = rng.random((100, 4))
    pairs = rng.integers(0, 100, (500, 2))
    swap_mask = (vectors[pairs[:, 0]] - vectors[pairs[:, 1]]) @ [
        3,
        -2,
        0,
        1,
    ] < rng.logistic(size=500)
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    diffs = vectors[pairs[:, 0]] - vectors[pairs[:, 1]]
    weights = np.zeros(4)
    for _ in range(20):
        lose_prob = 1 / (1 + np.exp(diffs @ weights))
        hessian = (
            diffs.T * lose_prob * (1 - lose_prob)
        ) @ diffs / 500 + ridge * np.eye(4)
        weights += np.linalg.solve(hessian, lose_prob @ diffs / 500 - ridge * weights)

    features = create_local_df(
        spark, enumerate(vectors.tolist()), "doc_id long, features array<double>"
    )
    preferences = create_local_df(
        spark, pairs.tolist(), "better_id long, worse_id long"
    )
    model = BradleyTerry.fit(features, preferences, ridge)
    assert model.weights == pytest.approx(weights, abs=0.01)


def test_quantile_threshold_is_exact_and_does_not_split_ties(spark):
    strengths = create_local_df(
        spark, [(s,) for s in (1.0, 2.0, 2.0, 2.0, 5.0)], "strength double"
    )
    thresholds = [
        quantile_threshold(strengths, quantile) for quantile in (0, 0.2, 0.7, 0.8, 1)
    ]
    assert thresholds == [0, 1.5, 1.5, 3.5, 6]


def test_classifies_held_out_documents_despite_label_noise(spark):
    texts = [generate_text(n, 40 + n) for n in range(300)]
    texts = [
        TEXT_CORRUPTIONS[n % 3](text) if n % 5 == 0 else text
        for n, text in enumerate(texts)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=-9),
        (None, generate_text(0, 30_000)),
        (None, None),
    ]
    labels = [(n, int((n % 5 > 0) != (n % 37 == 1))) for n in range(200)] + [(777, 0)]
    docs = documents(spark, [*enumerate(texts), *edge_cases, (201, texts[201])])
    rows = rank_by_quality(docs, make_labels_df(spark, labels), pass_mark=0.3).collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in rows)
    assert all(
        row.kept == (row.doc_id % 5 > 0) for row in rows if (row.doc_id or 0) >= 200
    )
    assert len({row.score for row in rows if row.doc_id in (-9, -8, -7)}) == 1


def test_single_class_labels_keep_all_documents_with_equal_strength(spark):
    ranked = rank_by_quality(
        documents(spark, ["some text", "!!!"]), make_labels_df(spark, [(0, 1)])
    )
    assert to_sorted_tuples(ranked, "strength", "kept") == [(0, True)] * 2


def test_empty_input(spark):
    assert rank_by_quality(documents(spark, []), make_labels_df(spark, [])).isEmpty()
