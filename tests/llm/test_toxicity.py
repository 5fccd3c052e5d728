"""Tests for learning toxic terms and their pairwise interactions. Insults and groups are made up."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repcadence.llm import queries
from repcadence.llm.factorization import FactorizationMachine, SparseRows
from repcadence.llm.logistic import minimise
from repcadence.llm.terms import STEM_BYTES, count_terms
from repcadence.llm.toxicity import ToxicityModel, TrainingConfig
from repcadence.session import run_concurrently, create_local_df
from tests.comparing import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = ("grubby", "witless", "smelly")
GROUPS = ("martians", "goblins", "pixies")


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def small_problem():
    rng = np.random.default_rng(0)
    dense = (
        rng.random((9, 6)) * (rng.random((9, 6)) < 0.6) * (np.arange(9) != 8)[:, None]
    )
    sparse = SparseRows(*dense.nonzero(), dense[dense > 0], 9)
    return (
        dense,
        sparse,
        FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(2, 6))),
    )


def test_factorization_machine_matches_explicit_pairwise_sum(small_problem):
    dense, sparse, model = small_problem
    pair_weights = model.factors.T @ model.factors
    interactions = [
        sum(pair_weights[i, j] * x[i] * x[j] for i, j in combinations(range(6), 2))
        for x in dense
    ]
    assert np.allclose(
        model.logits(sparse), [0.3 + dense @ model.weights, interactions]
    )


def test_gradient_matches_finite_differences(small_problem):
    _, sparse, model = small_problem

    def evaluate(flat_params):
        return model.with_flat(flat_params).loss_and_gradient(sparse, np.arange(9) % 2)

    params = model.flat()
    numeric_grad = [
        (evaluate(params + d)[0] - evaluate(params - d)[0]) / 2e-6
        for d in 1e-6 * np.eye(len(params))
    ]
    assert np.allclose(evaluate(params)[1:], numeric_grad, atol=1e-6)


def test_optimiser_converges_on_ill_conditioned_quadratic():
    coeffs = np.logspace(0, 3, 8)
    solution = minimise(
        lambda x: (coeffs @ (x - 2) ** 2, 2 * coeffs * (x - 2)), np.zeros(8), 80
    )
    assert np.allclose(solution, 2, atol=1e-3)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*" \n.«—aAéÉ1", "bcd"])).map("".join)
    )
)
def test_terms_are_words_and_their_prefixes(texts):
    terms = count_terms(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        words = [word.encode() for word in re.findall(r"\w+", (text or "").lower())]
        stems = [(word[:n],) for word in words for n in STEM_BYTES if len(word) >= n]
        assert sorted(terms.count[terms.row == row]) == sorted(
            Counter(words + stems).values()
        )
        assert terms.words[row] == len(words)


def test_learns_insult_group_interaction_that_linear_model_misses(spark):
    rng, texts, true_labels = random.Random(1), [], []
    for doc_id in range(3_000):
        terms = rng.sample(INSULTS + GROUPS, rng.choice([0, 1, 2, 2, 2, 3]))
        texts.append(f"{generate_text(doc_id, 20, 50)} {', '.join(terms)}!")
        true_labels.append(int(bool({*terms} & {*INSULTS} and {*terms} & {*GROUPS})))
    docs = documents(spark, texts)
    labels = make_labels_df(spark, enumerate(true_labels[:2_400]))

    def compute_held_out_accuracy(config):
        scores = to_sorted_tuples(
            ToxicityModel.fit(docs, labels, config).score(docs), "doc_id", "score"
        )
        return np.mean(
            [(score >= 0.5) == true_labels[i] for i, score in scores[2_400:]]
        )

    pairwise_accuracy, linear_accuracy = run_concurrently(
        spark, compute_held_out_accuracy, [TrainingConfig(), TrainingConfig(factors=0)]
    )
    assert pairwise_accuracy >= 0.99 and linear_accuracy <= 0.85


def test_predicts_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, folder).where("held_out")
    labelled_rows = scored_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in labelled_rows)
    confusion = Counter((row.toxic, row.predicted) for row in labelled_rows)
    assert confusion[1, 1] >= 9 * max(confusion[1, 0], confusion[0, 1], 1), confusion


def test_edge_case_rows_and_labels(spark):
    rows = [(n, f"{generate_text(n, 30)} {'Grubby.' * (n % 2)}") for n in range(10, 50)]
    long_text = " ".join(text for _, text in rows[1::2] * 1_000)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *rows, rows[1], (None, "GRUBBIEST"), (60, long_text)]
    )
    labels = [(n, n % 2) for n, _ in rows] * 2 + [
        (0, 0),
        (1, None),
        (None, 1),
        (99, 1),
        (12, 1),
    ]
    model = ToxicityModel.fit(
        docs, make_labels_df(spark, labels), TrainingConfig(passes=12)
    )
    scores = to_sorted_tuples(model.score(docs), "doc_id", "score")
    toxic_ids = [doc_id for doc_id, score in scores if score >= 0.5]
    assert (
        toxic_ids == [None, 11, *range(11, 50, 2), 60] and len(scores) == docs.count()
    )
    assert len({score for doc_id, score in scores if doc_id in (0, 1, 2)}) == 1
    assert (
        "Exchange"
        not in model.score(docs)._jdf.queryExecution().executedPlan().toString()
    )


def test_degenerate_training_data(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["one", "two"])
    empty_model = ToxicityModel.fit(empty_df, make_labels_df(spark, []))
    assert (
        empty_model.score(empty_df).isEmpty()
        and to_sorted_tuples(empty_model.score(docs), "score") == [(0.5,)] * 2
    )
    single_class_model = ToxicityModel.fit(
        docs, make_labels_df(spark, [(0, 0), (1, 0)])
    )
    assert single_class_model.score(docs).first().score == pytest.approx(0.25)
    no_terms_model = ToxicityModel.fit(
        docs, make_labels_df(spark, [(0, 0), (1, 1)]), TrainingConfig(passes=2)
    )
    assert no_terms_model.score(docs).first().score == pytest.approx(0.5)
