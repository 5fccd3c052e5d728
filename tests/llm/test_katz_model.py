"""Test the Katz backoff model against the textbook formulas on corpora small enough to enumerate."""

import math
from collections import Counter
from functools import cache

import pytest

from repcadence.llm.katz_model import (
    FIXED_POINT_SCALE,
    KatzModel,
    good_turing_discounts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
)

END = None
TRAINING_TEXTS = [
    *(generate_text(seed, 60, vocabulary=400) for seed in range(40)),
    *EDGE_CASE_TEXTS,
    *["So IT"] * 8,
]


def build_reference_scorer(texts, order):
    """Return a function that computes a text's log10 probability recursively from n-gram counts."""

    def get_ngrams(text, n):
        tokens = [END] * (n - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[i:] for i in range(n))))

    counts = {
        n: Counter(g for t in texts for g in get_ngrams(t, n))
        for n in range(1, order + 1)
    }

    @cache
    def discount_count(n, count):
        count_of_counts = Counter(counts[n].values())
        cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
        good_turing_count = (
            (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
        )
        discount_ratio = (good_turing_count / count - cutoff_correction) / (
            1 - cutoff_correction
        )
        return (
            count * discount_ratio if count <= 5 and 0 < discount_ratio < 1 else count
        )

    @cache
    def probability(ngram):
        n = len(ngram)
        if not n:
            return 1 / (counts[1].total() + 1)
        seen = {
            other: count
            for other, count in counts[n].items()
            if other[:-1] == ngram[:-1]
        }
        discounted_total = sum(discount_count(n, count) for count in seen.values())
        total = sum(seen.values())
        total += discounted_total == total
        if ngram in seen:
            return discount_count(n, seen[ngram]) / total
        lower_order_mass = sum(probability(other[1:]) for other in seen) if n > 1 else 0
        return (
            (1 - discounted_total / total)
            / (1 - lower_order_mass)
            * probability(ngram[1:])
        )

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in get_ngrams(text, order)
    )


def scores(spark, model, texts):
    return model.score(documents(spark, texts)).toPandas().sort_values("doc_id")


@pytest.fixture(scope="module")
def bigrams(spark):
    return KatzModel.fit(documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, bigrams, order):
    model = (
        bigrams
        if order == 2
        else KatzModel.fit(documents(spark, TRAINING_TEXTS), order)
    )
    unseen = [
        "so it never",
        "so new",
        *(generate_text(seed, 50, 600) for seed in range(50, 54)),
    ]
    texts = TRAINING_TEXTS[36:47] + unseen
    expected = map(build_reference_scorer(TRAINING_TEXTS, order), texts)
    assert list(scores(spark, model, texts).score) == pytest.approx(
        list(expected), rel=1e-4
    )


def test_unigram_baseline_counts_all_tokens_in_edge_case_and_long_texts(spark, bigrams):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), END]
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(99, 30_000)]
    for text, row in zip(
        texts, scores(spark, bigrams, texts).itertuples(), strict=True
    ):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), END]]
        add_one_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.unigram_score == pytest.approx(add_one_score, rel=1e-12)
        assert math.isfinite(row.score)


def test_probabilities_sum_to_one_per_context(spark, bigrams):
    vocab = sorted(
        {word for text in TRAINING_TEXTS for word in split_lowercase_words(text)}
    )
    contexts = ["", "bo", "so", "one", "unheard"]
    texts = [
        f"{context} {word}" for context in contexts for word in ["novel", "", *vocab]
    ]
    scored_rows = (
        bigrams.score(documents(spark, texts), per_token=True)
        .orderBy("doc_id")
        .collect()
    )
    for i, context in enumerate(contexts):
        rows = scored_rows[i * (len(vocab) + 2) :][: len(vocab) + 2]
        oov_prob, *vocab_probs = (
            10 ** row.token_scores[len(context.split())] for row in rows
        )
        assert sum(vocab_probs) + oov_prob * (
            bigrams.corpus.tokens + 1
        ) == pytest.approx(1, abs=1e-12)


def test_reloaded_model_scores_null_and_duplicate_ids_identically(
    spark, bigrams, tmp_path
):
    bigrams.save(str(tmp_path / "model"))
    loaded = KatzModel.load(spark, str(tmp_path / "model"))
    actual = scores(spark, loaded, [(1, "so it"), (1, "so it"), (None, "SO it")])
    assert list(actual.score) == pytest.approx(
        [build_reference_scorer(TRAINING_TEXTS, 2)("so it")] * 3, rel=1e-4
    )


def test_multi_stage_shuffle_and_skewed_key_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr("repcadence.llm.tallies.MOST_DIRECT_SHARDS", 1)
    monkeypatch.setattr("repcadence.llm.tallies.BLOCK_BYTES", 20_000)
    rows = [*[(0, "so it")] * 500, (1, TRAINING_TEXTS[3])]
    actual = scores(spark, KatzModel.fit(documents(spark, TRAINING_TEXTS)), rows)
    expected = map(
        build_reference_scorer(TRAINING_TEXTS, 2), (text for _, text in rows)
    )
    assert list(actual.score) == pytest.approx(list(expected), rel=1e-4)


def test_empty_input(spark, bigrams):
    assert bigrams.score(documents(spark, [])).isEmpty()
    untrained_scores = scores(spark, KatzModel.fit(documents(spark, [])), ["any words"])
    assert untrained_scores.values.tolist() == [[0, 3, 0, 0, 0]]


def test_invalid_discounts_leave_counts_unchanged():
    assert good_turing_discounts([0, 8, 2, 9, 0, 0, 0, 0]) == [
        0,
        FIXED_POINT_SCALE // 2,
        0,
        0,
        0,
        0,
    ]
    assert good_turing_discounts([0, 0, 5, 1, 0, 0, 3, 0]) == [0] * 6
