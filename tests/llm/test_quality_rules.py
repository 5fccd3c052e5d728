"""Tests for quality metrics, failure flags, policies and ablations on hand-checkable texts."""

import random

import pytest

from repcadence.llm import quality_rules as rules
from repcadence.llm import queries
from repcadence.llm.quality_rules import BASE_POLICY, STANDARD_POLICY, QualityPolicy
from tests.comparing import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words

CLEAN_TEXT = generate_text(1, 120)
# Synthetic texts, most deliberately corrupted, mapped to the rules each must fail.
EXPECTED_FAILURES_BY_TEXT = {
    CLEAN_TEXT: "",
    generate_text(2, 20): "",
    generate_text(2, 19): "too_short",
    CLEAN_TEXT.replace("\n", " ") * 2: "repeated_passages",
    CLEAN_TEXT.replace(" ", " | "): "many_symbols",
    CLEAN_TEXT.upper(): "shouting",
    CLEAN_TEXT.upper().replace(" ", "# "): "many_symbols,shouting",
    " ".join(map(str, range(100))): "few_letters",
    CLEAN_TEXT.replace(" ", "abcdefghijklmnopqrstuvwxyz "): "overlong_words",
    CLEAN_TEXT.replace("\n", "...\n"): "cut_off_lines",
    CLEAN_TEXT.replace("\n", "\nreply\nshare\n"): "repeated_lines",
    "buy " * 50: "repeated_passages,one_word_dominates",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("quality") / "ledger"
    return rules.build_quality_metrics(
        documents(spark, list(EXPECTED_FAILURES_BY_TEXT)), str(path)
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f g h X a b c d e f g h i",
        "a " * 9,
        "é<b>\n \n \né<b>\né<b> \né<b>",
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert to_sorted_tuples(
        rules.build_quality_metrics(documents(spark, texts)), *columns
    ) == [
        (0, 18, 18, 0, 0, 16),
        (1, 9, 9, 0, 0, 9),
        (2, 4, 16, 8, 2, 0),
    ]


def test_metrics_match_python_reference(spark, tmp_path):
    def brute_force_metrics(text):
        words = split_words(text)
        lines = (text or "").split("\n")
        ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
        repeated_starts = [
            i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
        ]
        n_repeat_words = len(
            {i + offset for i in repeated_starts for offset in range(8)}
        )
        return (
            len(words),
            sum(map(len, words)),
            sum(character in "#*$%&|<>" for character in text or ""),
            sum(
                bool(split_words(line)) and line in lines[:i]
                for i, line in enumerate(lines)
            ),
            n_repeat_words,
            len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        )

    rng, fragments = random.Random(1), [
        *"\n\n \t\r\v\xa0\x85#<é\U0001f600",
        " a",
        " a b c d e f ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(300)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(
        row[:7] for row in queries.quality_verdicts(spark, str(tmp_path)).collect()
    )
    assert actual == [(i, *brute_force_metrics(text)) for i, text in enumerate(texts)]


def test_each_rule_flags_expected_documents(ledger):
    verdicts = to_sorted_tuples(rules.apply_policy(ledger), "doc_id", "reasons", "kept")
    assert verdicts == [
        (i, reasons, not reasons)
        for i, reasons in enumerate(EXPECTED_FAILURES_BY_TEXT.values())
    ]


def test_compares_policies_using_only_metrics(ledger):
    changes = rules.compare_policies(ledger, BASE_POLICY, STANDARD_POLICY)
    assert to_sorted_tuples(changes.drop("words")) == [
        (False, False, 3),
        (True, False, 7),
        (True, True, 2),
    ]
    with pytest.raises(ValueError, match="unknown rules"):
        QualityPolicy(3, ("too_dull",))


def test_ablation_matches_policy_without_the_rule(ledger):
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(ledger).collect()
    }
    for rule in rules.RULES:
        ablated_policy = QualityPolicy(
            3, tuple(name for name in rules.RULES if name != rule)
        )
        kept_count = rules.apply_policy(ledger, ablated_policy).where("kept").count()
        assert ablations[rule].decided_documents == kept_count - 2
    assert (ablations["shouting"].failing, ablations["shouting"].decided_words) == (
        2,
        120,
    )
    assert ablations["one_word_dominates"].implies == ["repeated_passages"]


def test_edge_case_rows_get_metrics_and_only_clean_rows_pass_filter(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, CLEAN_TEXT),
        (7, CLEAN_TEXT),
        (None, generate_text(3, 50_000)),
    ]
    docs = documents(spark, rows)
    word_counts = [len(split_words(text)) for _, text in rows]
    assert to_sorted_tuples(rules.build_quality_metrics(docs), "n_words") == [
        (n,) for n in sorted(word_counts)
    ]
    filtered_df = rules.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns and to_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(None,), (7,), (7,)]


def test_empty_input(spark):
    metrics_df = rules.build_quality_metrics(documents(spark, []))
    assert (
        rules.apply_policy(metrics_df).isEmpty()
        and rules.compute_rule_ablations(metrics_df).isEmpty()
    )
