"""Test that winnowing removes the same lines as a brute-force search over all runs of lines."""

import random

import pytest

from repcadence.llm.line_dedup import (
    RunThresholds,
    deduplicate_lines,
    drop_repeated_lines,
)
from tests.comparing import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words


def worded_lines(text):
    return [
        line.strip(" \t\v\f\r")
        for line in (text or "").split("\n")
        if split_words(line)
    ]


def brute_force_line_dedup(texts, thresholds):
    """Yield each text's non-blank lines, excluding previously seen runs that meet either threshold."""
    seen = set()
    for lines in map(worded_lines, texts):
        removed = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                meets_threshold = (
                    len(run) >= thresholds.lines
                    or len(split_words(" ".join(run))) >= thresholds.words
                )
                if meets_threshold and run in seen:
                    removed.update(range(start, end))
                seen.add(run)
        yield [line for i, line in enumerate(lines) if i not in removed]


def assert_matches_brute_force(spark, thresholds):
    rng = random.Random(thresholds.lines)
    line_pool = [
        generate_text(n, rng.choice([1, 3, 20, 30, 55]), per_line=99) for n in range(9)
    ] + ["", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(90)),
    ]
    actual = to_sorted_tuples(
        deduplicate_lines(documents(spark, texts), thresholds), "doc_id", "text"
    )
    assert [worded_lines(text) for _, text in actual] == list(
        brute_force_line_dedup(texts, thresholds)
    )
    assert [text for _, text in actual[: len(EDGE_CASE_TEXTS)]] == list(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "enough", [RunThresholds(), RunThresholds(1), RunThresholds(4, 120)]
)
def test_matches_brute_force(spark, enough):
    assert_matches_brute_force(spark, enough)


def test_matches_brute_force_with_large_table_plans(spark, at_scale):
    assert_matches_brute_force(spark, RunThresholds(3, 1_000))


def test_match_extends_to_full_run(spark):
    passage = generate_text(1, 30_000, per_line=6)
    texts = [
        f"head\n{passage}",
        f"a\n\n{passage}\n".replace("\n", "\r\n") + "b",
        "ha\n" * 900,
    ]
    deduped_df = deduplicate_lines(documents(spark, texts))
    assert to_sorted_tuples(deduped_df) == [
        (0, texts[0], []),
        (1, "a\r\n\r\nb", [(2, 5001)]),
        (2, "ha\n", [(1, 899)]),
    ]


def test_keeps_full_rows_unless_emptied_by_deduplication(spark):
    shared_line = generate_text(2, 50, per_line=50)
    rows = [
        (None, f"{shared_line}\nown"),
        (4, shared_line),
        (4, shared_line),
        (9, f"\n{shared_line}"),
        (8, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "own"),
        (4, shared_line),
        (4, shared_line),
        (8, None),
    ]


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
