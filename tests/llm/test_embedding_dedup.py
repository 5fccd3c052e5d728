"""Tests that LSH search finds the same near-duplicate pairs as brute-force comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from repcadence.llm import embedding_dedup
from repcadence.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
)
from repcadence.session import create_local_df
from tests.llm.samples import add_conflicting_columns, min_component_ids


def run_vector_dedup(spark, rows, config=CosineSearchConfig()):
    df = add_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )
    return [tuple(row) for row in find_near_duplicate_vectors(df, config).collect()]


def brute_force_duplicates(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = normalized @ normalized.T >= 0.95
    component_ids = min_component_ids(
        range(len(normalized)), zip(*np.nonzero(is_similar))
    )
    return [
        (i, is_similar[i].sum() - 1, min_id, i == min_id)
        for i, min_id in enumerate(component_ids)
    ]


def generate_clusters(*sizes_and_stds):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=24) + rng.normal(0, std, (n, 24)) for n, std in sizes_and_stds
    ]
    return rng.permutation(np.vstack(clusters))


@pytest.mark.parametrize("tile_rows", [768, 12])
def test_matches_brute_force_on_identical_tight_and_loose_clusters(
    spark, request, tile_rows
):
    if tile_rows == 12:
        request.getfixturevalue("at_scale")
    vectors = generate_clusters((30, 0), (60, 0.03), (50, 0.12), (40, 0.25), (60, 9))
    config = CosineSearchConfig(
        miss_rate=1e-7, tile_rows=tile_rows, most_tile_rows=tile_rows
    )
    assert sorted(
        run_vector_dedup(spark, enumerate(vectors.tolist()), config)
    ) == brute_force_duplicates(vectors)


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng, rows = np.random.default_rng(2), []
    for cosine in [0.95 + 1e-9, 0.95 - 1e-9] * 1_500:
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        rows += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    match_counts = Counter(
        i % 4 for i, degree, _, _ in run_vector_dedup(spark, enumerate(rows)) if degree
    )
    assert (
        match_counts[0] == match_counts[1] >= 0.99 * 1_500
        and match_counts[2] == match_counts[3] == 0
    )


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Record the number of vectors shuffled to tiles in each search pass."""
    counts = []
    original_compare = embedding_dedup._compared

    def count_and_compare(tiles, *args):
        counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_compared", count_and_compare)
    return counts


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, shuffled_rows):
    rows = run_vector_dedup(
        spark,
        enumerate(generate_clusters((2_000, 0.01)).tolist()),
        CosineSearchConfig(tile_rows=50),
    )
    assert {row[1:3] for row in rows} == {(1_999, 0)} and sum(shuffled_rows) < 2_000


def test_loose_cluster_is_compared_once_across_hash_tables(spark, shuffled_rows):
    rng = np.random.default_rng(3)
    vectors = np.eye(1, 64) * math.sqrt(0.975) + rng.normal(
        0, math.sqrt(0.025 / 64), (2_000, 64)
    )
    expected = brute_force_duplicates(vectors)
    assert len({degree for _, degree, _, _ in expected}) > 1
    # This few hash tables would miss many pairs, and some vectors would share no bucket with the pivot.
    config = CosineSearchConfig(tile_rows=100, miss_rate=0.05)
    assert (
        sorted(run_vector_dedup(spark, enumerate(vectors.tolist()), config)) == expected
    )
    # The hash table passes still shuffle the few members in small buckets, but do not compare them.
    assert shuffled_rows[0] <= 6 * 2_000 and sum(shuffled_rows[1:]) < 2_000


def test_each_pass_shuffles_only_its_hash_tables_without_double_counting(
    spark, shuffled_rows
):
    vectors = generate_clusters((40, 0.12), (30, 0.2), (30, 9))
    config = CosineSearchConfig(miss_rate=1e-7, tables_at_once=6)
    assert sorted(
        run_vector_dedup(spark, enumerate(vectors.tolist()), config)
    ) == brute_force_duplicates(vectors)
    assert config.bits_and_tables(100) == (4, 16) and shuffled_rows == [600, 600, 400]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(23, [-1.0, -1.0])] * 2 + list(enumerate(invalid_vectors))
    assert Counter(run_vector_dedup(spark, rows)) == Counter(
        [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False), (22, 0, 22, True)]
        + [(23, 1, 23, True)] * 2
        + [(i, 0, i, True) for i in range(len(invalid_vectors))]
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_vector_dedup(spark, [])
