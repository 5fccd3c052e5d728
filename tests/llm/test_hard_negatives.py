"""Test residue inner products against exact integers, and hard negative mining against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repcadence.llm import residues
from repcadence.llm.hard_negatives import MiningConfig, mine_hard_negatives
from repcadence.session import create_local_df
from tests.llm.samples import add_conflicting_columns, is_finite


def compute_residue_product(left, right):
    primes = residues.select_primes(left, right)
    residue_matrices = (
        residues.to_residues(matrix, primes) for matrix in (left, right)
    )
    return residues.inner_products(*residue_matrices, primes).tolist()


@settings(deadline=None)
@given(st.integers(0, 24), st.sampled_from([0, 1, 7, 64, 2_500]), st.integers(0, 99))
def test_inner_products_are_exact_for_any_magnitude_and_sign(bits, dim, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**bits), 2**bits + 1, (num_rows, dim)) for num_rows in (3, 4)
    )
    assert (
        compute_residue_product(left, right)
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


def test_residue_and_inner_product_limits():
    max_residues = np.full((1, 5_001), 125)
    assert compute_residue_product(
        max_residues, np.vstack([max_residues, -max_residues])
    ) == [[78_140_625, -78_140_625]]
    max_vector = np.array([[math.isqrt(residues.MAX_INNER_PRODUCT)]])
    assert compute_residue_product(max_vector, -max_vector) == [
        [-(max_vector.item() ** 2)]
    ]
    with pytest.raises(OverflowError):
        residues.select_primes(max_vector * 2, max_vector * 2)


def brute_force_triples(anchors, rows, config):
    def quantize_valid_rows(records):
        return [
            (vec_id, label, [math.floor(config.scale * x) for x in vector])
            for vec_id, label, vector in records
            if None not in (vec_id, label) and is_finite(vector, 1e6)
        ]

    triples, rows = Counter(), quantize_valid_rows(rows)
    for anchor_id, anchor_label, anchor_vector in quantize_valid_rows(anchors):
        scored = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in rows
            if len(vector) == len(anchor_vector)
        )
        positives = [
            (-s, vec_id)
            for s, vec_id, same_label in scored
            if same_label and vec_id != anchor_id
        ]
        for positive_rank, (positive_score, positive_id) in enumerate(
            positives[: config.positives], start=1
        ):
            low, high = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            negatives = [
                (i, -s)
                for s, i, same_label in scored
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.negatives], start=1
            ):
                triples[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    score,
                    positive_rank,
                ] += 1
    return triples


def run_mining(spark, anchors, rows, config=MiningConfig()):
    schema = "vec_id long, label string, embedding array<double>"
    dfs = (
        add_conflicting_columns(create_local_df(spark, data, schema), but="label")
        for data in (anchors, rows)
    )
    return Counter(map(tuple, mine_hard_negatives(*dfs, config).collect()))


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(2, 4, 0, 100, scale=2, block_components=1_000),
        MiningConfig(scale=2**25),
    ],
    ids=["usual", "many ties and blocks", "scores beyond double precision"],
)
def test_mining_matches_brute_force(spark, mining):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12))
    vectors[::3] = vectors[0]
    labels = rng.choice(list("abcde"), 400, p=[0.6, 0.2, 0.1, 0.095, 0.005])
    rows = list(zip(rng.permutation(400).tolist(), labels.tolist(), vectors.tolist()))
    expected = brute_force_triples(rows[:40], rows, mining)
    assert (
        len(expected) > 200 and run_mining(spark, rows[:40], rows, mining) == expected
    )


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        *((n, "b", [n / 1]) for n in (49, 50, 95, 96)),
    ]
    assert sorted(run_mining(spark, rows[:1], rows, MiningConfig(scale=1))) == [
        (0, 1, 1, 95, 100, 95, 1),
        (0, 1, 2, 50, 100, 50, 1),
    ]


def test_edge_case_rows_match_brute_force(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 1.0],
    ]
    vectors += [[1.0, 1.0], [0.9, 0.8], [-1.0, -1.0], [1.0, 0.5, 0.0], [0.7, 0.5, 9.0]]
    rows = [(i, "aab"[i % 3], vectors[i // 3]) for i in range(3 * len(vectors))]
    rows += [
        *rows[21:27],
        (None, "b", [0.8, 0.8]),
        (99, None, [0.8, 0.8]),
        (98, "c", [1.0, 1.0]),
    ]
    assert (
        run_mining(spark, rows, rows)
        == brute_force_triples(rows, rows, MiningConfig())
        != Counter()
    )


def test_empty_input_and_invalid_config(spark):
    rows = [(1, "a", [1.0])]
    assert not run_mining(spark, [], rows) and not run_mining(spark, rows, [])
    with pytest.raises(ValueError, match="window"):
        MiningConfig(least_percent=96)
