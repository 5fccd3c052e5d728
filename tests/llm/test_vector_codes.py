"""Tests that pruned search yields the same codes as exhaustive search with fewer distance computations."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repcadence.llm import queries
from repcadence.llm.vector_codes import (
    QuantisationConfig,
    compress_vectors,
    find_nearest_entries,
)
from repcadence.session import create_local_df
from tests.llm.samples import add_conflicting_columns, is_finite


def brute_force_codes(rows, config):
    """Return each valid row's id, code and quantisation error, plus the codebooks' SHA-256 digest."""
    rows = [row for row in rows if is_finite(row[1], 1e4)]
    rows.sort(key=lambda row: (row[0] is None, *row[:2]))
    subvector_dim = math.ceil(max(len(row[1]) for row in rows) / config.parts)
    padding = [0] * subvector_dim * config.parts
    assignments = []
    components = []
    int_vectors = [
        [math.floor(config.scale * x) for x in row[1]] + padding for row in rows
    ]
    for start in range(0, len(padding), subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in int_vectors]
        codebook = subvectors[: config.entries]
        for iteration in range(config.rounds + 1):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(subvector, e)), i)
                    for i, e in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for i in range(len(codebook) * (iteration < config.rounds)):
                if members := [
                    subvector
                    for subvector, (_, cluster) in zip(subvectors, nearest)
                    if cluster == i
                ]:
                    codebook[i] = [
                        sum(column) // len(members) for column in zip(*members)
                    ]
        assignments.append(nearest)
        components += [str(x) for entry in codebook for x in entry]
    encoded = [
        (
            row[0],
            bytes(i for _, i in row_assignments),
            sum(error for error, _ in row_assignments),
            *row[2:],
        )
        for row, row_assignments in zip(rows, zip(*assignments))
    ]
    return Counter(encoded), hashlib.sha256(",".join(components).encode()).hexdigest()


def table(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def run_compression(spark, rows, config):
    codes, codebooks = compress_vectors(table(spark, rows), config)
    return Counter(row[:3] for row in codes.collect()), codebooks.sha256()


@settings(deadline=None)
@given(
    st.sampled_from([1, 3, 2**27]),
    st.integers(1, 3),
    st.integers(0, 2**28),
    st.integers(0, 99),
)
def test_pruned_search_matches_exhaustive_search_including_ties(
    bound, dim, offset, seed
):
    rng = np.random.default_rng(seed)
    points, entries, pivots = (
        rng.integers(-bound, bound + 1, (n, dim)) for n in (60, 9, 2)
    )
    point_dists, entry_dists = (
        np.linalg.norm(m[:, None] - pivots - offset, axis=2) for m in (points, entries)
    )
    nearest, min_sq_dists, _ = find_nearest_entries(
        points, point_dists.astype(np.float32), entries, entry_dists
    )
    sq_dists = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (nearest == sq_dists.argmin(axis=1)).all() and (
        min_sq_dists == sq_dists.min(axis=1)
    ).all()


def test_query_matches_brute_force_k_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")[
        ["vec_id", "embedding", "label"]
    ]
    encoded, digest = brute_force_codes(embeddings_df.collect(), QuantisationConfig())
    error_by_label = Counter()
    for _, _, error, label in encoded:
        error_by_label[label] += error
    actual = queries.vector_codes(spark, folder).collect()
    expected = [
        (vec_id, code.hex(), error, error_by_label[vec_label], digest)
        for vec_id, code, error, vec_label in encoded
    ]
    assert sorted(row[:5] for row in actual) == expected
    assert np.mean([row.distances_computed for row in actual]) < 0.5 * 8 * 16


@pytest.mark.parametrize(
    "entries", [3, 256], ids=["ties and idle entries", "too few vectors"]
)
def test_edge_case_rows(spark, entries):
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [-math.inf], [1e300]]
    vectors = [
        *invalid_vectors,
        *[[0.5, -0.5, 1.0]] * 2,
        [],
        [-1e-9],
        [3.0] * 5,
        [1.0, 2.0, -2.0, 0.1],
    ]
    rows = [*enumerate(vectors), (10, vectors[10]), (None, [2.0, 2.0])]
    config = QuantisationConfig(parts=2, entries=entries, rounds=2, scale=4)
    assert run_compression(spark, rows, config) == brute_force_codes(rows, config)


def test_encode_reproduces_codes_and_decode_matches_reported_error(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 6))
    df = table(spark, enumerate(vectors.tolist()))
    config = QuantisationConfig(3, 8, 2, scale=64)
    codes, codebooks = compress_vectors(
        df, config, keep=["vec_id", "`a.b`", "embedding"]
    )
    for row in codes.withColumn("decoded", codebooks.decode("code")).collect():
        residuals = np.floor(np.array(row.embedding) * 64) - np.array(row.decoded) * 64
        assert residuals @ residuals == row.error and row["a.b"] == "extra"

    extended_df = df.unionByName(table(spark, [(-1, [1.0] * 7), (-2, None)]))
    reencoded = codebooks.encode(extended_df).collect()
    assert sorted(reencoded) == sorted(codes.select(*reencoded[0].asDict()).collect())
    null_code_df = create_local_df(spark, [(None,)], "code binary")
    assert null_code_df.select(codebooks.decode("code")).first() == (None,)


def test_empty_input_and_invalid_config(spark):
    assert run_compression(spark, [], QuantisationConfig(rounds=1)) == (
        {},
        hashlib.sha256().hexdigest(),
    )
    with pytest.raises(ValueError, match="entries"):
        QuantisationConfig(entries=257)
