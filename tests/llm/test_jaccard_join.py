"""Test that the Jaccard join finds the same groups as a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pytest

from repcadence.llm import jaccard_join, jaccard_tiles, tallies
from repcadence.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from repcadence.llm.steps import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    min_component_ids,
)


def brute_force_groups(rows, similarity):
    def get_shingles(text):
        words = split_lowercase_words(text)
        return set(
            zip(*(words[i:] for i in range(min(similarity.shingle_words, len(words)))))
        )

    ids = [row[0] for row in rows]
    shingle_sets = [get_shingles(row[1]) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    return Counter(zip(ids, map(len, shingle_sets), min_component_ids(ids, edges)))


def run_jaccard_dedup(spark, rows, similarity=JaccardConfig()):
    return Counter(
        map(
            tuple,
            find_near_duplicate_groups(documents(spark, rows), similarity).collect(),
        )
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def generate_near_duplicates(count):
    """Generate rows by lightly editing earlier texts, so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [
        generate_text(seed, rng.choice([6, 20, 45, 70, 140]), 30).split()
        for seed in range(10)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.sample(
                ["x", "y", "z"], rng.randint(0, 1)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("percent", "bounds"), [(30, (8,)), (80, (4, 10)), (100, (4, 8, 12))]
)
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(percent, bounds):
    rng = np.random.default_rng(percent)
    similarity = JaccardConfig(1, percent, bounds)
    for _ in range(400):
        union_size = int(rng.integers(1, 300))
        shingles = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        assignment = rng.permutation(union_size)
        overlap = similarity.least_overlap(union_size)
        split = int(rng.integers(overlap, union_size + 1))
        frequency = np.where(
            assignment < overlap, rng.integers(2, 16), rng.integers(1, 16, union_size)
        )
        left, right = (
            similarity.signatures(shingles[mask], frequency[mask])
            for mask in (
                assignment < split,
                (assignment < overlap) | (assignment >= split),
            )
        )
        assert (
            max(min(left[s], right[s]) for s in left.keys() & right.keys()) >= overlap
        )


def test_frequent_shingles_are_indexed_only_in_combinations():
    (shingles,) = JaccardConfig().shingles(pa.array([make_numbered_words(0, 200)]))
    shingle_hashes = set(shingles.view(np.int64).tolist())
    rare, frequent = (
        JaccardConfig().signatures(shingles, np.full(196, n)) for n in (2, 5_000)
    )
    assert len(rare) == 40 and rare.keys() <= shingle_hashes
    assert frequent and not frequent.keys() & shingle_hashes


def test_edge_cases_thresholds_chains_and_clusters_match_brute_force(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two Words", "two\twords", "two words more", "É", "é"),
        *(
            make_numbered_words(0, 84),
            make_numbered_words(0, 104),
            make_numbered_words(0, 129),
            make_numbered_words(0, 161),
        ),
        *(long_text, long_text + " end", long_text[:30_000] + generate_text(2, 15_000)),
    ]
    rows = [
        (-i, text) for i, text in enumerate(texts, start=1)
    ] + generate_near_duplicates(150)
    rows += [
        rows[-1],
        (None, "two words"),
        (None, "unnamed and alone"),
        (None, None),
        (-4, "else"),
    ]
    assert run_jaccard_dedup(spark, rows) == brute_force_groups(rows, JaccardConfig())


def test_custom_config_with_large_table_plans(spark, at_scale, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "TILE_SETS", 4)
    monkeypatch.setattr(tallies, "MOST_DIRECT_SHARDS", 1)
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 8_000)
    rows = generate_near_duplicates(120)
    similarity = JaccardConfig(2, 90, class_bounds=(3, 6))
    rows += [rows[0]] * 60
    assert run_jaccard_dedup(spark, rows, similarity) == brute_force_groups(
        rows, similarity
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs emitted by each pass."""
    counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


def generate_templated_pages(count):
    """Generate 200-word pages that differ in only 16 positions, each taking one of four values."""
    rng = random.Random(count)
    words = (f"w{i}{rng.choice('abcd') * (i % 12 == 8)}" for i in [*range(200)] * count)
    return [(doc_id, " ".join(islice(words, 200))) for doc_id in range(count)]


def test_candidate_pairs_scale_linearly_for_templated_pages(spark, compared):
    small_corpus = generate_templated_pages(300)
    large_corpus = generate_templated_pages(1_200)
    assert run_jaccard_dedup(spark, small_corpus) == brute_force_groups(
        small_corpus, JaccardConfig()
    )
    small_pair_count = sum(compared)
    groups = run_jaccard_dedup(spark, large_corpus)
    assert groups == brute_force_groups(large_corpus, JaccardConfig())
    assert len({component for _, _, component in groups}) < 1_190
    assert (
        sum(compared) - small_pair_count < 5 * small_pair_count and compared[-1] < 100
    )


def test_weak_bitmap_filter_preserves_groups_without_extra_edges(spark, monkeypatch):
    forests = []
    original_spanning_links = jaccard_tiles.spanning_links

    def record_spanning_links(*args):
        forests.append(materialize(original_spanning_links(*args)))
        return forests[-1]

    monkeypatch.setattr(jaccard_tiles, "spanning_links", record_spanning_links)
    for name, value in {
        "_MOST_BITS": 64,
        "_SLAB_SHINGLES": 99,
        "WRITTEN_PARTNERS": 1,
    }.items():
        monkeypatch.setattr(jaccard_tiles, name, value)
    rows = generate_templated_pages(300)
    similarity = JaccardConfig(percent=73)
    assert run_jaccard_dedup(spark, rows, similarity) == brute_force_groups(
        rows, similarity
    )
    assert 0 < forests[0].distinct().count() < len(rows)


def test_large_clusters_and_templates_avoid_all_pairs_comparison(spark, compared):
    near_duplicates = [f"{make_numbered_words(0, 100)} own{n}" for n in range(300)]
    unique_suffixes = (
        make_numbered_words(1_000 + 18 * n, 1_018 + 18 * n) for n in range(300)
    )
    templated = [
        f"{make_numbered_words(200, 290)} {suffix}" for suffix in unique_suffixes
    ]
    groups = run_jaccard_dedup(spark, list(enumerate(near_duplicates + templated)))
    assert len({component for _, _, component in groups}) == 301
    assert sum(compared) < 600


def test_keeps_one_full_row_per_group(spark):
    text = generate_text(3, 200)
    docs_df = documents(
        spark, [(5, text), *[(2, f"{text} x")] * 2, (None, text), (7, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (2, f"{text} x"),
        (7, None),
    ]


def test_empty_input(spark):
    assert not run_jaccard_dedup(spark, [])
