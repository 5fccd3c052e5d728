"""Test that sequence packing is lossless and follows the sum-of-squares bin packing heuristic."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repcadence.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_best_fill_level,
    pack_documents,
)
from repcadence.llm.tokenizing import (
    default_tokenizer_path,
    make_encoder,
    read_vocabulary,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return make_encoder(read_vocabulary(default_tokenizer_path()))


def get_ids_by_group(chunks, group_cols, offset_col):
    """Concatenate each group's token IDs in offset order, asserting that its chunks are contiguous."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        ids = groups[tuple(chunk[name] for name in group_cols)]
        assert (
            chunk[offset_col] == len(ids)
            and len(chunk.token_ids) == 4 * chunk.length > 0
        )
        ids.extend(np.frombuffer(chunk.token_ids, "<u4").tolist())
    return groups


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.text(st.sampled_from(" \n\t's9é.\xa0\x1c") | st.characters(codec="utf-8")))
def test_token_ids_match_tokenizers_library(encode, expected_ids, text):
    assert encode(text).tolist() == expected_ids(text)


def test_special_tokens_and_long_whitespace_match_tokenizers_library(
    encode, expected_ids
):
    special_texts = (
        "a<|endoftext|>b",
        "a  <|endoftext|><|endoftext|> 's<|endoftext|",
        "<|endoftext|>",
    )
    for text in (*special_texts, "a" + "\n" * 1_200_001 + "b", "a" + " " * 128 + "b"):
        assert encode(text).tolist() == expected_ids(text)


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    docs_df = documents(spark, ["a<|endoftext|>b"])
    token_counts = [
        pack_documents(docs_df, special_names=enabled).first().doc_tokens
        for enabled in (True, False)
    ]
    assert token_counts == [4, 10]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 9))
def test_best_fill_level_minimizes_sum_of_squares(open_bin_counts, length):
    bins_by_level = [0, *open_bin_counts, 0]

    def sum_of_squares_after(level):
        updated_counts = [
            n - (i == level) + (i == level + length)
            for i, n in enumerate(bins_by_level)
        ]
        return sum(n * n for n in updated_counts[1:-1])

    candidates = [
        level
        for level in range(10 - length, -1, -1)
        if bins_by_level[level] or not level
    ]
    assert find_best_fill_level(np.array(bins_by_level), length) == min(
        candidates, key=sum_of_squares_after
    )


@pytest.mark.parametrize(
    ("windows", "padding", "needless_cuts"),
    [
        (PackingConfig(), 0.03, 90),
        (PackingConfig(64, 7, 64), 0.05, 0),
        (PackingConfig(64, 7, 4, 16), 0.02, 150),
    ],
)
def test_every_token_is_packed_exactly_once(
    spark, expected_ids, windows, padding, needless_cuts
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, rng.randint(1, 150)) for n in range(600)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    chunks = pack_documents(documents(spark, rows), windows=windows).collect()

    rebuilt = get_ids_by_group(chunks, ("doc_id", "doc_tokens", "doc_number"), "start")
    expected = [
        (doc_id, (*expected_ids(text), windows.end_id)) for doc_id, text in rows
    ]
    assert Counter((key[0], tuple(ids)) for key, ids in rebuilt.items()) == Counter(
        expected
    )
    assert all(key[1] == len(ids) for key, ids in rebuilt.items())
    fill_levels = [
        len(ids) for ids in get_ids_by_group(chunks, ["sequence_id"], "offset").values()
    ]
    assert (
        max(fill_levels) == windows.size
        and np.mean(fill_levels) >= (1 - padding) * windows.size
    )
    assert (
        len(chunks) - sum(-(-len(ids) // windows.size) for _, ids in expected)
        <= needless_cuts
    )


def test_placement_matches_serial_packer(spark, expected_ids):
    rng, size = random.Random(2), 32
    texts = [generate_text(n, rng.randint(0, 20)) for n in range(300)]

    def sum_of_squares(levels):
        return sum(n * n for level, n in Counter(levels).items() if 0 < level < size)

    bins, levels = [], []
    for doc_id, text in enumerate(texts):
        if remainder := (len(expected_ids(text)) + 1) % size:
            bins, levels = [*bins, ()], [*levels, 0]
            _, _, negated_index = min(
                (
                    sum_of_squares([*levels[:i], level + remainder, *levels[i + 1 :]]),
                    -level,
                    -i,
                )
                for i, level in enumerate(levels)
                if level + remainder <= size
            )
            bins.append((*bins.pop(-negated_index), doc_id))
            levels.append(levels.pop(-negated_index) + remainder)

    actual_bins = defaultdict(tuple)
    docs_df = documents(spark, texts)
    chunks = pack_documents(
        docs_df, windows=PackingConfig(size, 0, size), order="doc_id"
    ).collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        actual_bins[chunk.sequence_id] += (chunk.doc_id,) * (chunk.length < size)
    assert set(actual_bins.values()) | {()} == set(bins) | {()}


def test_sequences_are_assembled_and_padded(spark):
    config = PackingConfig(size=16, end_id=258)
    chunks_df = pack_documents(
        documents(spark, [generate_text(n, n) for n in range(12)]), windows=config
    )
    expected = get_ids_by_group(chunks_df.collect(), ["sequence_id"], "offset")
    for row in assemble_sequences(chunks_df, config).collect():
        ids = expected.pop((row.sequence_id,))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids + [258] * (
            16 - len(ids)
        )
        assert sum(row.piece_lengths) == len(ids)
    assert not expected


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
