"""Tests for encoding, merging and looking up sharded counts."""

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from repcadence.llm import tallies, varints
from repcadence.llm.blocks import apply_in_blocks
from repcadence.llm.tallies import PARCELS
from repcadence.llm.words import hash_and_count_words
from tests.comparing import to_sorted_tuples
from tests.llm.samples import split_lowercase_words

UINT64_VALUES = st.integers(0, 2**64 - 1) | st.sampled_from(
    [0, 1, 127, 128, 2**14, 2**63]
)


@settings(deadline=None)
@given(st.lists(st.lists(UINT64_VALUES)))
def test_varint_encoding_round_trips(groups):
    values = np.array([value for group in groups for value in group], np.uint64)
    encoded = varints.encode(
        values, np.array([len(group) for group in groups], np.int64)
    )
    assert [
        varints.decode(encoded[i : i + 1]).tolist() for i in range(len(groups))
    ] == groups


@settings(deadline=None)
@given(st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES), min_size=1), st.integers(1, 5))
def test_count_keys_returns_one_count_per_distinct_key(keys, num_shards):
    packed_counts = tallies.count_keys(np.array(keys * 2, np.uint64), num_shards)
    actual = zip(
        map(tuple, tallies.keys_of(packed_counts).tolist()),
        tallies.decode_amounts(packed_counts)[:, 0],
    )
    assert sorted(actual) == sorted(Counter(keys * 2).items())


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*" \n\vaAé\0\x1c", "b" * 7])).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, word_counts = hash_and_count_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert word_counts.tolist() == [len(split_lowercase_words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@pytest.mark.parametrize("most_direct", [9, 2], ids=["directly", "through relays"])
def test_lookup_totals_returns_key_count_for_every_row(spark, monkeypatch, most_direct):
    monkeypatch.setattr(tallies, "MOST_DIRECT_SHARDS", most_direct)

    def get_keys(block):
        return block["value"].to_numpy().astype(np.uint64)[:, None]

    def build_result(block, get_totals):
        return pa.table(
            {
                "value": block["value"],
                "n": get_totals(0, get_keys(block))[:, 0].view(np.int64),
            }
        )

    value_col = F.floor(F.sqrt("id")).alias("value")
    df = spark.range(0, 100, 1, 3).select((F.col("id") % 4).alias("block"), value_col)
    packed_counts = tallies.map_blocks(
        df, lambda b: tallies.count_keys(get_keys(b), 9), tallies.PARCELS, 64
    )
    counts = tallies.ShardedCounts(
        tallies.merge_shard_totals(packed_counts, 9, least=4), 9
    )
    result_df = tallies.lookup_totals(
        df, [counts], lambda b: [get_keys(b)], build_result, "value long, n long"
    )
    expected = {(root, (2 * root + 1) * (root > 1)): 2 * root + 1 for root in range(10)}
    assert Counter(map(tuple, result_df.collect())) == expected


def test_relays_limit_per_task_fan_in_for_hot_key(spark, monkeypatch):
    original_keys_of = tallies.keys_of

    def decode_keys_with_size_check(packed_counts):
        assert len(packed_counts) <= 36
        return original_keys_of(packed_counts)

    def get_keys(block):
        return np.zeros((len(block), 1), np.uint64)

    def build_result(block, get_totals):
        return pa.table({"n": get_totals(0, get_keys(block))[:, 0].view(np.int64)})

    def collect_counts():
        packed_counts = tallies.map_blocks(
            df, lambda b: tallies.count_keys(get_keys(b), 100), PARCELS, 1
        )
        counts = tallies.ShardedCounts(
            tallies.merge_shard_totals(packed_counts, 100), 100
        )
        return tallies.lookup_totals(
            df, [counts], lambda b: [get_keys(b)], build_result, "n long"
        ).collect()

    df = spark.range(0, 100, 1, 20).toDF("block")
    monkeypatch.setattr(tallies, "keys_of", decode_keys_with_size_check)
    with pytest.raises(Exception, match="AssertionError"):
        collect_counts()
    monkeypatch.setattr(tallies, "MOST_DIRECT_SHARDS", 10)
    assert collect_counts() == [(100,)] * 100


def test_heavily_duplicated_row_is_processed_once(spark, monkeypatch):
    def add_block_sizes(df, _):
        return df.join(df.groupBy("block").count(), "block").select("key", "count")

    monkeypatch.setattr(tallies, "BLOCK_BYTES", 4_000)
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    texts_df = spark.range(3_000).select(skewed_key, F.lit("8 bytes.").alias("text"))
    result_df = apply_in_blocks(texts_df, add_block_sizes)
    assert to_sorted_tuples(result_df, "key") == to_sorted_tuples(
        texts_df, "key"
    ) and max(to_sorted_tuples(result_df, "count")) < (150,)


def test_task_code_unpickles_without_library_installed(tmp_path):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("repcadence")
            return super().find_class(module, name)

    (tmp_path / "task").write_bytes(cloudpickle.dumps(tallies))
    with (tmp_path / "task").open("rb") as task_file:
        assert RestrictedUnpickler(task_file).load().PARCELS == tallies.PARCELS
