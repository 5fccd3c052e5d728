"""Exact Jaccard self-join on word shingles, using prefix filtering on shingle combinations.

Shingles are sorted by ascending document frequency and assigned to frequency classes. Early in that
order, two similar sets must share one shingle of the rarest class, two of the next class, or three
of the one after (Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016). Each
set's prefix is extended until this is guaranteed, its single shingles and combinations are indexed
as *signatures*, and sets that share a signature are verified.

The output is the connected components, so pairs already known to be connected are not compared.
Identical sets are deduplicated first. The sets of each signature are then compared with the most
central one, which connects a cluster of near duplicates in linear time. Finally, signatures that
still span multiple components are compared in tiles, each emitting at most a few pairs per set.
Shingles are identified by a 64-bit hash.
"""

import operator
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repcadence.llm import jaccard_tiles, tallies
from repcadence.llm.blocks import apply_in_blocks
from repcadence.llm.steps import with_dedup_key, materialize, saved_briefly
from repcadence.llm.varints import sizes_to_offsets
from repcadence.llm.words import combine_hashes, hash_and_count_words
from repcadence.operators.graphs import connected_components
from repcadence.operators.joins import lookup_join

Counts = TypeVar("Counts", Column, np.ndarray)

_PROFILE_SCHEMA = """
    n_shingles long, set_digest binary, shingles array<long>,
    signatures array<struct<signature: long, room: long>>
"""


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings. Documents match if their Jaccard similarity is at least ``percent`` percent.

    A shingle's frequency class starts at 1 and increases at each document frequency in
    ``class_bounds``. The bounds affect performance only, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_bounds: tuple[int, ...] = (32, 1024)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingles. Short texts are padded to one shingle."""
        word_hashes, word_counts = hash_and_count_words(texts)
        padded = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), self.shingle_words), 0
        )
        window_hashes = combine_hashes(
            sliding_window_view(padded, self.shingle_words).T
        )
        starts = sizes_to_offsets(word_counts + self.shingle_words)[:-1]
        ends = starts + np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        return [
            _sorted_unique(window_hashes[start:end]) for start, end in zip(starts, ends)
        ]

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-self.percent * size // 100)

    def reached(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signatures(self, shingles: np.ndarray, doc_freqs: np.ndarray) -> dict[int, int]:
        """Map each signature to its overlap upper bound (the ``room`` field).

        The bound applies to any set that shares no earlier signature. Whenever a shingle completes
        a combination that the other set lacks, one more shingle must be missing from that set. The
        prefix ends once the bound falls below the minimum overlap. Combinations are formed within
        hash partitions of a class. The partition count scales with the smaller set of a pair, so
        long texts produce no more combinations per shingle than short ones.
        """
        min_overlap = self.least_overlap(len(shingles))
        order = np.argsort(doc_freqs, kind="stable")[np.count_nonzero(doc_freqs < 2) :]
        freq_classes = 1 + np.searchsorted(
            self.class_bounds, doc_freqs[order], side="right"
        )
        shared_shingles = list(
            zip(shingles[order].view(np.int64).tolist(), freq_classes.tolist())
        )
        # Limit the partition count so shingles that complete no combination cannot form a match.
        shingles_per_partition = (len(self.class_bounds) + 1) ** 2
        overlap_bounds = {}
        for size_level in range(
            min_overlap.bit_length() - 1, len(shingles).bit_length()
        ):
            num_partitions = (
                self.least_overlap(1 << size_level) // shingles_per_partition
            )
            partitions = defaultdict(list)
            max_overlap = len(shared_shingles)
            for shingle, freq_class in shared_shingles:
                if max_overlap < min_overlap:
                    break
                num_preceding = freq_class - 1 if num_partitions else 0
                preceding = (
                    partitions[freq_class, shingle % num_partitions]
                    if num_preceding
                    else []
                )
                for combination in combinations(preceding, num_preceding):
                    signature = reduce(operator.xor, combination, shingle)
                    overlap_bounds[signature] = max(
                        max_overlap, overlap_bounds.get(signature, 0)
                    )
                max_overlap -= len(preceding) >= num_preceding
                preceding.append(shingle)
        return overlap_bounds


def _build_shingle_profiles(
    blocks: DataFrame, parts: int, similarity: JaccardConfig
) -> DataFrame:
    """Compute each row's ``n_shingles``, plus ``set_digest`` if it shares enough shingles to match.

    Within a block, only the first row with each digest carries ``shingles`` and ``signatures``.
    """
    # Count shingles by hash prefix. A collision only overestimates a document frequency.
    unused_bits = max(60 - (parts * tallies.BLOCK_BYTES).bit_length(), 0)
    profile_schema = StructType.fromDDL(_PROFILE_SCHEMA)
    arrow_schema = to_arrow_schema(profile_schema)

    def get_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
        return similarity.shingles(rows["text"])

    def get_hash_prefixes(sets: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(sets)[:, None] >> unused_bits

    def count_shingles(rows: pa.Table) -> pa.Table:
        return tallies.count_keys(get_hash_prefixes(get_shingle_sets(rows)), parts)

    def build_profiles(rows: pa.Table, get_totals: Callable) -> pa.Table:
        sets = get_shingle_sets(rows)
        freqs_by_set = np.split(
            get_totals(0, get_hash_prefixes(sets))[:, 0],
            np.cumsum([len(shingles) for shingles in sets]),
        )
        profiles, seen_digests = [], set()
        for shingles, doc_freqs in zip(sets, freqs_by_set):
            row = {"n_shingles": len(shingles)}
            if (
                np.count_nonzero(doc_freqs)
                >= similarity.least_overlap(len(shingles))
                > 0
            ):
                row["set_digest"] = xxhash.xxh3_128_digest(shingles)
                if row["set_digest"] not in seen_digests:
                    seen_digests.add(row["set_digest"])
                    row["shingles"] = shingles.view(np.int64)
                    row["signatures"] = list(
                        similarity.signatures(shingles, doc_freqs).items()
                    )
            profiles.append(row)
        return pa.Table.from_pylist(profiles, arrow_schema).append_column(
            "key", rows["key"]
        )

    partial_counts = tallies.map_blocks(
        blocks.select("text"), count_shingles, tallies.PARCELS
    )
    shared_counts = tallies.ShardedCounts(
        materialize(tallies.merge_shard_totals(partial_counts, parts, least=2)), parts
    )
    schema = StructType([*profile_schema, blocks.schema["key"]])
    return tallies.lookup_totals(
        blocks,
        [shared_counts],
        lambda rows: [get_hash_prefixes(get_shingle_sets(rows))],
        build_profiles,
        schema,
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose sets meet the similarity threshold."""
    pairs = materialize(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    joined = pairs
    for side, other_side in ("ab", "ba"):
        shingles = sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")
        )
        joined = lookup_join(
            joined,
            shingles,
            [side],
            [other_side],
            key_rows=pairs.select(side),
            may_broadcast=False,
        )
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    is_match = similarity.reached(overlap, F.size("of_a"), F.size("of_b"))
    return materialize(joined.where(is_match).select("a", "b"))


def _can_reach_threshold(
    member: Column, other: Column, similarity: JaccardConfig
) -> Column:
    return similarity.reached(
        F.least(member["room"], other["room"]), member["size"], other["size"]
    )


def _build_postings(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Pair the most central set (``hub``) of each ``signature`` with every other ``member``.

    The smaller set of a matching pair is always ``indexed`` under their first common signature,
    meaning its overlap bound allows a match with a set of its own size. Members whose bound is too
    low to match any indexed set are dropped.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("room")
    member = F.struct(
        (max_overlap / size).alias("centrality"),
        "node",
        size.alias("size"),
        max_overlap,
        similarity.reached(max_overlap, size, size).alias("indexed"),
    )
    members = sets.select("node", size, F.inline("signatures"))
    members = members.select("signature", member.alias("member"))
    member = F.col("member")
    hubs = members.groupBy("signature").agg(
        F.max(member).alias("hub"),
        F.min(F.when(member["indexed"], member["size"])).alias("smallest"),
        F.count("*").alias("members"),
    )
    hubs = materialize(
        hubs.where((F.col("members") > 1) & F.col("smallest").isNotNull())
    )
    is_candidate = similarity.reached(member["room"], member["size"], F.col("smallest"))
    is_candidate &= member["node"] != F.col("hub.node")
    return lookup_join(
        members, hubs, ["signature"], ["member"], "inner", where=is_candidate
    )


def _find_cross_group_members(
    members: DataFrame, groups: DataFrame
) -> DataFrame | None:
    """Return the members of buckets that span multiple groups, with their ``group``, or ``None``.

    A bucket (the ``crowd`` column) contains the sets that share a signature. Buckets with identical
    members, such as those produced by one shared passage, are deduplicated.
    """
    group = F.coalesce("component", "node")
    members = members.join(groups, "node", "left").withColumn("group", group)
    buckets = materialize(
        members.groupBy("crowd", "group")
        .agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("digest"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("sets", "group"))["group"].alias("largest"),
            F.bit_xor("digest").alias("digest"),
            F.count("*").alias("groups"),
        )
        .where(F.col("groups") > 1)
    )
    if buckets.isEmpty():
        return None
    member_columns = "size", "room", "indexed", "group", "is_outsider"
    return materialize(
        lookup_join(members, buckets, ["crowd"], ["node"], "inner")
        .withColumn("is_outsider", F.col("group") != F.col("largest"))
        .groupBy(F.col("digest").alias("crowd"), "node")
        .agg(*(F.max(name).alias(name) for name in member_columns))
    )


def _find_connected_components(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return the ``component`` of each ``node`` that matches at least one other node."""

    def merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
        return groups if edges.isEmpty() else connected_components(groups.union(edges))

    with saved_briefly(_build_postings(sets, similarity)) as postings:
        hub_pairs = postings.where(
            _can_reach_threshold(F.col("hub"), F.col("member"), similarity)
        )
        edges = _verified(
            hub_pairs.select("hub.node", "member.node").toDF("a", "b"), sets, similarity
        )
        groups = connected_components(edges)
        bucket_postings = postings.where(F.col("members") > 2).withColumnRenamed(
            "signature", "crowd"
        )
        if (
            members := _find_cross_group_members(
                bucket_postings.select("crowd", "member.*"), groups
            )
        ) is None:
            return groups

    pairs = materialize(
        jaccard_tiles.find_candidate_pairs(members, sets, similarity.reached)
    )
    ordered_pairs = pairs.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b")
    groups = merge_components(groups, _verified(ordered_pairs, sets, similarity))
    truncated_buckets = materialize(pairs.where("has_more").select("crowd").distinct())
    if truncated_buckets.isEmpty():
        return groups
    members = _find_cross_group_members(
        lookup_join(members, truncated_buckets, ["crowd"], ["node"], "inner"), groups
    )
    if members is None:
        return groups
    return merge_components(
        groups,
        materialize(jaccard_tiles.spanning_links(members, sets, similarity.reached)),
    )


def _assign_representatives(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (the smallest key in its group)."""
    texts = with_dedup_key(docs).select("key", "row.text")
    return apply_in_blocks(
        texts, partial(_assign_representatives_from_blocks, similarity=similarity)
    )


def _assign_representatives_from_blocks(
    blocks: DataFrame, parts: int, similarity: JaccardConfig
) -> DataFrame:
    node_id = F.monotonically_increasing_id()
    profiles_with_ids = _build_shingle_profiles(blocks, parts, similarity).withColumn(
        "node", node_id
    )
    with saved_briefly(profiles_with_ids) as profiles:
        full_profiles = profiles.where(F.col("shingles").isNotNull()).drop("key")
        with saved_briefly(full_profiles.dropDuplicates(["set_digest"])) as sets:
            groups = sets.join(
                _find_connected_components(sets, similarity), "node", "left"
            )
            groups = groups.select(
                "set_digest", F.coalesce("component", "node").alias("group")
            )
            min_keys = profiles.groupBy("set_digest").agg(F.min("key").alias("first"))
            groups = materialize(groups.join(min_keys, "set_digest"))
        representatives = groups.groupBy("group").agg(F.min("first").alias("leader"))
        representatives = lookup_join(
            groups, representatives, ["group"], ["set_digest"]
        )
        rows = profiles.select("key", "n_shingles", "set_digest")
        singletons = rows.where(F.col("set_digest").isNull()).withColumn(
            "leader", F.col("key")
        )
        assigned = lookup_join(
            rows.dropna(subset="set_digest"), representatives, ["set_digest"], ["key"]
        )
        return materialize(
            assigned.select(*singletons.columns).union(singletons).drop("set_digest")
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Texts that are null or contain no words have no shingles and match nothing. Duplicate rows are
    all returned. Rows with a null id match normally, and ``component_id`` is null only if no member
    has an id. The threshold is inclusive, and texts are never truncated. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    component_id = F.col("leader.doc_id").alias("component_id")
    return _assign_representatives(docs, similarity).select(
        "key.doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` from each near-duplicate group.

    Texts without words are all kept. Identical rows are deduplicated, and ties between different
    rows with the same id are broken by a content hash.
    """
    representative_keys = (
        _assign_representatives(docs, similarity)
        .where(F.col("key") == F.col("leader"))
        .select("key")
    )
    distinct_docs = with_dedup_key(docs).dropDuplicates(["key"])
    return distinct_docs.join(
        representative_keys.distinct(), "key", "left_semi"
    ).select("row.*")
