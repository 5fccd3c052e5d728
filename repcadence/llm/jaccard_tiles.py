"""Compare the sets in a bucket, such as pages from one template, without materializing all pairs.

A *bucket* (the ``crowd`` column) contains the sets that share a signature. Any new match must
involve a set outside the bucket's largest group (``is_outsider``), so those sets form the *probe*
side of the join. They are compared with the bucket's members in tiles of bounded size, so each set
is shuffled once per tile instead of once per pair.

The first pass shuffles only a bitmap of each set, in which every shingle flips one bit. Two sets
differ in at least as many shingles as their bitmaps do in bits (Sandes, Teodoro and Melo, 2020),
which prunes nearly all pairs with no false negatives. Where too many candidates remain to emit, a
second pass shuffles the full sets and returns a spanning forest.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.llm.forests import UnionFind
from repcadence.llm.steps import materialize
from repcadence.operators.joins import lookup_join

# Maximum number of sets on each side of a tile. A large set counts once per thousand shingles.
TILE_SETS = 2_048
# Maximum candidates emitted per probe set in a tile. Beyond this, the full sets are shuffled.
WRITTEN_PARTNERS = 4

# Checks whether an overlap meets the similarity threshold, given the two set sizes.
ThresholdPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_MEMBER_COLUMNS = ("crowd", "node", "group", "size", "room")
_BITS_PER_SHINGLE, _MOST_BITS = 4, 1 << 16
_STRIP_ROWS, _SLAB_SHINGLES = 32, 2_048


def _build_bitmap(shingles: Column | str) -> Column:
    """Build a set's bitmap. The length is a power of two so it can be folded to any shorter one."""

    def encode_bitmap(shingles: np.ndarray) -> bytes:
        num_bits = min(
            max(1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length(), 64),
            _MOST_BITS,
        )
        return np.packbits(
            np.bincount(shingles % num_bits, minlength=num_bits) & 1
        ).tobytes()

    @F.arrow_udf("binary")
    def bitmap_udf(sets: pa.Array) -> pa.Array:
        return pa.array(
            (encode_bitmap(shingle_set.values.to_numpy()) for shingle_set in sets),
            pa.binary(),
        )

    return bitmap_udf(shingles)


def _build_join_entries(members: DataFrame) -> DataFrame:
    """Emit one row per set for each join side it belongs to, with ``probes`` marking probe rows.

    At least one set of a matching pair is ``indexed``. Indexed members are therefore compared with
    all probe sets, and the remaining members only with indexed probe sets.
    """

    def make_role(among_indexed: Column | bool, probes: bool) -> Column:
        return F.struct(
            F.lit(among_indexed).alias("among_indexed"), F.lit(probes).alias("probes")
        )

    is_indexed = F.col("indexed")
    is_outsider = F.col("is_outsider")
    roles = F.array(
        make_role(is_indexed, probes=False),
        F.when(is_outsider, make_role(True, probes=True)),
        F.when(is_outsider & is_indexed, make_role(False, probes=True)),
    )
    return members.select(*_MEMBER_COLUMNS, F.inline(F.array_compact(roles)))


def _apply_in_tiles(
    members: DataFrame,
    sets: DataFrame,
    payload: Column,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile's probe and member rows, with each set's ``payload`` added."""
    entries = _build_join_entries(members)
    join_keys = ["crowd", "among_indexed"]
    is_probe = F.col("probes")
    weight = F.greatest(F.col("size") / 1000, F.lit(1))
    chunk_counts = (
        F.ceil(F.sum(F.when(side, weight)) / TILE_SETS)
        for side in (is_probe, ~is_probe)
    )
    grids = materialize(
        entries.groupBy(*join_keys)
        .agg(*chunk_counts)
        .toDF(*join_keys, "down", "across")
        .dropna()
    )

    grid_rows = F.col("down")
    grid_cols = F.col("across")
    other_chunk = F.col("partner")
    other_chunks = F.sequence(
        F.lit(0), F.when(is_probe, grid_cols).otherwise(grid_rows) - 1
    )
    tile_row = F.when(is_probe, F.pmod(F.xxhash64("node"), grid_rows)).otherwise(
        other_chunk
    )
    tile_col = F.when(is_probe, other_chunk).otherwise(
        F.pmod(F.xxhash64("node"), grid_cols)
    )
    payloads = sets.join(members.select("node").distinct(), "node", "left_semi").select(
        "node", payload
    )

    def compare_sides(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        return compare(
            rows.filter(rows["probes"]), rows.filter(pc.invert(rows["probes"]))
        )

    return (
        lookup_join(entries, grids, join_keys, ["node"], "inner")
        .join(payloads.hint("merge"), "node")
        .withColumn("partner", F.explode(other_chunks))
        .withColumn("tile", tile_row * grid_cols + tile_col)
        .drop("down", "across", "partner")
        .groupBy(*join_keys, "tile")
        .applyInArrow(compare_sides, schema)
    )


def _group_by_bitmap_length(sets: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the sets for each bitmap length, along with their bitmaps as rows of 64-bit words."""
    lengths = pc.binary_length(sets["bitmap"]).to_numpy()
    for length in np.unique(lengths):
        same_length_sets = sets.filter(lengths == length)
        words = np.frombuffer(
            b"".join(same_length_sets["bitmap"].to_pylist()), np.uint64
        )
        yield same_length_sets, words.reshape(len(same_length_sets), -1)


def _fold_bitmaps(bitmaps: np.ndarray, words: int) -> np.ndarray:
    """XOR-fold bitmaps down to ``words`` 64-bit words, transposed to one row per word."""
    return np.bitwise_xor.reduce(
        bitmaps.reshape(len(bitmaps), -1, words), axis=1
    ).T.copy()


def _iter_candidate_links(
    probe_rows: pa.Table, members: pa.Table, reached: ThresholdPredicate
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of probe nodes, member nodes and a mask of the pairs that pass all filters."""
    for sides in product(
        _group_by_bitmap_length(probe_rows), _group_by_bitmap_length(members)
    ):
        num_words = min(bitmaps.shape[1] for _, bitmaps in sides)
        probe_bits, member_bits = (
            _fold_bitmaps(bitmaps, num_words) for _, bitmaps in sides
        )
        probe_columns, member_columns = (
            np.array(sets.select(_MEMBER_COLUMNS).columns) for sets, _ in sides
        )
        _, node, group, size, overlap_bound = member_columns
        for start in range(0, probe_columns.shape[1], _STRIP_ROWS):
            batch = np.s_[:, start : start + _STRIP_ROWS, None]
            _, probe_node, probe_group, probe_size, probe_overlap_bound = probe_columns[
                batch
            ]
            is_candidate = (probe_group != group) & reached(
                np.minimum(probe_overlap_bound, overlap_bound), probe_size, size
            )
            if is_candidate.any():
                hamming_distance = np.zeros(is_candidate.shape, np.int32)
                for probe_words, member_words in zip(probe_bits[batch], member_bits):
                    hamming_distance += np.bitwise_count(probe_words ^ member_words)
                max_overlap = (probe_size + size - hamming_distance) // 2
                yield probe_node[:, 0], node, is_candidate & reached(
                    max_overlap, probe_size, size
                )


def find_candidate_pairs(
    members: DataFrame, sets: DataFrame, reached: ThresholdPredicate
) -> DataFrame:
    """Return cross-group node pairs (``a``, ``b``) that pass the bitmap filter.

    The pairs of a bucket (``crowd``) are complete unless one of its rows has ``has_more`` set.
    """

    def filter_candidates(probe_rows: pa.Table, member_rows: pa.Table) -> pa.Table:
        batches = [np.zeros((3, 0), np.int64)]
        for probe_nodes, member_nodes, is_candidate in _iter_candidate_links(
            probe_rows, member_rows, reached
        ):
            probe_idx, member_idx = np.nonzero(is_candidate)
            within_limit = (
                np.arange(len(probe_idx)) - probe_idx.searchsorted(probe_idx)
                < WRITTEN_PARTNERS
            )
            has_more = np.bincount(probe_idx) > WRITTEN_PARTNERS
            probe_idx = probe_idx[within_limit]
            member_idx = member_idx[within_limit]
            batches.append(
                [probe_nodes[probe_idx], member_nodes[member_idx], has_more[probe_idx]]
            )
        a, b, has_more = np.hstack(batches)
        bucket_ids = probe_rows["crowd"].take(np.zeros_like(a))
        return pa.table({"crowd": bucket_ids, "a": a, "b": b, "has_more": has_more > 0})

    schema = "crowd long, a long, b long, has_more boolean"
    return _apply_in_tiles(
        members,
        sets,
        _build_bitmap("shingles").alias("bitmap"),
        filter_candidates,
        schema,
    )


def _intersection_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of shared shingle counts between each left set and each right set."""
    shared_shingles = pa.array(
        np.intersect1d(pc.list_flatten(left_sets), pc.list_flatten(right_sets))
    )

    def iter_incidence_blocks(sets: pa.ChunkedArray) -> Iterator[np.ndarray]:
        col_idx = (
            pc.index_in(pc.list_flatten(sets), shared_shingles).fill_null(-1).to_numpy()
        )
        row_idx = np.repeat(np.arange(len(sets)), pc.list_value_length(sets))
        order = np.argsort(col_idx)
        row_idx, col_idx = row_idx[order], col_idx[order]
        for start in range(0, len(shared_shingles), _SLAB_SHINGLES):
            block_slice = slice(*col_idx.searchsorted([start, start + _SLAB_SHINGLES]))
            block = np.zeros(
                (len(sets), min(len(shared_shingles) - start, _SLAB_SHINGLES)),
                np.float32,
            )
            block[row_idx[block_slice], col_idx[block_slice] - start] = 1
            yield block

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        iter_incidence_blocks(left_sets), iter_incidence_blocks(right_sets)
    ):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def spanning_links(
    members: DataFrame, sets: DataFrame, reached: ThresholdPredicate
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) that connect all groups linked by matching sets."""

    def build_spanning_forest(probe_rows: pa.Table, member_rows: pa.Table) -> pa.Table:
        group_ids = pa.concat_tables([probe_rows, member_rows])["group"]
        groups, group_indices = np.unique(group_ids, return_inverse=True)
        union_find = UnionFind(len(groups))
        if len(probe_rows) and len(member_rows):
            sizes = (
                probe_rows["size"].to_numpy()[:, None],
                member_rows["size"].to_numpy(),
            )
            is_match = reached(
                _intersection_sizes(probe_rows["shingles"], member_rows["shingles"]),
                *sizes,
            )
            union_find.join_where(*np.split(group_indices, [len(probe_rows)]), is_match)
        roots = groups[union_find.root]
        return pa.table({"a": groups, "b": roots}).filter(groups != roots)

    return _apply_in_tiles(
        members, sets, F.col("shingles"), build_spanning_forest, "a long, b long"
    )
