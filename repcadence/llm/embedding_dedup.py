"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, STOC 2002).

In each hash table, a vector's bucket is given by the signs of its random projections. Vectors in
the same bucket are compared by exact cosine similarity, one tile (a pair of chunks) at a time, and
are linked if they meet the threshold. A tile emits link counts and a spanning forest rather than
individual pairs, and a pair is counted only in the first table where it collides. The forests are
then merged into connected components. Tables are processed in small batches, so a large input is
never on disk once per table.

Exact duplicates are merged first. To handle skew, vectors near the pivot of an oversized bucket
form a cluster (the ``crowd`` column), whose internal pairs are compared once and then skipped in
every table. Members within half the threshold angle of the centroid form the cluster's core (the
``ball`` column). By the triangle inequality they are all linked, so they are counted without being
compared. Only the non-core members of a cluster need more than linear work.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.llm.forests import UnionFind
from repcadence.llm.steps import materialize, saved_briefly
from repcadence.operators.graphs import connected_components
from repcadence.operators.joins import lookup_join, union_all
from repcadence.session import create_local_df

_BUCKET_KEYS = ["table", "bucket"]
_MOST_BITS = 40
_QUANTIZATION_SCALE = 2**16
# Cluster radius around the pivot, as a multiple of the threshold angle.
_CLUSTER_RADIUS_FACTOR = 1.5
# Split a bucket into this many chunks before increasing the chunk size, to spread it across tasks.
_SMALL_BUCKET_CHUNKS = 3
_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for the LSH cosine similarity search.

    Vectors are linked when their similarity is at least ``threshold``. ``miss_rate`` is the false
    negative rate for a pair exactly at the threshold.

    The number of hash bits grows with the input so that buckets hold about ``bucket_rows`` vectors,
    and the number of tables is chosen to meet the miss rate. Buckets larger than ``tile_rows`` are
    split into chunks of up to ``most_tile_rows``, and each task compares a pair of chunks.
    ``tables_at_once`` is the number of shuffled copies of the vectors that must fit on disk; it
    does not affect the result.
    """

    threshold: float = 0.95
    miss_rate: float = 0.001
    bucket_rows: int = 256
    tile_rows: int = 768
    seed: int = 0
    tables_at_once: int = 3
    most_tile_rows: int = 8_192

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if (
            min(
                self.bucket_rows,
                self.tile_rows,
                self.most_tile_rows,
                self.tables_at_once,
            )
            < 1
        ):
            raise ValueError(
                "the numbers of rows and tables_at_once must be at least 1"
            )

    def bits_and_tables(self, num_vectors: int) -> tuple[int, int]:
        bits = min(max((num_vectors // self.bucket_rows).bit_length(), 4), _MOST_BITS)
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return bits, math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def _max_abs_scale(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert same-dimension vectors to float64 and divide each by its maximum absolute value."""
    values = pc.list_flatten(embeddings).to_numpy(zero_copy_only=False)
    vectors = values.astype(np.float64).reshape(len(embeddings), -1)
    return vectors / np.abs(vectors).max(axis=1, keepdims=True)


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _max_abs_scale(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_dimension(embeddings: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    return (np.flatnonzero(dims == dim) for dim in np.unique(dims))


@dataclass
class _Hyperplanes:
    """Random hyperplanes for all hash tables, generated lazily for each vector dimension."""

    bits: int
    tables: int
    seed: int
    _normals: dict[int, np.ndarray] = field(default_factory=dict)

    def buckets(
        self, vectors: pa.Array | pa.ChunkedArray, tables: int
    ) -> Iterator[np.ndarray]:
        """Yield the bucket ids of same-dimension vectors for each of the first ``tables`` tables.

        Vectors and normals are both quantized to integers. Their dot products are then exact in
        any summation order, so every task computes the same signs for a vector.
        """
        quantized = np.rint(_max_abs_scale(vectors) * _QUANTIZATION_SCALE)
        dim = quantized.shape[1]
        if dim not in self._normals:
            samples = np.random.RandomState(self.seed).randn(
                self.tables, dim, self.bits
            )
            self._normals[dim] = np.rint(samples * _QUANTIZATION_SCALE)
        for normals in self._normals[dim][:tables]:
            yield (quantized @ normals > 0) @ (1 << np.arange(self.bits)) + (
                dim << _MOST_BITS
            )


def _buckets(embedding: Column, planes: _Hyperplanes) -> Column:
    """Return the vector's bucket id in each table. Different dimensions never share a bucket."""

    @F.arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        tables = planes.tables
        buckets = np.empty((len(embeddings), tables), np.int64)
        for rows in _group_by_dimension(embeddings):
            buckets[rows] = np.column_stack(
                list(planes.buckets(embeddings.take(rows), tables))
            )
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), tables).cast(
            pa.list_(pa.int64())
        )

    return hash_embeddings(embedding)


def _cosine_similarity(embedding: Column, other: Column) -> Column:
    @F.arrow_udf("double")
    def compute_cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = np.empty(len(left))
        for rows in _group_by_dimension(left):
            scores[rows] = (
                _l2_normalize(left.take(rows)) * _l2_normalize(right.take(rows))
            ).sum(1)
        return pa.array(scores)

    return compute_cosine(embedding, other)


def _explode_buckets(vectors: DataFrame) -> DataFrame:
    return vectors.select("*", F.posexplode("buckets").alias(*_BUCKET_KEYS))


def _flag_near_centroid(
    members: DataFrame, centroids: DataFrame, angle: float, key_rows: DataFrame
) -> DataFrame:
    """Set ``is_near`` for each ``node`` within ``angle`` of its cluster's ``centre``."""
    joined = lookup_join(
        members,
        centroids,
        ["crowd"],
        ["node"],
        "inner",
        key_rows=key_rows,
        may_broadcast=False,
    )
    is_near = (
        _cosine_similarity(F.col("embedding"), F.col("centre"))
        >= math.cos(angle) + 1e-12
    )
    return joined.select("node", "crowd", is_near.alias("is_near"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``centre`` as the sum of its max-abs-scaled vectors."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding")).alias(
        "largest"
    )
    components = members.select("crowd", "embedding", max_abs).select(
        "crowd", "largest", F.posexplode("embedding").alias("position", "component")
    )
    return (
        components.groupBy("crowd", "position")
        .agg(F.sum(F.col("component") / F.col("largest")).alias("total"))
        .groupBy("crowd")
        .agg(
            F.array_sort(F.collect_list(F.struct("position", "total")))["total"].alias(
                "centre"
            )
        )
    )


def _cluster_skewed_buckets(
    vectors: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Assign each ``node`` near the pivot of an oversized bucket to a cluster (``crowd``).

    ``ball`` is the cluster id for core members and null otherwise.

    Pivots are chosen by minimum hash, and each node picks its nearby pivot with the minimum hash,
    so near-duplicates agree on a pivot even when spread over several buckets. A few nodes never
    share a bucket with that pivot, so a second pass adds each bucket's largest cluster as a
    candidate.
    """
    entries = _explode_buckets(vectors).select("node", *_BUCKET_KEYS)
    skewed_buckets = materialize(
        entries.groupBy(*_BUCKET_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.min_by("node", F.xxhash64("node")).alias("crowd"),
        )
        .where(F.col("rows") > search.tile_rows)
    )
    if skewed_buckets.isEmpty():
        return create_local_df(
            vectors.sparkSession, [], "node long, crowd long, ball long"
        )

    embeddings = vectors.select("node", "embedding")
    angle = math.acos(search.threshold)
    pivots = materialize(
        embeddings.toDF("crowd", "centre").join(skewed_buckets, "crowd", "left_semi")
    )

    def assign_clusters(bucket_pivots: DataFrame) -> DataFrame:
        pairs = lookup_join(
            entries, bucket_pivots, _BUCKET_KEYS, ["node"], "inner"
        ).select("node", "crowd")
        pairs = materialize(pairs.distinct())
        candidates = pairs.join(embeddings.hint("merge"), "node")
        return materialize(
            _flag_near_centroid(
                candidates,
                pivots,
                min(_CLUSTER_RADIUS_FACTOR * angle, math.pi / 3),
                pairs[["crowd"]],
            )
            .where("is_near")
            .groupBy("node")
            .agg(F.min_by("crowd", F.xxhash64("crowd")).alias("crowd"))
        )

    cluster_sizes = (
        entries.join(assign_clusters(skewed_buckets), "node")
        .groupBy(*_BUCKET_KEYS, "crowd")
        .count()
    )
    largest_clusters = (
        cluster_sizes.where(F.col("count") > 1)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.max_by("crowd", "count"))
    )
    assignments = assign_clusters(
        materialize(skewed_buckets.drop("rows").union(largest_clusters))
    )
    with saved_briefly(assignments.join(embeddings.hint("merge"), "node")) as members:
        flagged = _flag_near_centroid(
            members,
            materialize(_compute_centroids(members)),
            angle / 2,
            assignments[["crowd"]],
        )
        core_id = F.when(F.col("is_near"), F.col("crowd")).alias("ball")
        return materialize(flagged.select("node", "crowd", core_id))


@contextmanager
def _deduplicate_vectors(
    rows: DataFrame, planes: _Hyperplanes, search: CosineSearchConfig
) -> Iterator[DataFrame]:
    """Yield one ``node`` per ``digest``, with its ``copies``, ``buckets``, cluster and core."""
    deduplicated = rows.groupBy("digest").agg(
        F.any_value("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    hashed = deduplicated.withColumn("buckets", _buckets(F.col("embedding"), planes))
    with ExitStack() as stack:
        with saved_briefly(
            hashed.withColumn("node", F.monotonically_increasing_id())
        ) as nodes:
            clustered = nodes.join(
                _cluster_skewed_buckets(nodes, search), "node", "left"
            )
            vectors = stack.enter_context(saved_briefly(clustered))
        yield vectors


def _crowded(entries: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Compute chunk counts for each oversized bucket.

    ``inner`` is the count for the bucket's ``largest`` core and ``outer`` for the remaining rows.
    """

    def num_chunks(rows: Column) -> Column:
        min_chunks = F.least(
            F.ceil(rows / search.tile_rows), F.lit(_SMALL_BUCKET_CHUNKS)
        )
        return F.greatest(min_chunks, F.ceil(rows / search.most_tile_rows))

    core_size = F.when(F.col("ball").isNotNull(), F.col("count"))
    max_core_size = coalesce_zero(F.max(core_size))
    return (
        entries.groupBy(*_BUCKET_KEYS, "ball")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("count").alias("rows"),
            F.max_by("ball", core_size).alias("largest"),
            num_chunks(max_core_size).alias("inner"),
            num_chunks(F.sum("count") - max_core_size).alias("outer"),
        )
        .where(F.col("rows") > search.tile_rows)
    )


def _build_tiles(entries: DataFrame, chunk_counts: DataFrame) -> DataFrame:
    """Assign each row to a ``chunk`` and replicate it to that chunk's tiles (``low``, ``high``).

    The last chunks of a bucket are reserved for its largest core and are never paired together.
    """
    num_outer = F.coalesce("outer", F.lit(1))
    num_inner = coalesce_zero(F.col("inner"))
    node_hash = F.xxhash64("node")
    is_inner = F.col("ball") == F.col("largest")
    chunk = F.when(is_inner, num_outer + F.pmod(node_hash, num_inner)).otherwise(
        F.pmod(node_hash, num_outer)
    )
    num_partners = F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
    return (
        lookup_join(entries, chunk_counts, _BUCKET_KEYS, ["node"])
        .where(num_outer > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            *_BUCKET_KEYS,
            F.least(chunk, "partner").alias("low"),
            F.greatest(chunk, "partner").alias("high"),
            chunk.alias("chunk"),
            "node",
            "copies",
            F.coalesce("ball", -1 - F.col("node")).alias("ball"),
            "embedding",
        )
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left indices, right indices, match matrix), excluding same-core pairs."""
    core_id = tile["ball"].to_numpy()
    chunk = tile["chunk"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(chunk == low)
    right = np.flatnonzero(chunk == high)
    vectors = _l2_normalize(tile["embedding"])
    batch_size = _COSINE_BATCH_SIZE // len(tile) + 1
    for batch in (
        left[start : start + batch_size] for start in range(0, len(left), batch_size)
    ):
        candidates = right[right > batch[0]] if low == high else right
        if (core_id[batch] == core_id[batch[0]]).all():
            candidates = candidates[core_id[candidates] != core_id[batch[0]]]
        matches = vectors[batch] @ vectors[candidates].T >= threshold
        matches &= core_id[batch, None] != core_id[candidates]
        if low == high:
            matches &= batch[:, None] < candidates
        if (left_mask := matches.any(axis=1)).any():
            right_mask = matches.any(axis=0)
            yield batch[left_mask], candidates[right_mask], matches[left_mask].compress(
                right_mask, axis=1
            )


def _compared(tiles: DataFrame, planes: _Hyperplanes, threshold: float) -> DataFrame:
    """Return the new ``links`` count and union-find ``root`` of each linked ``node`` per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("ball", "ascending"), ("node", "ascending")])
        node = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        forest = UnionFind(len(tile))
        previous_buckets = None
        for left, right, matches in _find_similar_pairs(tile, threshold):
            if previous_buckets is None:
                previous_buckets = list(
                    planes.buckets(tile["embedding"], tile["table"][0].as_py())
                )
            for bucket in previous_buckets:
                matches &= bucket[left, None] != bucket[right]
            link_counts[left] += np.einsum("ij,j->i", matches, copies[right])
            link_counts[right] += np.einsum("ij,i->j", matches, copies[left])
            forest.join_where(left, right, matches)
        return pa.table(
            {"node": node, "links": link_counts, "root": node[forest.root]}
        ).filter(link_counts > 0)

    grouped = tiles.groupBy(*_BUCKET_KEYS, "low", "high")
    return grouped.applyInArrow(compare_tile, "node long, links long, root long")


def _compute_links(
    vectors: DataFrame, planes: _Hyperplanes, search: CosineSearchConfig
) -> DataFrame:
    """Return partial ``links`` counts to sum per ``node``, each with a connected ``root``."""
    members = vectors.select(
        "node", "copies", F.coalesce("ball", -1 - F.col("node")).alias("ball")
    )
    cliques = members.groupBy("ball").agg(
        (F.sum("copies") - 1).alias("links"), F.min("node").alias("root")
    )
    cliques = materialize(cliques.where(F.col("links") > 0))
    clique_links = lookup_join(members, cliques, ["ball"], ["node"], "inner")
    link_dfs = [clique_links.select("node", "links", "root")]

    bucket_columns = {"table": F.lit(0), "bucket": F.col("crowd")}
    clustered = vectors.dropna(subset="crowd").withColumns(bucket_columns)
    if not clustered.isEmpty():
        tiles = _build_tiles(clustered, materialize(_crowded(clustered, search)))
        link_dfs.append(materialize(_compared(tiles, planes, search.threshold)))

    # All pairs within a cluster are now counted, so treat the whole cluster as a core to skip them.
    entries = _explode_buckets(vectors).withColumn("ball", F.col("crowd"))
    chunk_counts = materialize(_crowded(entries, search))
    for first_table in range(0, planes.tables, search.tables_at_once):
        in_batch = F.col("table").between(
            first_table, first_table + search.tables_at_once - 1
        )
        tiles = _build_tiles(entries.where(in_batch), chunk_counts.where(in_batch))
        link_dfs.append(materialize(_compared(tiles, planes, search.threshold)))
    return union_all(link_dfs)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's ``vec_id``, ``n_links`` (its number of near-duplicates), ``component_id`` and
    ``kept``. The component id is the smallest id in the component, and the row with that id is
    marked as kept. It is null only if every member's id is null.

    The threshold is inclusive, and duplicate rows are linked to each other. An ``embedding`` that
    is null, empty, all zeros, or contains a null or non-finite value is never linked, and neither
    are vectors of different dimensions. Other columns are ignored. Empty input gives empty output.
    """
    embedding = F.col("embedding")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid &= F.exists(embedding, lambda x: x != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), embedding).alias(salt) for salt in ("high", "low"))
    )
    rows = embeddings.select(
        "vec_id", embedding, F.when(is_valid, digest).alias("digest")
    )
    valid_rows = rows.dropna(subset="digest")

    planes = _Hyperplanes(*search.bits_and_tables(embeddings.count()), search.seed)
    with _deduplicate_vectors(valid_rows, planes, search) as vectors:
        links = _compute_links(vectors, planes, search)
        linked_nodes = materialize(
            links.groupBy("node")
            .agg(F.sum("links").alias("n_links"))
            .join(vectors.select("node", "digest", "first_id"), "node")
            .join(connected_components(links.select("node", "root")), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )

    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = lookup_join(linked_nodes, component_ids, ["component"], ["node"])
    row_components = lookup_join(
        valid_rows.drop("embedding"), node_components, ["digest"], ["vec_id"]
    )
    all_rows = row_components.unionByName(
        rows.where(F.isnull("digest")).select("vec_id"), True
    )
    component_id = F.coalesce("component_id", "vec_id")
    return all_rows.select(
        "vec_id",
        coalesce_zero(F.col("n_links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
