"""Vector compression by product quantisation, using one byte per subvector.

Each subspace has a codebook, trained with k-means in exact integer arithmetic. Nearest-centroid
search follows LAESA (Mico, Oncina and Vidal, 1994). The distances from each subvector to a few
fixed pivots are computed once and stored. In each iteration, they are compared with the centroids'
distances to the same pivots: by the triangle inequality, the difference is a lower bound on the
subvector-to-centroid distance. Centroids are checked in order of that bound, and the search stops
once the bound exceeds the best distance found.

Each iteration scans the stored subvectors once and shuffles only per-partition totals for each
centroid. The data collected and sent to tasks scales with the codebook size, not the vector count.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.llm.steps import materialize, saved_briefly
from repcadence.llm.vectors import is_quantisable, to_integer_matrix

_MAX_BOUNDS_PER_BATCH = 1 << 19
_PIVOT_RADII = 4
# Pivot distances are stored as float32, so bounds are relaxed by more than the rounding error.
_ROUNDING_TOLERANCE = 2.0**-22


@dataclass(frozen=True)
class QuantisationConfig:
    """Product quantisation settings.

    Vectors are split into ``parts`` subvectors. Each subspace has ``entries`` centroids, trained
    for ``rounds`` k-means iterations. Components are multiplied by ``scale`` and floored.

    Each subspace has up to ``pivots`` pivots, derived from the ``pivot_candidates`` vectors with
    the smallest ids. Pivots only prune the search and never change the result.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    pivots: int = 8
    pivot_candidates: int = 256

    def __post_init__(self):
        if min(self.parts, self.scale, self.pivots) < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "parts, scale and pivots must be at least 1, and entries 1 to 256"
            )

    def usable(self, embedding: Column | str) -> Column:
        return is_quantisable(embedding, self.scale, 2**60 // self.parts)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the distance from each subvector to the pivots of its subspace.

    Both inputs are indexed by point, then subspace.
    """
    return np.stack(
        [np.linalg.norm(points - pivot, axis=-1) for pivot in pivots], axis=-1
    )


def _select_pivots(candidates: np.ndarray, num_pivots: int) -> np.ndarray:
    """Place pivots far out along each subspace's principal axes, where distances vary the most."""
    centre = candidates.mean(axis=0)
    offsets = (candidates - centre).transpose(1, 0, 2)
    axes = np.linalg.svd(offsets, full_matrices=False).Vh[:, :num_pivots]
    return centre + _PIVOT_RADII * np.linalg.norm(
        offsets, axis=-1
    ).max() * axes.transpose(1, 0, 2)


def find_nearest_entries(
    points: np.ndarray,
    point_dists: np.ndarray,
    centroids: np.ndarray,
    centroid_dists: np.ndarray,
) -> np.ndarray:
    """Find each point's nearest centroid, pruning the search with pivot distances.

    ``point_dists`` and ``centroid_dists`` hold the distances to the pivots. The result has three
    rows: the nearest centroid's index, its squared distance, and the number of distances computed.

    Ties go to the lowest index, so a centroid whose bound equals the best distance is still checked.
    """
    bounds = np.zeros((len(points), len(centroids)))
    for point_dist, centroid_dist in zip(point_dists.T[:, :, None], centroid_dists.T):
        np.maximum(bounds, np.abs(point_dist - centroid_dist), out=bounds)
    slack = _ROUNDING_TOLERANCE * (
        point_dists.max(axis=1, keepdims=True) + centroid_dists.max()
    )
    bounds = np.maximum(bounds - slack, 0) ** 2

    result = np.zeros((3, len(points)), np.int64)
    nearest, min_sq_dist, num_computed = result
    min_sq_dist[:] = np.iinfo(np.int64).max
    active = np.arange(len(points))
    for candidates in bounds.argsort(axis=1).T:
        active = active[bounds[active, candidates[active]] <= min_sq_dist[active]]
        if not len(active):
            break
        candidate = candidates[active]
        best = min_sq_dist[active]
        diffs = points[active] - centroids[candidate]
        sq_dist = np.einsum("ij,ij->i", diffs, diffs)
        improved = (sq_dist < best) | (sq_dist == best) & (candidate < nearest[active])
        nearest[active[improved]], min_sq_dist[active[improved]] = (
            candidate[improved],
            sq_dist[improved],
        )
        num_computed[active] += 1
    return result


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids (``entries``) and ``pivots``, each shaped (count, subspace, dimension)."""

    settings: QuantisationConfig
    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        """Hash the comma-joined decimal components, ordered by subspace, centroid and dimension."""
        components = self.entries.transpose(1, 0, 2).ravel().tolist()
        return hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()

    def encode(
        self, embeddings: DataFrame, keep: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode new vectors as in ``compress_vectors``, dropping any wider than the codebooks."""
        fits_width = F.size("embedding") <= (self._width if len(self.entries) else -1)
        valid_df = embeddings.where(self.settings.usable("embedding") & fits_width)
        return self._codes(self._located(valid_df, keep))

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code on the original scale. A null code returns null."""

        @F.arrow_udf("array<double>")
        def vectors(codes: pa.Array) -> pa.Array:
            num_subspaces = self.settings.parts
            buffer = b"".join(
                value or bytes(num_subspaces) for value in codes.to_pylist()
            )
            indices = np.frombuffer(buffer, np.uint8).reshape(-1, num_subspaces)
            values = (
                self.entries[indices, np.arange(num_subspaces)].ravel()
                / self.settings.scale
            )
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * self._width
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return vectors(code)

    @property
    def _width(self) -> int:
        return math.prod(self.entries.shape[1:])

    def _points(self, embeddings: pa.Array) -> np.ndarray:
        matrix = to_integer_matrix(embeddings, self.settings.scale, self._width)
        return matrix.reshape(-1, *self.entries.shape[1:])

    def _located(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``kept`` struct, the ``embedding`` and its pivot distances (``to_pivots``)."""

        @F.arrow_udf("array<float>")
        def pivot_distances(embeddings: pa.Array) -> pa.Array:
            dists = _pivot_distances(self._points(embeddings), self.pivots).astype(
                np.float32
            )
            lists = pa.FixedSizeListArray.from_arrays(
                dists.ravel(), math.prod(dists.shape[1:])
            )
            return lists.cast(pa.list_(pa.float32()))

        to_pivots = pivot_distances("embedding").alias("to_pivots")
        return df.select(F.struct(*keep).alias("kept"), "embedding", to_pivots)

    def _assigned(self, points: np.ndarray, to_pivots: pa.Array) -> np.ndarray:
        """Run ``find_nearest_entries`` per subspace, returning three (point, subspace) matrices."""
        point_dists = (
            to_pivots.flatten()
            .to_numpy()
            .reshape(-1, self.settings.parts, len(self.pivots))
        )
        centroid_dists = _pivot_distances(self.entries, self.pivots)
        result = np.empty((3, *points.shape[:2]), np.int64)
        batch_size = _MAX_BOUNDS_PER_BATCH // len(self.entries)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        ):
            for i in range(self.settings.parts):
                result[:, batch, i] = find_nearest_entries(
                    points[batch, i],
                    point_dists[batch, i],
                    self.entries[:, i],
                    centroid_dists[:, i],
                )
        return result

    def _refined(self, indexed_df: DataFrame) -> "Codebooks":
        """Run one k-means iteration, moving each centroid to the floored mean of its subvectors.

        A centroid with an empty cluster is left unchanged.
        """
        num_centroids, num_subspaces, subspace_dim = self.entries.shape
        shape = num_centroids, num_subspaces, subspace_dim + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                points = self._points(batch["embedding"])
                nearest = self._assigned(points, batch["to_pivots"])[0]
                points_with_count = np.insert(points, subspace_dim, 1, axis=2)
                np.add.at(
                    totals, (nearest, np.arange(num_subspaces)), points_with_count
                )
            indices = np.flatnonzero(totals)
            yield pa.record_batch({"cell": indices, "total": totals.ravel()[indices]})

        partial_sums = indexed_df.drop("kept").mapInArrow(
            sum_partition, "cell long, total long"
        )
        indices, values = partial_sums.groupBy("cell").sum("total").toArrow().columns
        totals = np.zeros(shape, np.int64)
        totals.flat[indices.to_numpy()] = values.to_numpy()
        sums, counts = np.split(totals, [subspace_dim], axis=2)
        return replace(
            self, entries=np.where(counts, sums // np.maximum(counts, 1), self.entries)
        )

    def _codes(self, indexed_df: DataFrame) -> DataFrame:
        output_cols = ["code", "error", "distances_computed"]

        @F.arrow_udf("code binary, error long, distances_computed long")
        def encode_batch(embeddings: pa.Array, to_pivots: pa.Array) -> pa.Array:
            nearest, errors, num_computed = self._assigned(
                self._points(embeddings), to_pivots
            )
            codes = pa.array(map(bytes, nearest.astype(np.uint8)), pa.binary())
            return pa.StructArray.from_arrays(
                [codes, errors.sum(1), num_computed.sum(1)], output_cols
            )

        keep_cols = [
            name
            for name in indexed_df.schema["kept"].dataType.names
            if name not in output_cols
        ]
        encoded_df = indexed_df.select(
            "kept", encode_batch("embedding", "to_pivots").alias("coded")
        )
        return encoded_df.select(
            *(F.col("kept")[name].alias(name) for name in keep_cols), "coded.*"
        )


def _init_codebooks(df: DataFrame, settings: QuantisationConfig) -> Codebooks:
    """Seed the centroids from the vectors with the smallest ids."""
    max_dim = df.agg(F.max(F.size("embedding"))).first()[0] or 1
    shape = settings.parts, math.ceil(max_dim / settings.parts)
    seeds = df.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding")
    seeds = seeds.limit(max(settings.entries, settings.pivot_candidates)).toArrow()[
        "embedding"
    ]
    points = to_integer_matrix(seeds, settings.scale, math.prod(shape)).reshape(
        -1, *shape
    )
    pivots = _select_pivots(points, settings.pivots) if len(points) else points
    return Codebooks(settings, points[: settings.entries], pivots)


def compress_vectors(
    embeddings: DataFrame,
    settings: QuantisationConfig = QuantisationConfig(),
    keep: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on the ``embedding`` column and return the encoded rows and the codebooks.

    Each output row has the ``keep`` columns, a binary ``code`` with one byte per subvector, the
    squared reconstruction ``error`` on the integer scale, and the number of ``distances_computed``
    after pruning. These three replace ``keep`` columns of the same name. Other columns are ignored.

    A vector is dropped if it is null, has a null or non-finite component, or has a norm so large
    that its error could overflow 63 bits. Vectors are zero-padded to a common length divisible by
    ``settings.parts``. Rows with a null or duplicate ``vec_id`` are included; null ids sort last
    when seeding the codebooks. Ties go to the first centroid. With fewer vectors than centroids,
    the codebooks have one centroid per vector, and empty input produces empty codebooks.
    """
    valid_df = embeddings.where(settings.usable("embedding"))
    codebooks = _init_codebooks(valid_df, settings)
    with saved_briefly(codebooks._located(valid_df, keep)) as indexed_df:
        for _ in range(settings.rounds):
            codebooks = codebooks._refined(indexed_df)
        return materialize(codebooks._codes(indexed_df)), codebooks
