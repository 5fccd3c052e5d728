"""Hard negative mining for contrastive training, using exact integer scores.

An anchor's positives are its top-scoring rows with the same label. A hard negative has a different
label and scores slightly below a positive: high enough to be informative, but not so high that it
is likely to be a mislabelled positive.

Anchors and rows are partitioned into blocks, and each task scores a pair of blocks (a tile) by
matrix multiplication in a residue number system. The first pass finds the positives, and the second
finds the top rows in each positive's score window. Tasks emit only their top-k rows, never the full
score matrix. Blocks are hash-partitioned by a unique row number, so frequent labels and duplicates
cannot cause skew. Anchor blocks are processed sequentially, so disk usage stays at about three
copies of the rows regardless of the number of anchors. Total work is O(anchors * rows).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repcadence.llm import residues
from repcadence.llm.steps import materialize, saved_briefly
from repcadence.llm.vectors import is_quantisable, to_integer_matrix
from repcadence.operators.joins import union_all
from repcadence.operators.ranking import top_n_per_group

_SCORE_BATCH_SIZE = 1 << 19
_NO_SCORE = np.iinfo(np.int64).min
# (anchor indices, selected row indices, window number, scores)
Candidates = tuple[np.ndarray, np.ndarray, int, np.ndarray]


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets up to ``positives`` positives, and each positive up to ``negatives`` negatives.
    A negative must score between ``least_percent`` and ``most_percent`` of the positive's score,
    inclusive. Vector components are quantized by multiplying by ``scale`` and rounding down. A
    block holds about ``block_components`` values, which bounds task memory and does not affect the
    result.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_components: int = 1 << 22

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_components) < 1:
            raise ValueError(
                "positives, negatives, scale and block_components must be at least 1"
            )
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive bounds on a negative's score, given the positives' ``scores``."""
        quotient, remainder = np.divmod(scores, 100)
        lower = quotient * self.least_percent - (-remainder * self.least_percent // 100)
        return (
            lower,
            quotient * self.most_percent + remainder * self.most_percent // 100,
        )


class _Tile:
    """A block of anchors paired with a block of rows of the same vector dimension."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, scale: int):
        self.anchors, self.rows = anchors, rows
        dim = rows["width"][0].as_py()
        matrices = [
            to_integer_matrix(table["embedding"], scale, dim)
            for table in (anchors, rows)
        ]
        self._primes = residues.select_primes(*matrices)
        self._left, self._right = (
            residues.to_residues(matrix, self._primes) for matrix in matrices
        )

    def codes(self, column: str) -> list[np.ndarray]:
        """Encode a column of both the anchors and the rows as shared, order-preserving integers."""
        combined = pa.chunked_array(
            [*self.anchors[column].chunks, *self.rows[column].chunks]
        )
        return np.split(
            pc.rank(combined, tiebreaker="dense").to_numpy(), [len(self.anchors)]
        )

    def strips(self) -> list[np.ndarray]:
        """Split the anchor indices into batches whose score matrices fit in the CPU cache."""
        batch_size = max(_SCORE_BATCH_SIZE // len(self.rows), 1)
        num_anchors = len(self.anchors)
        return np.split(
            np.arange(num_anchors), range(batch_size, num_anchors, batch_size)
        )

    def scores(self, batch: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        return residues.inner_products(
            self._left[:, batch], self._right[:, rows], self._primes
        )


def _top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row indices, column indices, values) of each row's top ``k`` scores within ``mask``.

    Ties go to the lowest column index.
    """
    remaining = np.where(mask, scores, _NO_SCORE)
    for _ in range(min(k, remaining.shape[1])):
        col_idx = remaining.argmax(axis=1)
        row_idx = np.flatnonzero(
            remaining[np.arange(len(remaining)), col_idx] > _NO_SCORE
        )
        yield row_idx, col_idx[row_idx], scores[row_idx, col_idx[row_idx]]
        remaining[row_idx, col_idx[row_idx]] = _NO_SCORE


def _select_positives(tile: _Tile, mining: MiningConfig) -> Iterator[Candidates]:
    """Yield each anchor's top-scoring rows with the same label.

    Both blocks are sorted by label, so a batch is scored only against rows in its label range.
    """
    (anchor_label, row_label), (anchor_id, row_id) = tile.codes("label"), tile.codes(
        "vec_id"
    )
    for batch in tile.strips():
        batch_labels = anchor_label[batch]
        row_range = slice(
            row_label.searchsorted(batch_labels[0]),
            row_label.searchsorted(batch_labels[-1], "right"),
        )
        mask = (batch_labels[:, None] == row_label[row_range]) & (
            anchor_id[batch, None] != row_id[row_range]
        )
        for row_idx, col_idx, scores in _top_k(
            tile.scores(batch, row_range), mask, mining.positives
        ):
            yield batch[row_idx], col_idx + row_range.start, 0, scores


def _select_negatives(tile: _Tile, mining: MiningConfig) -> Iterator[Candidates]:
    anchor_label, row_label = tile.codes("label")
    positive_scores = tile.anchors["positive_scores"]
    has_window = (
        np.arange(mining.positives)
        < pc.list_value_length(positive_scores).to_numpy()[:, None]
    )
    lower = np.ones(has_window.shape, np.int64)
    upper = np.zeros(has_window.shape, np.int64)
    lower[has_window], upper[has_window] = mining.window(
        pc.list_flatten(positive_scores).to_numpy()
    )
    for batch in tile.strips():
        scores = tile.scores(batch)
        label_differs = anchor_label[batch, None] != row_label
        for window in range(mining.positives):
            min_score = lower[batch, window, None]
            max_score = upper[batch, window, None]
            mask = label_differs & (scores >= min_score) & (scores <= max_score)
            for row_idx, col_idx, top_scores in _top_k(scores, mask, mining.negatives):
                yield batch[row_idx], col_idx, window + 1, top_scores


class _SearchPass(NamedTuple):
    """A per-tile candidate selector (``pick``) and the row sort order it requires."""

    pick: Callable[[_Tile, MiningConfig], Iterator[Candidates]]
    row_order: tuple[str, ...]


_POSITIVE_PASS = _SearchPass(_select_positives, ("label", "vec_id"))
_NEGATIVE_PASS = _SearchPass(_select_negatives, ("vec_id",))


def _filter_valid_vectors(vectors: DataFrame, mining: MiningConfig) -> DataFrame:
    """Drop invalid rows, then add a unique row ``number`` and the vector dimension (``width``)."""
    is_valid = is_quantisable("embedding", mining.scale, residues.MAX_INNER_PRODUCT)
    rows = vectors.select("vec_id", "label", "embedding").dropna().where(is_valid)
    row_id = F.monotonically_increasing_id()
    return rows.withColumns({"width": F.size("embedding"), "number": row_id})


def _estimate_num_blocks(vectors: DataFrame, mining: MiningConfig) -> int:
    """Estimate the number of blocks needed to hold the vectors.

    Each vector counts as at least 64 components, since its candidates also use memory.
    """
    num_components = vectors.agg(F.sum(F.greatest("width", F.lit(64)))).first()[0] or 1
    return math.ceil(num_components / mining.block_components)


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("number"), F.lit(num_blocks)).cast("int")


def _search_tiles(
    anchors: DataFrame,
    rows: DataFrame,
    num_blocks: int,
    search_pass: _SearchPass,
    mining: MiningConfig,
) -> DataFrame:
    """Return every tile's candidates as ``anchor``, ``window``, ``score`` and ``vec_id``."""
    base_schema = StructType.fromDDL("anchor long, window int, score long")
    schema = StructType([*base_schema, rows.schema["vec_id"]])
    arrow_schema = to_arrow_schema(schema)

    def search_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
        if not (len(tile_anchors) and len(tile_rows)):
            return arrow_schema.empty_table()
        sorted_rows = tile_rows.sort_by(
            [(name, "ascending") for name in search_pass.row_order]
        )
        tile = _Tile(tile_anchors.sort_by("label"), sorted_rows, mining.scale)
        candidates = (
            np.stack(np.broadcast_arrays(*batch))
            for batch in search_pass.pick(tile, mining)
        )
        anchor_idx, row_idx, window, score = np.hstack(
            [np.zeros((4, 0), np.int64), *candidates]
        )
        anchor_numbers = tile.anchors["number"].take(anchor_idx)
        vec_ids = sorted_rows["vec_id"].take(row_idx)
        return pa.table([anchor_numbers, window, score, vec_ids], schema=arrow_schema)

    replicated_anchors = anchors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    partitioned_rows = rows.withColumn("block", _block_id(num_blocks))
    tiles = replicated_anchors.groupBy("width", "block").cogroup(
        partitioned_rows.groupBy("width", "block")
    )
    return tiles.applyInArrow(search_tile, schema)


def _mine_triplets(
    anchors: DataFrame, rows: DataFrame, num_blocks: int, mining: MiningConfig
) -> DataFrame:
    """Mine triplets for one block of anchors against ``num_blocks`` blocks of rows."""

    def search_top_k(queries: DataFrame, search_pass: _SearchPass, k: int) -> DataFrame:
        candidates = _search_tiles(queries, rows, num_blocks, search_pass, mining)
        order_by = [F.desc("score"), "vec_id"]
        return top_n_per_group(candidates, ["anchor", "window"], order_by, k, "rank")

    anchor_ids = anchors.select("number", "vec_id").toDF("anchor", "anchor_id")
    positives = search_top_k(anchors, _POSITIVE_PASS, mining.positives).join(
        anchor_ids, "anchor"
    )
    positives = materialize(
        positives.select(
            "anchor",
            F.col("rank").alias("window"),
            "anchor_id",
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
    )
    scores_desc = F.sort_array(F.collect_list("positive_score"), asc=False)
    positive_scores = (
        positives.groupBy("anchor").agg(scores_desc).toDF("number", "positive_scores")
    )
    negatives = search_top_k(
        anchors.join(positive_scores, "number"), _NEGATIVE_PASS, mining.negatives
    )
    return materialize(
        negatives.join(positives, ["anchor", "window"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
            F.col("window").alias("positive_rank"),
        )
    )


def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (``anchor_id``, ``positive_id``, ``negative_id``) triplets from ``vectors``.

    Both inputs need ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Each
    triplet includes ``positive_score``, ``negative_score``, ``positive_rank`` and the negative's
    ``rank`` for that positive. Ranks start at 1, and ties go to the smaller id.

    A row is dropped if its id, label or vector is null, if any component is null or non-finite, or
    if the vector is so large that a score might exceed 62 bits. Vectors of different dimensions are
    not compared. Rows are not deduplicated, but a row is never a positive for an anchor with the
    same id. A positive with an empty score window (e.g. one scoring below zero) produces no
    triplets. Empty input gives empty output.
    """
    casts = {
        name: F.col(name).cast(vectors.schema[name].dataType)
        for name in ("vec_id", "label")
    }
    with (
        saved_briefly(_filter_valid_vectors(vectors, mining)) as rows,
        saved_briefly(
            _filter_valid_vectors(anchors.withColumns(casts), mining)
        ) as queries,
    ):
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_anchor_blocks = _estimate_num_blocks(queries, mining)
        num_row_blocks = max(_estimate_num_blocks(rows, mining), 4 * parallelism)
        anchor_blocks = (
            queries.where(_block_id(num_anchor_blocks) == i)
            for i in range(num_anchor_blocks)
        )
        return union_all(
            _mine_triplets(block, rows, num_row_blocks, mining)
            for block in anchor_blocks
        )
