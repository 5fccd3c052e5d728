"""Pack documents into training windows by sum-of-squares bin packing (Csirik et al., JACM 2006).

Each document first fills as many full windows as possible. The remainder is placed, unsplit, at the
fill level that minimises the sum of squared open-window counts per level. This keeps a few windows
open at many levels, so later documents are likely to fill one exactly.

Each partition is tokenized and packed as an independent stream in a single pass. There is no
shuffle unless an order is requested, and each task keeps only its open windows in memory.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repcadence.functions.numbers import column
from repcadence.llm.tokenizing import (
    default_tokenizer_path,
    make_encoder,
    read_vocabulary,
)

_PIECES_SCHEMA = """
    doc_number long, doc_tokens long, start long, length long, sequence_id long, offset long,
    token_ids binary
"""
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_PER_BATCH = 2_000


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing windows of ``size`` tokens, with ``end_id`` appended to each document.

    Open windows are flushed at the end of a stream, or when their count reaches ``most_open``.
    Those that need more than ``most_padding`` padding tokens are concatenated and split into full
    windows. If ``most_padding`` equals ``size``, a document that fits in one window is never split.
    """

    size: int = 1024
    end_id: int = 0
    most_padding: int = 64
    most_open: int = 16_384


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    document: tuple
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(
            start=self.start + length, ids=self.ids[length:].copy()
        )
        return self._replace(ids=self.ids[:length]), remainder


def find_best_fill_level(open_counts: np.ndarray, length: int) -> int:
    """Return the fill level at which adding ``length`` tokens minimises the sum of squares.

    Ties go to the highest level. ``open_counts`` holds the number of windows at each level from
    empty to full. The empty and full levels are excluded from the sum.
    """
    candidate_counts = open_counts[: len(open_counts) - length]
    removal_cost = np.where(candidate_counts > 0, 1 - 2 * candidate_counts, np.inf)
    insertion_cost = 1 + 2 * open_counts[length:]
    removal_cost[0] = insertion_cost[-1] = 0
    return (
        len(candidate_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
    )


def _flush_windows(
    open_windows: dict[int, list[list[Piece]]], windows: PackingConfig
) -> Iterator[list[Piece]]:
    window, free_space = [], windows.size
    for level in sorted(open_windows, reverse=True):
        if windows.size - level <= windows.most_padding:
            yield from open_windows[level]
            continue
        for piece in chain.from_iterable(open_windows[level]):
            while len(piece.ids):
                head, piece = piece.cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if not free_space:
                    yield window
                    window, free_space = [], windows.size
    if window:
        yield window


def _pack_windows(
    documents: Iterable[Piece], windows: PackingConfig
) -> Iterator[list[Piece]]:
    """Yield each packed window as an ordered list of pieces."""
    size = windows.size
    open_counts = np.zeros(size + 1, np.int64)
    open_windows = defaultdict(list)
    for document in documents:
        head, remainder = document.cut(len(document.ids) // size * size)
        for start in range(0, len(head.ids), size):
            yield [head._replace(start=start, ids=head.ids[start : start + size])]
        if not len(remainder.ids):
            continue
        level = find_best_fill_level(open_counts, len(remainder.ids))
        window = open_windows[level].pop() if level else []
        open_counts[level] -= level > 0
        window.append(remainder)
        level += len(remainder.ids)
        if level == size:
            yield window
            continue
        open_windows[level].append(window)
        open_counts[level] += 1
        if open_counts.sum() >= windows.most_open:
            yield from _flush_windows(open_windows, windows)
            open_counts = np.zeros_like(open_counts)
            open_windows = defaultdict(list)
    yield from _flush_windows(open_windows, windows)


def _order_documents(docs: DataFrame, order: Column | str | None) -> DataFrame:
    """Return ``doc_id`` and ``text`` in packing order, with an increasing ``doc_number``."""
    doc_hash = F.xxhash64("doc_id", "text")
    if order is None:
        rows = docs.select("doc_id", "text").sortWithinPartitions(doc_hash)
    else:
        rows = docs.select("doc_id", "text", column(order).alias("place"))
        rows = rows.repartitionByRange("place", doc_hash).sortWithinPartitions(
            "place", doc_hash
        )
    return rows.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("doc_number")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    windows: PackingConfig = PackingConfig(),
    order: Column | str | None = None,
    special_names: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them into windows, returning one row per piece.

    A piece is ``length`` tokens from position ``start`` of a document, placed at ``offset`` in the
    window identified by ``sequence_id``. ``token_ids`` stores them as little-endian unsigned 32-bit
    integers. ``tokenizer`` is the path to a byte-level BPE file, needed only on the driver. Special
    token names in the text are encoded as those tokens, as in the ``tokenizers`` library, unless
    ``special_names`` is false.

    If ``order`` is set, for example to the position in a mix, documents are range-partitioned by
    it, and reading windows by ``sequence_id`` follows that order. Tied rows, or all rows if there
    is no order, are sorted by a hash so that task retries are deterministic. Ties between fill
    levels go to the highest level, and then to the window most recently added to it.

    Null or empty text produces only the end token, and long text spans as many windows as needed.
    Every row is a separate document with ``doc_tokens`` tokens and a unique ``doc_number``, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces empty
    output.
    """
    vocab = read_vocabulary(tokenizer or default_tokenizer_path(), special_names)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)
    ordered_docs = _order_documents(docs, order)
    schema = StructType(
        [ordered_docs.schema["doc_id"], *StructType.fromDDL(_PIECES_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = make_encoder(broadcast_vocab.value)
        for batch in batches:
            for doc_id, text, doc_number in zip(*batch.columns):
                ids = np.append(encode(text.as_py() or ""), windows.end_id).astype(
                    _TOKEN_ID_DTYPE
                )
                yield Piece((doc_id.as_py(), doc_number.as_py(), len(ids)), 0, ids)

    def iter_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if not (first_batch := next(batches, None)):
            return
        # monotonically_increasing_id reserves 2^33 ids per partition; sequence ids reuse the range.
        packed = _pack_windows(tokenize_batches(chain([first_batch], batches)), windows)
        for sequence_id, window in enumerate(
            packed, start=first_batch["doc_number"][0].as_py()
        ):
            offset = 0
            for document, start, ids in window:
                yield *document, start, len(ids), sequence_id, offset, ids.tobytes()
                offset += len(ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = iter_piece_rows(batches)
        while rows := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return ordered_docs.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, windows: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per window, with ``token_ids`` padded by ``end_id`` and ``piece_lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(windows.end_id, _TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, windows.size * _TOKEN_ID_DTYPE.itemsize, padding).alias(
                "token_ids"
            ),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )
