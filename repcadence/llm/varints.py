"""Encode runs of unsigned integers as binary values using LEB128 varints (seven bits per byte).

Spark shuffles eight bytes per element of a ``bigint`` array. Word codes and counts are mostly
small, so varint encoding cuts their shuffle size to about a quarter.
"""

import numpy as np
import pyarrow as pa

_VARINT_SIZE_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def encode(values: np.ndarray, run_sizes: np.ndarray) -> pa.Array:
    """Encode each run of consecutive ``values`` as one element of a binary array."""
    offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_SIZE_THRESHOLDS, values, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    buffers = [
        None,
        pa.py_buffer(offsets[sizes_to_offsets(run_sizes)]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(run_sizes), buffers).cast(
        pa.binary()
    )


def decode(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all runs into a single flat array, in order."""
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    indices = np.arange(len(values))
    while len(indices):
        pending = np.flatnonzero(data[positions - 1] > 127)
        positions = positions[pending] - 1
        indices = indices[pending]
        values[indices] = values[indices] << 7 | data[positions] & 127
    return values
