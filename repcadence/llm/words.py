"""Word tokenisation and hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, or empty bytes for null.

    On bytes, ``split`` splits only on ASCII whitespace and ``lower`` affects only A to Z.
    """
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


class HashedWords(NamedTuple):
    """Hashed words in input order.

    ``hashes``, ``lengths`` and ``heads`` hold each word's 64-bit hash, byte length and first eight
    bytes. ``per_text`` holds each text's word count.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    per_text: np.ndarray


def hash_and_count_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word in order, and the word count of each text."""
    words = hash_words(list(iter_utf8_bytes(texts)))
    return words.hashes, words.per_text


def hash_words(texts: list[bytes]) -> HashedWords:
    """Tokenise the texts and hash each word after lowercasing ASCII letters.

    Words of up to 16 bytes are read as two integers, so nearly all hashing is vectorised in NumPy.
    """
    buffer = b" ".join([b"", *texts, b" " * 16]).lower()
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    u64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    chunks = [
        u64_windows[starts + i] & _PREFIX_MASKS[np.clip(lengths - i, 0, 8)]
        for i in (0, 8)
    ]
    hashes = combine_hashes([lengths.view(np.uint64), *chunks])
    long_indices = np.flatnonzero(lengths > 16)
    long_words = (
        buffer[start:end]
        for start, end in zip(starts[long_indices], ends[long_indices])
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64
    )
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return HashedWords(
        hashes, lengths, chunks[0], np.diff(np.searchsorted(starts, text_ends))
    )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length uint64 columns into one 64-bit hash per row."""
    state = _HASH_MULTIPLIER
    for column in columns:
        state = (state ^ column) * _HASH_MULTIPLIER
        state ^= state >> 29
        state *= _HASH_MULTIPLIER
        state ^= state >> 32
    return state
