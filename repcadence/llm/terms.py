"""Extract hashed terms from text: whole words, plus word prefixes that approximate stems.

In this module, a word is a lowercased run of letters and digits.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repcadence.llm.words import combine_hashes, hash_words, iter_utf8_bytes

# Lengths, in bytes, of the word prefixes that count as terms.
STEM_BYTES = (4, 5, 6, 7)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)


class TermCounts(NamedTuple):
    """Term frequencies sorted by ``row`` and 32-bit ``term``, plus word counts per row (``words``)."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray


def count_terms(texts: pa.Array | pa.ChunkedArray) -> TermCounts:
    """Count the terms in each full text. Null texts have no terms."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    words = hash_words(
        [text.translate(_SEPARATORS_TO_SPACES) for text in iter_utf8_bytes(normalized)]
    )
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint64), words.per_text) << 32
    packed_keys = [row_bits | words.hashes >> 32]
    for length in STEM_BYTES:
        has_stem = words.lengths >= length
        packed_keys.append(
            row_bits[has_stem]
            | combine_hashes([words.heads[has_stem] & 256**length - 1]) >> 32
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return TermCounts(
        (unique_keys >> 32).view(np.int64),
        unique_keys & 2**32 - 1,
        counts,
        words.per_text,
    )
