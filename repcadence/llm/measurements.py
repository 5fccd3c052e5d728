"""Text metrics used by the quality rules and quality ranking, computed in a single pass."""

import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from repcadence.llm.words import WHITESPACE, iter_utf8_bytes

REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs twice or more, the first included",
    "n_lines": "lines with a word",
    "n_cut_lines": "lines that end in an ellipsis",
    "n_letters": "the letters A to Z in either case, and all code points beyond ASCII",
    "n_capitals": "the letters A to Z in upper case",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}

_SYMBOLS = b"#*$%&|<>"
_ELLIPSES = (b"...", "\N{HORIZONTAL ELLIPSIS}".encode())
# A non-ASCII code point in UTF-8 is a lead byte (>= 0xC0) plus continuation bytes (0x80-0xBF).
_NON_WORD_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    n_repeated = prev_end = 0
    for end, ngram in enumerate(ngrams, start=REPEAT_WINDOW):
        if ngram_counts[ngram] > 1:
            n_repeated += min(REPEAT_WINDOW, end - prev_end)
            prev_end = end
    return n_repeated


def _measure(text: bytes) -> dict[str, int]:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_bytes(_NON_WORD_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_cut_lines": sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        "n_letters": count_bytes(_LETTER_BYTES),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_distinct_words": len(frequencies),
        "n_top_word": max(frequencies.values(), default=0),
    }


def measure_text(text: Column | str) -> Column:
    """Return a struct of ``MEASUREMENTS`` for the full text; all zero if it is null or empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def measure_texts(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in MEASUREMENTS])
        return pa.array(
            [_measure(encoded) for encoded in iter_utf8_bytes(texts)], struct_type
        )

    return measure_texts(text)
