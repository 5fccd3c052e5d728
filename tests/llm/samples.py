"""Small test corpora. All text is synthetic, including the deliberately malformed samples."""

import random
import re
import string

from pyspark.sql import functions as F

from repcadence.session import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row block node size score lines runs words position count label a.b".split()
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï\N{NO-BREAK SPACE}CÖDE İ \U0001f600 nul\x00 next\x85line\x1c  ",
    "unbroken" * 20_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_text(
    seed: int, num_words: int, vocabulary: int = 5_000, per_line: int = 12
) -> str:
    """Generate lines of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return "".join(
            string.ascii_lowercase[int(digit)] + "o" for digit in str(word_id)
        )

    words = [generate_word() for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def is_finite(vector: list | None, max_abs: float) -> bool:
    """Return whether the vector is non-null and all components are non-null and within +/- ``max_abs``."""
    return vector is not None and all(
        x is not None and abs(x) <= max_abs for x in vector
    )


def add_conflicting_columns(df, but=None):
    """Add columns likely to cause name collisions and coalesce to at most three partitions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES if name != but}
    ).coalesce(3)


def documents(spark, rows):
    """Build a DataFrame from texts (assigned ids 0, 1, ...) or (doc_id, text[, source]) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return add_conflicting_columns(
        create_local_df(
            spark, rows_with_source, "doc_id long, text string, source string"
        )
    )


def min_component_ids(ids, edges) -> list:
    """Return the minimum id in each node's connected component, given ``edges`` as index pairs."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
