"""Deduplicate runs of consecutive lines using winnowing (Schleimer et al., SIGMOD 2003).

Each line starts a window: the shortest run that meets the removal thresholds. The line with the
minimum hash in a window is a fingerprint, so identical runs always share a fingerprint at the same
offset. Duplicate fingerprints are extended in both directions, each extension is matched to its
earliest occurrence, and overlapping matches are merged into complete runs. There is no pairwise
comparison of positions, so the cost stays linear even for a line that appears in every document.

Lines are trimmed of surrounding whitespace and compared by a 64-bit hash. Blank lines are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.llm.steps import with_dedup_key, materialize, saved_briefly
from repcadence.llm.words import WHITESPACE, WORD_PATTERN, word_count
from repcadence.operators.joins import any_of, lookup_join


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a removable duplicate run: at least ``lines`` lines or ``words`` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if self.lines < 1:
            raise ValueError("a run has at least one line")


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return the ``line`` number, ``hash`` and ``words`` of each non-blank line, once per key."""
    lines = keyed_docs.select(
        "key", F.posexplode(F.split("row.text", "\n")).alias("line", "text")
    )
    line_hash = F.xxhash64(F.btrim("text", F.lit(WHITESPACE))).alias("hash")
    non_blank = lines.where(F.col("text").rlike(WORD_PATTERN))
    return non_blank.select(
        "key", "line", line_hash, word_count("text").alias("words")
    ).distinct()


def _winnow_fingerprints(lines: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Select fingerprint lines, each with the surrounding ``extensions`` that meet a threshold."""
    window_spec = Window.partitionBy("key").orderBy("line")

    def shift(name: str, offset: int) -> Column:
        return F.lead(name, offset).over(window_spec) if offset else F.col(name)

    offsets = range(1 - thresholds.lines, thresholds.lines)
    lines = lines.withColumn("own", F.struct("hash", "line", "words"))
    lines = lines.withColumn(
        "around", F.array(*(shift("own", offset) for offset in offsets))
    )

    def get_run(start: int, length: int) -> list[Column]:
        return [F.col("around")[offsets.index(start + i)] for i in range(length)]

    def is_removable(run: list[Column]) -> Column:
        words = sum(line["words"] for line in run)
        return words >= (thresholds.words if len(run) < thresholds.lines else 0)

    def build_extension(run: list[Column]) -> Column:
        content_hash = F.xxhash64(
            *(line[field] for line in run for field in ("hash", "words"))
        )
        bounds = run[0]["line"].alias("first_line"), run[-1]["line"].alias("last_line")
        return F.when(
            is_removable(run), F.struct(content_hash.alias("content"), *bounds)
        )

    lengths = range(1, thresholds.lines + 1)
    windows = (get_run(0, length) for length in lengths)
    window_min = F.coalesce(
        *(F.when(is_removable(w), F.array_min(F.array(*w))) for w in windows)
    )
    is_selected = any_of(
        shift("minimum", -lag) == F.col("own") for lag in range(thresholds.lines)
    )
    extensions = (
        build_extension(get_run(-lag, n)) for n in lengths for lag in range(n)
    )
    return (
        lines.withColumn("minimum", window_min)
        .withColumn("chosen", is_selected)
        .where("chosen")
        .select(
            "key", "hash", F.array_compact(F.array(*extensions)).alias("extensions")
        )
    )


def _find_repeated_matches(fingerprints: DataFrame) -> DataFrame:
    """Return the extensions whose content also occurs at an earlier position."""
    dup_hashes = (
        fingerprints.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    candidates = lookup_join(
        fingerprints, materialize(dup_hashes), ["hash"], ["key"], "inner"
    )
    extensions = materialize(candidates.select("key", F.inline("extensions")))
    position = F.struct("key", "first_line")
    earliest = (
        extensions.groupBy("content")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    is_later = position > F.col("earliest")
    return lookup_join(
        extensions, materialize(earliest), ["content"], ["key"], "inner", where=is_later
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted array of ``runs`` per key."""
    window_spec = Window.partitionBy("key").orderBy("first_line", "last_line")
    prev_end = F.max("last_line").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.coalesce(F.col("first_line") > prev_end + 1, F.lit(True))
    return (
        matches.withColumn("opens_run", is_new_run.cast("int"))
        .withColumn("run", F.sum("opens_run").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "runs"
            )
        )
    )


def _remove_repeated_runs(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return each ``row``, its duplicate ``runs`` (null if none) and the deduplicated ``text``."""
    keyed_docs = with_dedup_key(docs)
    with saved_briefly(
        _winnow_fingerprints(_hash_lines(keyed_docs), thresholds)
    ) as fingerprints:
        runs = materialize(
            _merge_overlapping_matches(_find_repeated_matches(fingerprints))
        )
    lines = F.col("lines")
    removed = F.flatten(
        F.transform("runs", lambda run: F.sequence(run.first_line, run.last_line))
    )
    remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduped_text = F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")
    # A shuffle hash join streams the texts; the default sort-merge join would sort them all.
    return (
        keyed_docs.join(runs.hint("shuffle_hash"), "key", "left")
        .withColumn(
            "lines", F.when(F.col("runs").isNotNull(), F.split("row.text", "\n"))
        )
        .select("row", "runs", F.coalesce(deduped_text, "row.text").alias("text"))
    )


def deduplicate_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate runs of lines and return ``doc_id``, ``text`` and ``removed_runs`` per row.

    A run is removed if it also starts at an earlier position, either in a document with a smaller
    id or earlier in the same document, so the first occurrence of every line is kept. Runs are
    identified by zero-based ``first_line`` and ``last_line`` and include any blank lines within.

    Null text stays null, and fully duplicated text becomes empty. Null ids sort last, and ties
    between different rows with the same id are broken by a hash. Duplicate rows count as one
    document but are all returned. Long texts are not truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    runs = F.coalesce("runs", F.array()).alias("removed_runs")
    return _remove_repeated_runs(docs, thresholds).select("row.doc_id", "text", runs)


def drop_repeated_lines(
    docs: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    least_words: int = 1,
    least_percent: int = 0,
) -> DataFrame:
    """Apply ``deduplicate_lines`` keeping all columns, and drop rows with too little text left.

    A modified text must retain at least ``least_words`` words and ``least_percent`` percent of its
    original words. A near-duplicate is reduced to just the lines that differ.
    """
    min_words = F.greatest(
        word_count("row.text") * least_percent / 100, F.lit(least_words)
    )
    should_keep = F.col("runs").isNull() | (word_count("text") >= min_words)
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return (
        _remove_repeated_runs(docs, thresholds)
        .where(should_keep)
        .select(updated_row)
        .select("row.*")
    )
