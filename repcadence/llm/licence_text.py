"""Text processing for the licence scan: segmentation, sliding windows and template matching.

Words are lowercased runs of letters, with articles removed. This normalization makes matching
insensitive to version numbers, punctuation, comment markers and line breaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.llm.licence_notices import AMBIGUOUS_NAMES, QUALIFIERS
from repcadence.llm.steps import with_dedup_key

WINDOW_WORDS = 8
# Number of words on each side of a window that are included in template matching.
_CONTEXT_WORDS = 24
# Placeholder tokens for the licence name and for a wildcard in a template.
_NAME, _GAP = "#", "ellipsis"

# A line wraps onto the next if no sentence-ending punctuation follows its last letter or digit.
_WRAPPED_LINE_PATTERN = r"(?<=[\p{L}\p{N}])([^\p{L}\p{N}.!?\n]*+)\n"
_SENTENCE_END_PATTERN = r"[.!?]\s"
_NEGATION_PATTERN = r"(?:not|\S+n t|never|nor|neither|cannot|no longer|formerly)(?: be| been| yet| \S+ly)*"
_LEAD_IN_PATTERN = (
    r"(?: \S+(?: or \S+)?)?(?: under| to| by| terms| and| conditions| of)+"
)
_PRECEDING_NAME_PATTERN = r"(?: \S+){1,5} n?or"
_NEGATED_SUBJECT_PATTERN = r"(?:none|nothing|no part)(?: \S+){0,8} under(?: terms of)?"
_NEGATED_NAME_PATTERN = f" (?:{_NEGATION_PATTERN}(?:{_LEAD_IN_PATTERN}(?:{_PRECEDING_NAME_PATTERN})?)?|{_NEGATED_SUBJECT_PATTERN}) {_NAME}"
_LONGER_NAME_PATTERN = f" gnu {_NAME}| {_NAME}(?= (?:{'|'.join(QUALIFIERS)}) )"


def tokenize_words(text: Column | str) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized, F.lit(r"cc0|\p{L}+"), 0)
    return F.array_remove(F.array_remove(F.array_remove(words, "the"), "a"), "an")


def extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams in ``words``."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_union(words, F.array_compact(bigrams))


def join_padded(words: Column | str) -> Column:
    """Join ``words`` with spaces, adding a leading and a trailing space."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def split_sentences(docs: DataFrame) -> DataFrame:
    """Return one row per sentence: document ``key``, the paragraph's first ``line``, and ``words``."""

    def pad_to_line_count(paragraph: Column) -> Column:
        num_extra_lines = F.length(paragraph) - F.length(
            F.replace(paragraph, F.lit("\f"))
        )
        return F.array_prepend(
            F.array_repeat(F.lit(None).cast("string"), num_extra_lines), paragraph
        )

    unwrapped = F.regexp_replace(
        F.replace("row.text", F.lit("\f"), F.lit(" ")), _WRAPPED_LINE_PATTERN, "$1\f"
    )
    lines = F.flatten(F.transform(F.split(unwrapped, "\n"), pad_to_line_count))
    return (
        with_dedup_key(docs)
        .select("key", F.posexplode(lines).alias("line", "paragraph"))
        .select(
            "key",
            "line",
            F.explode(F.split("paragraph", _SENTENCE_END_PATTERN)).alias("sentence"),
        )
        .select("key", "line", tokenize_words("sentence").alias("words"))
    )


def slice_window(words: Column | str, start: Column, margin: int = 0) -> Column:
    """Return the window at ``start``, which may be negative, plus ``margin`` words on each side."""
    clamped_start = F.greatest(start - margin, F.lit(0))
    return F.slice(
        words, clamped_start + 1, start + WINDOW_WORDS + margin - clamped_start
    )


def find_cue_windows(words: Column, cue_words: list[str]) -> Column:
    """Return every ``window`` that contains one of ``cue_words``, along with its ``context``."""

    def get_window_starts(word: Column, index: Column) -> Column:
        return F.when(word.isin(cue_words), F.sequence(index - WINDOW_WORDS + 1, index))

    def build_window(start: Column) -> Column:
        context = slice_window(words, start, _CONTEXT_WORDS).alias("context")
        return F.struct(slice_window(words, start).alias("window"), context)

    window_starts = F.flatten(F.array_compact(F.transform(words, get_window_starts)))
    return F.transform(F.array_distinct(window_starts), build_window)


def parse_notices(notices: DataFrame) -> DataFrame:
    """Tokenize each ``notice`` into ``words``, its licence ``name`` and that offset, ``name_at``."""
    notice = F.replace("notice", F.lit("…"), F.lit(_GAP))
    bracketed = F.when(notice.contains("["), notice).otherwise(
        F.concat(F.lit("["), notice)
    )
    prefix, name = (
        F.regexp_extract(bracketed, r"(?s)(.*?)\[([^\]]*)", group) for group in (1, 2)
    )
    return notices.withColumns(
        {
            "words": tokenize_words(notice),
            "name": tokenize_words(name),
            "name_at": F.size(tokenize_words(prefix)),
        }
    )


def name_with_neighbour(name: Column) -> Column:
    """Join ``name`` with the preceding word in a parsed notice, falling back to the next word."""
    previous_word = F.get("words", F.col("name_at") - 1)
    next_word = F.get("words", F.col("name_at") + F.size("name"))
    return F.concat_ws(
        " ", previous_word, name, F.when(previous_word.isNull(), next_word)
    )


def _mask_name(words_col: str) -> Column:
    return F.replace(join_padded(words_col), join_padded("name"), F.lit(f" {_NAME} "))


def build_templates(notices: DataFrame) -> DataFrame:
    """Group parsed notices into a list of ``templates`` per ``family`` and ``name``."""
    ngrams = extract_ngrams(F.split(F.trim(_mask_name("words")), " "))
    template = F.struct(
        F.translate("notice", "[]", "").alias("notice"),
        F.filter(ngrams, lambda ngram: ~ngram.contains(_GAP)).alias("wording"),
        name_with_neighbour(F.lit(_NAME)).alias("required"),
    )
    return notices.groupBy("family", "name").agg(
        F.collect_list(template).alias("templates")
    )


def with_closest_template(predictions: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each ``context`` against its ``family``'s templates, with one row per licence ``name``.

    ``closest`` holds the ``similarity`` and ``notice`` of the best-matching template. Similarity is
    the fraction of the template's n-grams found in the context, with an unambiguous name counted
    three times. It is zero unless the full name appears next to its neighbouring word from the
    template, and is neither negated nor part of a longer name.
    """
    masked_context = F.regexp_replace(
        _mask_name("context"), f"{_NEGATED_NAME_PATTERN}|{_LONGER_NAME_PATTERN}", " -"
    )
    is_ambiguous = F.array_join("name", " ").isin(*AMBIGUOUS_NAMES)
    context_ngrams = F.col("held")
    name_bonus = F.when(is_ambiguous, 0).otherwise(2)

    def score_template(template: Column) -> Column:
        num_shared = F.size(F.array_intersect(template.wording, context_ngrams))
        containment = (num_shared + name_bonus) / (
            F.size(template.wording) + name_bonus
        )
        similarity = F.when(
            F.array_contains(context_ngrams, template.required), containment
        ).otherwise(0.0)
        return F.struct(similarity.alias("similarity"), template.notice.alias("notice"))

    return (
        predictions.join(F.broadcast(templates), "family")
        .withColumn(
            "held",
            F.explode(F.array(extract_ngrams(F.split(F.trim(masked_context), " ")))),
        )
        .withColumn("closest", F.array_max(F.transform("templates", score_template)))
    )
