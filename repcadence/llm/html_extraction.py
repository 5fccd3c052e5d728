"""HTML main text extraction by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative ones, so the highest-scoring contiguous span of a page
is where text is dense and markup is sparse. A logistic regression model estimates the probability
``p`` that each token is main content. A word scores ``p`` and a tag scores ``TAG_COST * (p - 1)``.

The model is trained on labelled pages. Labels can be manual or derived from pages whose landmark
elements identify the content. The training data is augmented with copies of each page that have
landmarks and class names removed and paragraph tags moved, so the model learns from context rather
than from markup that leaks the label.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.llm.html_features import (
    PRIOR_WEIGHTS,
    Features,
    PageLayout,
    extract_token_features,
)
from repcadence.llm.html_tokens import FURNITURE, HINTED, LANDMARK_TAGS, parse_page
from repcadence.llm.logistic import minimise, probability
from repcadence.llm.steps import sample_by_hash

TAG_COST = 3.25
_SECTION_TAGS = LANDMARK_TAGS | {"section", "nav", "header", "footer", "aside", "form"}
# L2 regularization toward the prior weights: a constant plus a term per labelled token, so that
# many pages with the same layout cannot override the prior for other layouts.
_RIDGE, _RIDGE_PER_TOKEN = 30.0, 0.0002
# Text tokens are weighted by word count, capped so that a long one cannot dominate its page.
_MAX_WEIGHT = 20


@dataclass(frozen=True)
class TokenWeights:
    """Each feature's contribution to the log odds that a token is main content."""

    of_features: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)

    def chance(self, features: Features) -> float:
        return float(
            probability(sum(self.of_features.get(name, 0.0) for name in features))
        )


def best_stretch(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_span


def _is_possible_boilerplate(features: Features) -> bool:
    """Return whether the features suggest in-article boilerplate, such as ads or widgets."""
    return FURNITURE in features or HINTED in features


def extract_page_text(
    html: str | None, predict_proba: Callable[[Features], float]
) -> str:
    """Return the text of the page's highest-scoring span, excluding likely boilerplate."""
    tokens = extract_token_features(parse_page(html))
    scores = (
        (
            TAG_COST * (predict_proba(features) - 1)
            if token.tag
            else token.words * predict_proba(features)
        )
        for token, features in tokens
    )
    content = (
        token.text
        for token, features in tokens[best_stretch(scores)]
        if not _is_possible_boilerplate(features) or predict_proba(features) >= 0.5
    )
    return " ".join("".join(content).split())


def label_by_landmarks(pages: DataFrame, sample_pages: int = 2_000) -> DataFrame:
    """Sample about ``sample_pages`` pages and label their ``article`` or ``main`` span, if any."""

    def find_landmark_span(html: str | None) -> tuple[int | None, int | None]:
        page = parse_page(html)
        in_landmark = PageLayout(page).in_landmark
        positions = [
            token.position for token in page.tokens if in_landmark[token.element]
        ]
        return (positions[0], positions[-1] + 1) if positions else (None, None)

    @F.arrow_udf("content_start long, content_end long")
    def landmark_span_udf(html_batch: pa.Array) -> pa.Array:
        span_type = pa.struct({"content_start": pa.int64(), "content_end": pa.int64()})
        return pa.array(
            [find_landmark_span(html.as_py()) for html in html_batch], span_type
        )

    sample = sample_by_hash(pages.select("html"), sample_pages, "html")
    return sample.select("html", landmark_span_udf("html").alias("span")).select(
        "html", "span.*"
    )


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted in-content (``inside``) and ``total`` token counts per feature pattern.

    A span label cannot mark gaps in the content, so possible boilerplate inside it is skipped.
    """
    inside_counts, total_counts = Counter(), Counter()
    for html, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        if None in (start, end):
            continue
        page = parse_page(html)
        masked_page = page.disguised(_SECTION_TAGS)
        for variant in (
            page,
            masked_page,
            masked_page.disguised({"p"}),
            masked_page.in_paragraphs(),
        ):
            for token, features in extract_token_features(variant):
                is_inside = start <= token.position < end
                if features and not (is_inside and _is_possible_boilerplate(features)):
                    weight = min(token.words, _MAX_WEIGHT) or 1
                    total_counts[features] += weight
                    inside_counts[features] += weight * is_inside
    if rows := [
        (features, inside_counts[features], count)
        for features, count in total_counts.items()
    ]:
        yield pa.record_batch(list(zip(*rows)), ["features", "inside", "total"])


def _fit_pattern_weights(
    patterns: Sequence[Features], inside: Sequence[int], total: Sequence[int]
) -> TokenWeights:
    """Fit a regularized logistic regression to each pattern's in-content and total token counts."""
    feature_names = sorted(set(PRIOR_WEIGHTS).union(*patterns))
    design_matrix = np.array(
        [[name in pattern for name in feature_names] for pattern in patterns],
        np.float32,
    )
    prior = np.array([PRIOR_WEIGHTS.get(name, 0.0) for name in feature_names])
    ridge = _RIDGE + _RIDGE_PER_TOKEN * sum(total)

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ (prior + delta)
        loss = np.logaddexp(0, logits) @ total - logits @ inside
        gradient = (probability(logits) * total - inside) @ design_matrix
        return loss + ridge * delta @ delta / 2, gradient + ridge * delta

    weights = prior + minimise(objective, np.zeros(len(feature_names)), passes=300)
    return TokenWeights(dict(zip(feature_names, weights.tolist())))


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on ``html`` labelled with the span [``content_start``, ``content_end``).

    Offsets are in code points, and rows with a null offset are skipped. Spark aggregates token
    counts per feature pattern. Features come from a fixed vocabulary, so fewer than 100,000
    patterns are collected to the driver regardless of the number of pages. If there are no
    patterns, the prior weights are returned.
    """
    counts = (
        labelled_pages.select("html", "content_start", "content_end")
        .mapInArrow(_count_patterns, "features array<string>, inside long, total long")
        .groupBy("features")
        .sum("inside", "total")
    )
    rows = sorted(counts.collect())
    return _fit_pattern_weights(*zip(*rows)) if rows else TokenWeights()


def extract_main_text(
    pages: DataFrame, weights: TokenWeights | None = None
) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Menus, ads, forms, scripts and comments inside the selected span are removed. If ``weights`` is
    omitted, the model is trained on the input pages' own landmarks.

    Pages are processed in linear time and never truncated. A null page, or one without content,
    gives an empty string. Unclosed elements end with their parent or the page. If two spans tie,
    the first is used. Rows are processed independently, so duplicate rows and nulls in other
    columns pass through. Empty input gives empty output.
    """
    weights = weights or fit_token_weights(label_by_landmarks(pages))

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        predict_proba = cache(weights.chance)
        return pa.array(
            (extract_page_text(html.as_py(), predict_proba) for html in html_batch),
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf("html"))
