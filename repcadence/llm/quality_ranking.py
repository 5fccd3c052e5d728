"""Rank documents by quality with a Bradley-Terry model (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features. The probability that one document is
preferred over another is the logistic function of their strength difference, so the weights are
fitted by logistic regression on feature differences. Because the model learns only differences, the
rejection threshold is chosen afterwards, as a quantile of all document strengths.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.llm.measurements import measure_text
from repcadence.llm.steps import materialize, saved_briefly
from repcadence.operators.joins import lookup_join
from repcadence.operators.ranking import with_preceding_row_count

_RATIO_KNOTS = (0, 0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 1)
# Each spec is (numerator, optional denominator, knots of the piecewise linear encoding).
_FEATURE_SPECS = (
    ("n_words", None, (0, 10, 15, 20, 30, 50, 200)),
    ("word_chars", "n_words", (0, 3, 5, 7, 10, 20)),
    ("n_words", "n_lines", (0, 3, 6, 12, 50)),
    ("n_symbols", "word_chars", _RATIO_KNOTS),
    ("n_letters", "word_chars", _RATIO_KNOTS),
    ("n_capitals", "n_letters", _RATIO_KNOTS),
    ("n_repeat_words", "n_words", _RATIO_KNOTS),
    ("n_distinct_words", "n_words", _RATIO_KNOTS),
    ("n_top_word", "n_words", _RATIO_KNOTS),
    ("n_dup_lines", "n_lines", _RATIO_KNOTS),
    ("n_cut_lines", "n_lines", _RATIO_KNOTS),
)


def build_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``features`` of its full text, scaled to [0, 1].

    Metrics use a piecewise linear encoding with one feature per knot interval, so the model can fit
    a nonlinear response to each. Null text is treated as empty. Features depend only on the text.
    """
    metrics = F.col("measured")

    def encode_metric(
        numerator: str, denominator: str | None, knots: Sequence[float]
    ) -> list[Column]:
        value = (
            metrics[numerator] / F.greatest(metrics[denominator], F.lit(1))
            if denominator
            else metrics[numerator]
        )
        scaled = ((value - low) / (high - low) for low, high in pairwise(knots))
        return [F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) for x in scaled]

    features = F.array(
        *(feature for spec in _FEATURE_SPECS for feature in encode_metric(*spec))
    )
    measurements = materialize(
        docs.select("doc_id", measure_text("text").alias("measured"))
    )
    return measurements.select("doc_id", features.alias("features"))


def _resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return a ``good`` flag per ``doc_id``, dropping ids with missing or conflicting labels."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where(F.col("least") == F.col("most"))
        .select("doc_id", (F.col("most") == 1).alias("good"))
    )


def build_preference_pairs(labels: DataFrame, rivals: int = 2) -> DataFrame:
    """Build pairs of a ``better_id`` with ``quality`` 1 and a ``worse_id`` with ``quality`` 0.

    Each labelled document is paired with ``rivals`` hash-sampled documents of the opposite class.
    """
    ranked = materialize(
        with_preceding_row_count(_resolve_binary_labels(labels), ["good"], ["doc_id"])
    )
    n_positive, n_negative = ranked.agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    ).first()
    n_opposite = F.when(F.col("good"), max(n_negative, 1)).otherwise(max(n_positive, 1))
    samples = ranked.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(rivals))).alias("turn")
    ).select(
        F.col("doc_id").alias("challenger"),
        (~F.col("good")).alias("good"),
        F.pmod(F.xxhash64("doc_id", "turn"), n_opposite).alias("rows_ahead"),
    )
    pairs = lookup_join(
        samples, ranked, ["good", "rows_ahead"], ["challenger"], "inner"
    )
    sampled_id = F.col("doc_id")
    anchor_id = F.col("challenger")
    return pairs.select(
        F.when(F.col("good"), sampled_id).otherwise(anchor_id).alias("better_id"),
        F.when(F.col("good"), anchor_id).otherwise(sampled_id).alias("worse_id"),
    )


@dataclass(frozen=True)
class BradleyTerry:
    """A Bradley-Terry model with one weight per feature, or none if there was no training data."""

    weights: Sequence[float] = ()

    @classmethod
    def fit(
        cls, features: DataFrame, preferences: DataFrame, ridge: float = 0.001
    ) -> "BradleyTerry":
        """Minimise the logistic loss over all pairs of ``better_id`` and ``worse_id``.

        Pairs with a null or unknown id are skipped. Duplicate ids use a single feature vector.
        """
        pairs = materialize(preferences.select("better_id", "worse_id"))
        doc_ids = pairs.select(
            F.explode(F.array(*pairs.columns)).alias("doc_id")
        ).distinct()
        doc_features = (
            features.join(doc_ids, "doc_id").groupBy("doc_id").agg(F.min("features"))
        )
        doc_features = materialize(doc_features)
        joined = pairs
        for side, other_id in (("better", "worse_id"), ("worse", "better_id")):
            ids = pairs.select(f"{side}_id")
            lookup = doc_features.toDF(f"{side}_id", side)
            joined = lookup_join(
                joined,
                lookup,
                ids.columns,
                [other_id],
                "inner",
                key_rows=ids,
                may_broadcast=False,
            )

        # The loss is symmetric, so flip half of the pairs to get examples of both classes.
        label = F.pmod(F.xxhash64("better_id", "worse_id"), F.lit(2))
        feature_diff = F.zip_with(
            "better", "worse", lambda x, y: (x - y) * (2 * label - 1)
        )
        with saved_briefly(
            joined.select(label.alias("label"), feature_diff.alias("lead"))
        ) as examples:
            if examples.isEmpty():
                return cls()
            regression = LogisticRegression(
                fitIntercept=False,
                standardization=False,
                regParam=ridge,
                maxIter=60,
                tol=1e-5,
            )
            model = regression.fit(
                examples.withColumn("features", array_to_vector("lead"))
            )
        return cls(model.coefficients.toArray().tolist())

    def strengths(self, features: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and predicted ``strength``."""
        weights = F.lit(list(self.weights)).cast("array<double>")
        terms = F.zip_with(
            "features", weights, lambda feature, weight: coalesce_zero(feature * weight)
        )
        strength = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        return materialize(
            features.select("doc_id", F.round(strength, 6).alias("strength"))
        )


def _midpoint_below(strengths: DataFrame, strength: float | None) -> float:
    """Return the midpoint between ``strength`` and the next lower strength.

    If ``strength`` is ``None``, return a value above the maximum.
    """
    lower = (
        strengths if strength is None else strengths.where(F.col("strength") < strength)
    )
    next_lower = lower.agg(F.max("strength")).first()[0]
    if strength is None:
        return (next_lower or 0.0) + 1
    return strength - 1 if next_lower is None else (next_lower + strength) / 2


def find_best_reject_quantile(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths that misclassifies the fewest labelled documents.

    Ties go to the lowest quantile. Returns 0 if rejecting documents would not reduce the error.
    """
    gain = F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("gain")
    gains = materialize(
        strengths.join(_resolve_binary_labels(labels), "doc_id")
        .groupBy("strength")
        .agg(gain)
    )
    candidates = with_preceding_row_count(gains, [], ["strength"], "gain").where(
        F.col("rows_ahead") > 0
    )
    best = candidates.orderBy(F.desc("rows_ahead"), "strength").first()
    if best is None:
        return 0.0
    is_rejected = F.col("strength") < _midpoint_below(gains, best.strength)
    return strengths.agg(F.count_if(is_rejected) / F.count("*")).first()[0]


def quantile_threshold(strengths: DataFrame, reject_quantile: float) -> float:
    """Return the exact strength threshold at ``reject_quantile``; tied rows stay above it."""
    counts = with_preceding_row_count(
        strengths.groupBy("strength").count(), [], ["strength"], "count"
    )
    is_above = (F.col("rows_ahead") + F.col("count")) / F.col(
        "group_rows"
    ) > reject_quantile
    return _midpoint_below(
        strengths, counts.where(is_above).agg(F.min("strength")).first()[0]
    )


def rank_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_quantile: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, quality ``score`` and ``kept`` flag.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ids. Rows with a strength below the
    ``reject_quantile`` are rejected; the default is the quantile that best fits the labels. The
    score ranges from 0 to 1, increases with strength, and equals ``pass_mark`` at the threshold.

    Identical texts get the same score, and null or empty texts are scored normally. Null and
    duplicate ids pass through. Null, conflicting and unmatched labels are ignored. Unless both
    classes are labelled, all rows tie and are kept. Long texts are not truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    features = build_text_features(docs)
    strengths = BradleyTerry.fit(features, build_preference_pairs(labels)).strengths(
        features
    )
    quantile = (
        find_best_reject_quantile(strengths, labels)
        if reject_quantile is None
        else reject_quantile
    )
    margin = F.col("strength") - quantile_threshold(strengths, quantile)
    score = pass_mark / (pass_mark + (1 - pass_mark) * F.exp(-margin))
    return strengths.select("*", score.alias("score"), (margin > 0).alias("kept"))
