"""Detect licence notices with a paragraph classifier and verify the predictions against templates.

Each sentence of a paragraph is split into sliding windows, so one paragraph can match several
licences. A multinomial logistic regression over unigrams and bigrams assigns each window a
probability for every licence family and for ``UNKNOWN`` (no licence, or an unlisted one). It is
trained on windows from known notices, notices of unlisted licences, and a sample of the corpus.

A second model is fitted with entire phrasings and licences held out. The holdout set is used to
calibrate the temperature and the logit offset of the unknown class. A prediction is confirmed if
the window's context names the family, does not negate it, and is similar enough to one of the
family's notices.

The scan uses only built-in column functions and shuffles only its findings. Model size depends on
the notices, not on the corpus.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.llm import licence_text as text
from repcadence.llm.licence_notices import NEGATIVE_EXAMPLES, NOTICES
from repcadence.llm.licence_text import WINDOW_WORDS
from repcadence.llm.steps import (
    with_dedup_key,
    materialize,
    saved_briefly,
    sample_by_hash,
)
from repcadence.session import run_concurrently

UNKNOWN = "unknown"

_NUM_BLANK_WINDOWS = 400
# Licence names with fewer notices are upweighted as if they had this many.
_NOTICES_PER_NAME = 16
_CLASSIFIER_PARAMS = {
    "family": "multinomial",
    "weightCol": "weight",
    "regParam": 3e-5,
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}
_TEMPERATURES = (0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_LOGIT_OFFSETS = (-2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _build_notices_df(
    spark: SparkSession, notices_by_family: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = F.explode(
        _json_literal(notices_by_family, "map<string, array<string>>")
    ).alias("family", "texts")
    families_df = spark.range(1, numPartitions=1).select(entries)
    return materialize(
        text.parse_notices(
            families_df.select("family", F.explode("texts").alias("notice"))
        )
    )


def _softmax(logits: Column) -> Column:
    def inverse_probability(logit: Column) -> Column:
        return F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit))

    return F.transform(logits, lambda logit: 1 / inverse_probability(logit))


def _is_held_out(*cols: Column | str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(4)) == 0


def _build_notice_windows(notices: DataFrame) -> DataFrame:
    """Build labelled training windows from parsed notices.

    A window is labelled with its notice's ``family`` if it contains the licence name in context,
    and with ``UNKNOWN`` if it does not overlap the name.

    A phrasing is ``held_out`` across all licences, and an unlisted licence across all phrasings. A
    name with only one notice is upweighted and never held out, as it has no other training data.
    """
    start = F.col("start")
    name_start = F.col("name_at")
    name_length = F.size("name")
    overlap = F.least(start + WINDOW_WORDS, name_start + name_length) - F.greatest(
        start, name_start
    )
    has_context = F.size("window") >= F.least(
        name_length + 1, F.size("words"), F.lit(WINDOW_WORDS)
    )
    family = (
        F.when((overlap <= 0) | (F.col("family") == UNKNOWN), UNKNOWN)
        .when(
            has_context & (overlap == F.least(name_length, F.lit(WINDOW_WORDS))),
            F.col("family"),
        )
        .alias("family")
    )
    in_holdout = _is_held_out(F.slice("words", 1, name_start))
    in_holdout |= (F.col("family") == UNKNOWN) & _is_held_out("name")
    weight = F.greatest(_NOTICES_PER_NAME / F.max("count"), F.lit(1))
    return (
        notices.join(F.broadcast(notices.groupBy("name").count()), "name")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1 - WINDOW_WORDS), F.size("words") - 1))
        )
        .withColumn("window", text.slice_window("words", start))
        .select(
            family,
            "window",
            (in_holdout & (F.col("count") > 1)).alias("held_out"),
            "count",
        )
        .dropna()
        .groupBy("family", "window")
        .agg(F.bool_and("held_out").alias("held_out"), weight.alias("weight"))
        .withColumn("is_ordinary", F.lit(False))
    )


def _sample_background_windows(
    docs: DataFrame, notices: DataFrame, max_sentences: int
) -> DataFrame:
    """Build negative examples from the first window of sampled corpus sentences, plus empty windows.

    Without the empty windows, a model trained on an English corpus would learn that the absence of
    common words indicates a licence.
    """
    licence_phrases = (
        notices.select(text.name_with_neighbour(F.col("name"))).distinct().collect()
    )
    sampled_df = (
        text.split_sentences(
            sample_by_hash(docs.select("doc_id", "text"), max_sentences // 4, "text")
        )
        .orderBy(F.xxhash64("key", "line", "words"))
        .limit(max_sentences)
        .where(
            ~text.join_padded("words").rlike(
                "|".join(f" {phrase} " for (phrase,) in licence_phrases)
            )
        )
        .select(
            F.slice("words", 1, WINDOW_WORDS).alias("window"), _is_held_out("words")
        )
    )
    blanks_df = docs.sparkSession.range(_NUM_BLANK_WINDOWS, numPartitions=1).select(
        F.array(), _is_held_out("id")
    )
    return sampled_df.union(blanks_df).select(
        F.lit(UNKNOWN), "*", F.lit(1.0), F.lit(True)
    )


@dataclass(frozen=True)
class LicenceClassifier:
    """A logistic regression classifier for licence families.

    ``weights`` maps each n-gram to one coefficient per class: ``UNKNOWN`` first, then each family.
    Frequent n-grams come first because Spark map lookups are linear scans.
    """

    notices: Mapping[str, Sequence[str]]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        max_background_sentences: int = 2_000,
    ) -> "LicenceClassifier":
        """Train on ``notices``, with up to ``max_background_sentences`` negatives from ``docs``.

        ``docs`` may be empty, since the built-in negative examples are always included.
        """
        spark = docs.sparkSession
        notices_df = _build_notices_df(spark, {**notices, UNKNOWN: NEGATIVE_EXAMPLES})
        positives_df = notices_df.where(F.col("family") != UNKNOWN)
        background_df = _sample_background_windows(
            docs, positives_df, max_background_sentences
        )
        label = (
            F.array_position(F.lit([UNKNOWN, *notices]), F.col("family")) - 1
        ).alias("label")
        ngrams = text.extract_ngrams(F.col("window")).alias("ngrams")
        windows_df = _build_notice_windows(notices_df).union(background_df)
        labelled_df = windows_df.select(
            label, ngrams, "held_out", "weight", "is_ordinary"
        )
        notice_ngrams_df = notices_df.select(
            F.explode(text.extract_ngrams(F.col("words"))).alias("ngram")
        )
        with saved_briefly(
            labelled_df.repartition(1).sortWithinPartitions(labelled_df.columns)
        ) as examples_df:
            ngrams_df = examples_df.select(
                F.explode("ngrams").alias("ngram"), "is_ordinary"
            )
            ngrams_df = ngrams_df.join(
                F.broadcast(notice_ngrams_df), "ngram", "left_semi"
            )
            ngrams_df = ngrams_df.groupBy("ngram").agg(F.count_if("is_ordinary"))
            vocabulary = [
                ngram
                for _, ngram in sorted((-n, ngram) for ngram, n in ngrams_df.collect())
            ]
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "ngrams", "features"
            )

            def fit_model(train_df: DataFrame) -> "LicenceClassifier":
                regression = LogisticRegression(**_CLASSIFIER_PARAMS).fit(
                    vectorizer.transform(train_df)
                )
                weights = dict(
                    zip(vocabulary, regression.coefficientMatrix.toArray().T.tolist())
                )
                return cls(
                    notices, weights, regression.interceptVector.toArray().tolist()
                )

            full_model, calibration_model = run_concurrently(
                spark, fit_model, [examples_df, examples_df.where(~F.col("held_out"))]
            )
            return full_model._calibrated(
                *calibration_model._best_calibration(examples_df.where("held_out"))
            )

    def _logits(self, ngrams: Column) -> Column:
        weights = _json_literal(self.weights, "map<string, array<double>>")
        return F.aggregate(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights))),
            _json_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def _best_calibration(self, holdout_df: DataFrame) -> Sequence[float]:
        """Grid search for the temperature and ``UNKNOWN`` logit offset that minimize log loss."""
        grid = _json_literal(
            list(product(_TEMPERATURES, _UNKNOWN_LOGIT_OFFSETS)), "array<array<double>>"
        )
        logits = self._logits(F.col("ngrams")).alias("logits")
        trials_df = holdout_df.select("label", logits).withColumn(
            "setting", F.explode(grid)
        )
        temperature = F.col("setting")[0]
        unknown_offset = F.col("setting")[1]
        shifted_logits = F.transform(
            "logits", lambda x, i: x + unknown_offset * (i == 0).cast("int")
        )
        exp_logits = F.transform(
            shifted_logits, lambda logit: F.exp(logit / temperature)
        )
        normalizer = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        loss = F.log(normalizer / F.get("odds", F.col("label").cast("int")))
        losses_df = (
            trials_df.withColumn("odds", exp_logits).groupBy("setting").agg(F.avg(loss))
        )
        return min((loss, setting) for setting, loss in losses_df.collect())[1]

    def _calibrated(
        self, temperature: float, unknown_offset: float
    ) -> "LicenceClassifier":
        unknown_intercept, *family_intercepts = self.intercepts
        return replace(
            self,
            weights={
                ngram: [x / temperature for x in row]
                for ngram, row in self.weights.items()
            },
            intercepts=[
                x / temperature
                for x in (unknown_intercept + unknown_offset, *family_intercepts)
            ],
        )

    def cue_words(self) -> list[str]:
        """Return the words used to prefilter windows.

        A window must contain at least one of them for any family to outscore ``UNKNOWN``. The
        pruned words are frequent ones that cannot put a family ahead, even in a window filled with
        their highest-weighted n-grams.
        """
        words = [ngram for ngram in self.weights if " " not in ngram]
        word_to_index = {word: i for i, word in enumerate(words)}
        ngram_word_indices = np.array(
            [
                [word_to_index[ngram.split()[pos]] for pos in (0, -1)]
                for ngram in self.weights
            ]
        )
        is_bigram = np.array([" " in ngram for ngram in self.weights])
        logits = np.array([self.intercepts, *self.weights.values()])
        base_margin, ngram_margins = np.split(logits[:, 1:] - logits[:, :1], [1])
        is_pruned = np.zeros(len(words), bool)
        for word_index in range(len(words)):
            is_pruned[word_index] = True
            margins_by_order = (
                ngram_margins[is_pruned[ngram_word_indices].all(axis=1) & mask]
                for mask in (is_bigram, ~is_bigram)
            )
            max_gain = sum(
                np.sort(margins.clip(0), axis=0)[-WINDOW_WORDS:].sum(axis=0)
                for margins in margins_by_order
            )
            is_pruned[word_index] = (base_margin + max_gain <= 0).all()
        return [word for word, pruned in zip(words, is_pruned) if not pruned]

    def predictions(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Predict ``family`` and ``probability`` per ``window``, filtered by ``min_probability``."""
        class_probabilities = F.arrays_zip(
            F.lit([UNKNOWN, *self.notices]).alias("family"),
            _softmax(F.col("logits")).alias("probability"),
        )

        def is_likely_licence(prediction: Column) -> Column:
            return (prediction.family != UNKNOWN) & (
                prediction.probability >= min_probability
            )

        outscores_unknown = F.array_max("logits") > F.col("logits")[0]
        return (
            text.split_sentences(docs)
            .select(
                "key",
                "line",
                F.inline(text.find_cue_windows(F.col("words"), self.cue_words())),
            )
            .withColumn("logits", self._logits(text.extract_ngrams(F.col("window"))))
            .select(
                "*",
                F.inline(
                    F.when(
                        outscores_unknown,
                        F.filter(class_probabilities, is_likely_licence),
                    )
                ),
            )
        )

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = 0.65,
    ) -> DataFrame:
        """Detect licences in each row of ``docs``.

        Returns ``doc_id``, the confirmed ``families``, the most probable of them as ``licence``
        with its ``probability``, and all ``findings``.

        A paragraph is a run of lines that continues until a line ends a sentence. Each finding has
        its paragraph's first ``line`` (zero-based), ``family``, ``probability``, the closest
        ``notice``, the ``similarity`` to that notice, and a ``confirmed`` flag. Unconfirmed
        findings are reported only for paragraphs with no confirmed finding.

        Text is never truncated. With no confirmed finding, as for null or empty text, the licence
        is ``UNKNOWN`` and the probability is null. Ties go to the family whose name sorts last.
        Null ids, duplicate ids and duplicate rows are preserved, other columns are ignored, and
        empty input produces empty output.
        """
        templates = text.build_templates(
            _build_notices_df(docs.sparkSession, self.notices)
        )
        matches_df = text.with_closest_template(
            self.predictions(docs, min_probability), templates
        )
        similarity = F.col("closest.similarity")
        finding = F.struct(
            "line",
            "family",
            "probability",
            F.when(similarity > 0, F.col("closest.notice")).alias("notice"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )
        ranking_key = F.struct(finding["confirmed"], "probability", "closest")
        confirmed = F.filter("findings", lambda x: x.confirmed)
        reported = F.when(F.size(confirmed) > 0, confirmed).otherwise(F.col("findings"))
        findings_df = (
            matches_df.groupBy("key", "line", "family")
            .agg(F.max_by(finding, ranking_key).alias("finding"))
            .groupBy("key", "line")
            .agg(F.collect_list("finding").alias("findings"))
            .groupBy("key")
            .agg(F.array_sort(F.flatten(F.collect_list(reported))).alias("findings"))
        )
        ranking_fields = (
            confirmed[name].alias(name) for name in ("probability", "family")
        )
        best_match = F.array_max(F.arrays_zip(*ranking_fields))
        return (
            with_dedup_key(docs)
            .join(findings_df, "key", "left")
            .withColumn("findings", F.coalesce("findings", F.array()))
            .select(
                "key.doc_id",
                F.coalesce(best_match.family, F.lit(UNKNOWN)).alias("licence"),
                best_match.probability.alias("probability"),
                F.array_sort(F.array_distinct(confirmed.family)).alias("families"),
                "findings",
            )
        )
