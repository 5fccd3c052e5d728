"""Score texts for toxicity with a factorization machine over hashed terms.

A linear bag-of-words model cannot learn that an insult and a group name are harmless separately
but toxic together. A factorization machine captures this through pairwise interactions.

Training makes two passes over the labelled texts. The first aggregates term statistics by label and
selects the most discriminative terms, plus the most frequent ones, which may matter only through
interactions. The second materializes each text's features for those terms, and the model is fitted
on these. Scoring is a single pass with no shuffle, and model size depends on the configuration
rather than on the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.llm import tallies
from repcadence.llm.factorization import FactorizationMachine, SparseRows
from repcadence.llm.logistic import probability
from repcadence.llm.steps import (
    get_consistent_labels,
    materialize,
    saved_briefly,
    sample_by_hash,
)
from repcadence.llm.terms import count_terms

# A term's feature value reaches 0.5 when it occurs once per this many words.
_HALF_SATURATION_WORDS = 100
# The z-score at which the prior scale of a term's factors reaches about half its maximum.
_SIGNIFICANCE_THRESHOLD = 6
# Fixed-point scale: feature values are summed as integer multiples of 1 / _STEPS.
_STEPS = 64
# Counting terms uses about five times as much memory as counting words.
_BLOCK_BYTES = tallies.BLOCK_BYTES // 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity model.

    The features are the ``telling_terms`` most discriminative and ``common_terms`` most frequent
    terms, each with ``factors`` latent factors. Training runs at most ``passes`` epochs over a
    sample of about ``most_examples`` labelled texts, or all of them if there are fewer. That limit
    also bounds the size of the broadcast label table.
    """

    telling_terms: int = 2048
    common_terms: int = 256
    factors: int = 4
    passes: int = 30
    most_examples: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if min(self.telling_terms, self.passes, self.most_examples) < 1:
            raise ValueError(
                "telling_terms, passes and most_examples must be at least 1"
            )


def _compute_term_values(texts: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Compute each text's length-normalized, saturating term frequencies, from 0 to 1."""
    row, term, count, word_counts = count_terms(texts)
    return SparseRows(
        row,
        term,
        count / (count + word_counts[row] / _HALF_SATURATION_WORDS),
        len(texts),
    )


def _extract_features(
    texts: pa.Array | pa.ChunkedArray, terms: np.ndarray
) -> SparseRows:
    """Return feature values for the sorted ``terms`` only, indexed by position in ``terms``."""
    row, term, value, num_rows = _compute_term_values(texts)
    feature_index = pc.index_in(term, pa.array(terms)).fill_null(-1).to_numpy()
    in_vocab = feature_index >= 0
    return SparseRows(row[in_vocab], feature_index[in_vocab], value[in_vocab], num_rows)


def _map_text_chunks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to chunks of consecutive texts of about ``_BLOCK_BYTES`` each."""
    chunk_ids = np.cumsum(pc.binary_length(texts).fill_null(0)) // _BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [func(texts[start:end]) for start, end in pairwise(boundaries)]
    )


def _aggregate_term_totals(examples: DataFrame) -> DataFrame:
    """Aggregate feature values for each ``term`` that occurs in at least two texts.

    Returns the sum over all texts (``in_all``), the sum over toxic texts (``in_toxic``) and the
    sum of squares (``squared``).
    """
    num_shards = tallies.estimate_num_partitions(
        examples, tallies.total_text_bytes(examples)
    )

    def aggregate_block(rows: pa.Table) -> pa.Table:
        row, term, value, _ = _compute_term_values(rows["text"])
        quantized = np.rint(value * _STEPS).astype(np.uint64)
        toxic_values = quantized * rows["label"].to_numpy().astype(np.uint64)[row]
        amounts = np.column_stack(
            [np.ones_like(quantized), quantized, toxic_values, quantized**2 // _STEPS]
        )
        return tallies.to_shard_batches(term[:, None], amounts, num_shards)

    def decode_totals(batches: pa.Table) -> pa.Table:
        amounts = tallies.decode_amounts(batches)[:, 1:].T / _STEPS
        column_names = ["term", "in_all", "in_toxic", "squared"]
        return pa.table(
            [tallies.keys_of(batches)[:, 0].astype(np.int64), *amounts], column_names
        )

    batches_df = tallies.map_blocks(
        examples, aggregate_block, tallies.PARCELS, _BLOCK_BYTES
    )
    totals_df = tallies.merge_shard_totals(batches_df, num_shards, least=2)
    schema = "term long, in_all double, in_toxic double, squared double"
    return tallies.map_blocks(totals_df, decode_totals, schema)


def _select_terms(
    totals_df: DataFrame, toxic_rate: float, config: TrainingConfig
) -> pa.Table:
    """Select the most discriminative and most frequent terms, sorted by term hash.

    ``surprise`` is the absolute z-score of a term's use in toxic texts against the base rate
    ``toxic_rate``. ``ratio`` is the smoothed log ratio of its use in toxic versus non-toxic texts.
    """
    in_all = F.col("in_all")
    in_toxic = F.col("in_toxic")
    variance = toxic_rate * (1 - toxic_rate) * (F.col("squared") + 1)
    scored_df = totals_df.withColumns(
        {
            "surprise": F.abs(in_toxic - toxic_rate * in_all) / F.sqrt(variance),
            "ratio": F.log(
                (in_toxic / toxic_rate + 2)
                / ((in_all - in_toxic) / (1 - toxic_rate) + 2)
            ),
        }
    )
    discriminative_df = scored_df.orderBy(F.desc("surprise"), "term").limit(
        config.telling_terms
    )
    frequent_df = scored_df.orderBy(in_all.desc(), "term").limit(config.common_terms)
    return discriminative_df.union(frequent_df).distinct().toArrow().sort_by("term")


def _fit_factorization_machine(
    examples: DataFrame,
    terms: pa.Table,
    num_examples: int,
    toxic_rate: float,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit the model. Most terms are noise, so priors shrink those with weak evidence towards zero."""
    log_ratio, z_score, sum_squares = (
        terms[name].to_numpy() for name in ("ratio", "surprise", "squared")
    )
    model_cls = FactorizationMachine
    tile_reps = (config.factors, 1)
    prior_scales = np.tile(
        0.05 + z_score**2 / (z_score**2 + _SIGNIFICANCE_THRESHOLD**2), tile_reps
    )
    initial_factors = np.random.default_rng(config.seed).normal(0, prior_scales / 10)
    curvature_scales = model_cls(
        num_examples, sum_squares, np.tile(3 * sum_squares, tile_reps)
    ).flat()
    return model_cls(
        math.log(toxic_rate / (1 - toxic_rate)), np.zeros(len(terms)), initial_factors
    ).fitted(
        examples,
        spreads=model_cls(10.0, 0.02 + log_ratio**2, prior_scales).flat(),
        curvatures=curvature_scales * toxic_rate * (1 - toxic_rate) / 4,
        passes=config.passes,
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A factorization ``machine`` and the sorted hashes of the ``terms`` it uses as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the full text of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Null, conflicting and unmatched labels are ignored, and duplicate labels count once. Every
        row with a labelled id is a training example, and null text is treated as empty. Unless
        both classes are present, the model predicts a constant: the toxic rate with add-one
        smoothing, which is 0.5 for empty input.
        """
        valid_labels = materialize(get_consistent_labels(labels, "toxic"))
        sampled_labels = F.broadcast(
            sample_by_hash(valid_labels, config.most_examples, "doc_id")
        )
        examples = (
            docs.select("doc_id", "text").join(sampled_labels, "doc_id").drop("doc_id")
        )
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if not 0 < num_toxic < num_examples:
            bias = math.log((num_toxic + 1) / (num_examples - num_toxic + 1))
            return cls(
                np.zeros(0, np.uint64),
                FactorizationMachine(bias, np.zeros(0), np.eye(0)),
            )

        with saved_briefly(_aggregate_term_totals(examples)) as totals_df:
            selected = _select_terms(totals_df, num_toxic / num_examples, config)
        terms = selected["term"].to_numpy().astype(np.uint64)

        def featurize(rows: pa.Table) -> pa.Table:
            columns = [
                *_extract_features(rows["text"], terms).to_lists(),
                rows["label"],
            ]
            return pa.table(columns, ["features", "values", "label"])

        schema = "features array<int>, values array<float>, label int"
        with saved_briefly(
            tallies.map_blocks(examples, featurize, schema, _BLOCK_BYTES)
        ) as train_df:
            return cls(
                terms,
                _fit_factorization_machine(
                    train_df, selected, num_examples, num_toxic / num_examples, config
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and interaction term ``pair_log_odds``.

        The score is the probability that the full text, of any length, is toxic. It depends only
        on the text, so identical texts score the same and other columns are ignored. Null or empty
        text scores the same as text with no known terms. Null ids, duplicate ids and duplicate
        rows are preserved, and empty input gives an empty result.
        """
        model = self.machine
        terms = self.terms
        field_names = ["score", "pair_log_odds"]

        def score_block(texts: pa.Array) -> pa.Array:
            linear_logits, pair_logits = model.logits(_extract_features(texts, terms))
            return pa.StructArray.from_arrays(
                [probability(linear_logits + pair_logits), pair_logits], field_names
            )

        @F.arrow_udf("score double, pair_log_odds double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return _map_text_chunks(texts, score_block)

        return docs.select("doc_id", score_udf("text").alias("scored")).select(
            "doc_id", "scored.*"
        )
