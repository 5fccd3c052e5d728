"""Katz backoff n-gram language model for scoring documents against a corpus (Katz, 1987).

A document is tokenized into words, with A-Z lowercased, followed by one end token. No training
n-grams are pruned. Counts up to ``MAX_DISCOUNTED_COUNT`` are discounted with Good-Turing, and the
leftover probability mass in each context is redistributed to the tokens unseen in that context, in
proportion to their probability in the next lower-order context.

Discounted counts are fixed-point integers in units of ``1 / FIXED_POINT_SCALE``, so the sums behind
each backoff weight are exact regardless of aggregation order, and the probabilities in every
context sum to one.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from repcadence.llm import tallies, varints
from repcadence.llm.blocks import apply_in_blocks
from repcadence.llm.steps import with_dedup_key, materialize, saved_briefly
from repcadence.llm.tallies import PARCELS, ShardedCounts
from repcadence.llm.words import hash_and_count_words
from repcadence.sources.folders import Folder

MAX_DISCOUNTED_COUNT = 5
FIXED_POINT_SCALE = 1 << 16
# Caps the broadcast list of frequent words. Affects only shuffle size, not results.
MAX_SHORT_CODES = 1 << 20

_END_TOKEN = 0
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"
# Encoded text is about a third of the size of plain text.
_ENCODED_BLOCK_BYTES = tallies.BLOCK_BYTES // 3


@dataclass(frozen=True)
class CorpusCounts:
    """Summary statistics of the training corpus.

    ``counts_of_counts[n - 1][r]`` is the number of n-grams that occur ``r`` times.
    """

    documents: int
    tokens: int
    vocabulary: int
    counts_of_counts: list[list[int]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the n-gram counts after Good-Turing discounting, in fixed-point units."""
        discounts = np.array(
            [*good_turing_discounts(self.counts_of_counts[order - 1]), 0], np.uint64
        )
        return (
            counts * FIXED_POINT_SCALE
            - discounts[np.minimum(counts, len(discounts) - 1)]
        )

    def spare_for_new_words(self) -> int:
        unigram_histogram = self.counts_of_counts[0]
        return sum(
            discount * n
            for discount, n in zip(
                good_turing_discounts(unigram_histogram), unigram_histogram
            )
        )


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[int]:
    """Return the fixed-point discount for each count from 0 to ``MAX_DISCOUNTED_COUNT``.

    A count is not discounted if its estimated discount ratio is not between 0 and 1, which can
    happen in a tiny corpus.
    """
    n = counts_of_counts
    cutoff = MAX_DISCOUNTED_COUNT + 1
    correction = cutoff * n[cutoff] / n[1] if n[1] else 1

    def compute_discount(count: int) -> int:
        if not count or not n[count] or correction >= 1:
            return 0
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return (
            int((1 - ratio) * count * FIXED_POINT_SCALE)
            if 1 / FIXED_POINT_SCALE < ratio < 1
            else 0
        )

    return [compute_discount(count) for count in range(cutoff)]


def _hash_words(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a 56-bit hash of each word and the number of words in each document."""
    hashes, doc_lengths = hash_and_count_words(batch["text"])
    return hashes >> 8, doc_lengths


def _find_frequent_words(texts: DataFrame, num_shards: int) -> DataFrame:
    """Return up to ``MAX_SHORT_CODES`` frequent words, chosen from each shard's top words."""

    def count_words(batch: pa.Table) -> pa.Table:
        word_hashes, _ = _hash_words(batch)
        return tallies.count_keys(word_hashes[:, None], num_shards)

    def select_top_words(shard_batches: pa.Table) -> pa.Table:
        word_hashes = tallies.keys_of(shard_batches)
        counts = tallies.decode_amounts(shard_batches)
        word_counts = pd.Series(
            counts[:, 0].astype(np.int64), word_hashes[:, 0].astype(np.int64)
        )
        top_words = word_counts.nlargest(
            (MAX_SHORT_CODES // num_shards + 1) * len(shard_batches)
        )
        return pa.table(
            {"word": top_words.index.to_numpy(), "count": top_words.to_numpy()}
        )

    totals_df = tallies.merge_shard_totals(
        tallies.map_blocks(texts, count_words, PARCELS), num_shards
    )
    candidates_df = tallies.map_blocks(
        totals_df, select_top_words, "word long, count long"
    )
    return materialize(
        candidates_df.orderBy(F.desc("count"), "word").limit(MAX_SHORT_CODES)
    )


def _encode_documents(docs: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` varint codes: ranks for frequent words, else hashes."""
    ranked_words = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        pd.Index(ranked_words["word"], np.uint64)
    )

    def encode_batch(batch: pa.Table) -> pa.Table:
        word_hashes, doc_lengths = _hash_words(batch)
        ranks = (broadcast_index.value.get_indexer(word_hashes) + 1).astype(np.uint64)
        codes = np.insert(
            np.where(ranks > 0, ranks, word_hashes), np.cumsum(doc_lengths), _END_TOKEN
        )
        batch = batch.append_column("n_tokens", [doc_lengths + 1]).drop_columns("text")
        return batch.append_column("codes", varints.encode(codes, doc_lengths + 1))

    schema = (
        StructType([*docs.drop("text").schema])
        .add("n_tokens", "long")
        .add("codes", "binary")
    )
    return tallies.map_blocks(docs, encode_batch, schema)


def _extract_ngrams(batch: pa.Table, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each document with end tokens."""
    columns = [varints.decode(batch["codes"])]
    doc_offsets = varints.sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_offsets] = _END_TOKEN
    return np.column_stack(columns)


def _count_ngrams(
    encoded_df: DataFrame, order: int, num_shards: int, width: int
) -> ShardedCounts:
    def count_batch(batch: pa.Table) -> pa.Table:
        return tallies.count_keys(_extract_ngrams(batch, order), num_shards, width)

    partial_counts_df = tallies.map_blocks(
        encoded_df, count_batch, PARCELS, _ENCODED_BLOCK_BYTES
    )
    return ShardedCounts(
        materialize(tallies.merge_shard_totals(partial_counts_df, num_shards)),
        num_shards,
        width,
    )


def _compute_counts_of_counts(table: ShardedCounts) -> list[int]:
    """Return the histogram of n-gram counts for Good-Turing. The last bin holds all higher counts."""
    num_bins = MAX_DISCOUNTED_COUNT + 3

    def compute_histogram(shard_batches: pa.Table) -> pa.Table:
        counts = np.minimum(
            tallies.decode_amounts(shard_batches)[:, 0], num_bins - 1
        ).astype(np.int64)
        return pa.table(
            {
                "count": np.arange(num_bins),
                "ngrams": np.bincount(counts, minlength=num_bins),
            }
        )

    partial_histograms_df = tallies.map_blocks(
        table.parcels, compute_histogram, "count long, ngrams long"
    )
    histogram = dict(partial_histograms_df.groupBy("count").sum("ngrams").collect())
    return [histogram.get(count, 0) for count in range(num_bins)]


def _add_backoff_sums(
    contexts: ShardedCounts, ngrams: ShardedCounts, order: int, corpus: CorpusCounts
) -> ShardedCounts:
    """Add to each context the two sums over its n-grams that determine its backoff weight.

    These are the leftover mass from discounting, and the mass of the same final tokens in the
    lower-order context, which must be excluded from redistribution.
    """
    num_shards = contexts.shards

    def get_suffix_keys(shard_batches: pa.Table) -> list[np.ndarray]:
        return [tallies.keys_of(shard_batches)[:, 1:]]

    def compute_partial_sums(shard_batches: pa.Table, lookup: Callable) -> pa.Table:
        keys = tallies.keys_of(shard_batches)
        counts = tallies.decode_amounts(shard_batches)[:, 0]
        leftover_mass = counts * FIXED_POINT_SCALE - corpus.discounted(order, counts)
        covered_mass = corpus.discounted(order - 1, lookup(0, keys[:, 1:])[:, 0])
        amounts = np.column_stack([np.zeros_like(counts), leftover_mass, covered_mass])
        return tallies.to_shard_batches(keys[:, :-1], amounts, num_shards)

    blocks_df = ngrams.parcels.withColumnRenamed("shard", "block")
    partial_sums_df = tallies.lookup_totals(
        blocks_df, [contexts], get_suffix_keys, compute_partial_sums, PARCELS
    )
    merged_df = tallies.merge_shard_totals(
        partial_sums_df.unionByName(contexts.parcels), num_shards
    )
    return ShardedCounts(materialize(merged_df), num_shards, contexts.width)


def _compute_token_probabilities(
    entries: Sequence[np.ndarray], doc_offsets: np.ndarray, corpus: CorpusCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability given ``entries``, and the total mass of its context.

    ``entries[n - 1]`` holds the table row for the n-gram ending at each token, followed by one
    extra row for the start-of-document context.
    """
    order = len(entries)
    if order == 0:
        return 1 / (corpus.tokens + 1), 1
    if order == 1:
        context_count = corpus.tokens
        leftover_mass = corpus.spare_for_new_words()
        covered_mass = 0
    else:
        context_indices = np.arange(len(entries[-2]) - 1) - 1
        context_indices[doc_offsets] = -1
        context_count, leftover_mass, covered_mass = (
            entries[-2].take(context_indices, axis=0).view(np.int64).T
        )
        context_count[doc_offsets] = corpus.documents
    pseudocount = (leftover_mass == 0) * FIXED_POINT_SCALE
    total_mass = context_count * FIXED_POINT_SCALE + pseudocount
    lower_order_probs, lower_order_mass = _compute_token_probabilities(
        entries[:-1], doc_offsets, corpus
    )
    backoff_weight = (
        (leftover_mass + pseudocount)
        / total_mass
        * lower_order_mass
        / (lower_order_mass - covered_mass)
    )
    counts = entries[-1][:-1, 0]
    return (
        np.where(
            counts > 0,
            corpus.discounted(order, counts) / total_mass,
            backoff_weight * lower_order_probs,
        ),
        total_mass,
    )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff language model.

    ``tables[n - 1]`` holds each n-gram's count and, except at the highest order, its backoff sums.

    Two rules prevent zero probabilities. A context with no leftover mass gets a pseudocount of one
    for unseen tokens. The leftover unigram mass is split evenly across out-of-vocabulary words,
    whose number is taken to be the training token count plus one.
    """

    tables: Sequence[ShardedCounts]
    frequent_words: DataFrame
    corpus: CorpusCounts

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> "KatzModel":
        """Fit the model by counting the n-grams in the ``text`` column up to ``order``.

        Null text is treated as empty, and rows are not deduplicated. A model fitted on an empty
        DataFrame assigns probability 1 to every token.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        texts = docs.select("text")
        num_shards = tallies.estimate_num_partitions(
            texts, tallies.total_text_bytes(texts)
        )
        frequent_words = _find_frequent_words(texts, num_shards)
        with saved_briefly(_encode_documents(texts, frequent_words)) as encoded_df:
            num_documents, num_tokens = encoded_df.agg(
                F.count("*"), F.sum("n_tokens")
            ).first()
            counts = [
                _count_ngrams(encoded_df, n, num_shards, width=1 if n == order else 3)
                for n in range(1, order + 1)
            ]
        histograms = [_compute_counts_of_counts(table) for table in counts]
        corpus = CorpusCounts(
            num_documents, num_tokens or 0, sum(histograms[0]), histograms
        )
        contexts = [
            _add_backoff_sums(counts[n - 1], counts[n], n + 1, corpus)
            for n in range(1, order)
        ]
        return cls([*contexts, counts[-1]], frequent_words, corpus)

    def score(self, docs: DataFrame, per_token: bool = False) -> DataFrame:
        """Score each row of ``docs``, including rows with a null or duplicate ``doc_id``.

        ``score`` is the log10 probability of the document's ``n_tokens`` tokens, of which
        ``n_known`` occur in the training corpus. ``unigram_score`` is a baseline log10 probability
        under a unigram model with add-one smoothing. ``per_token`` adds each token's log10
        probability as ``token_scores``.

        Null or empty text has only the end token, and long text is not truncated. Identical texts
        get identical scores, columns other than ``doc_id`` and ``text`` are ignored, and empty
        input produces empty output.
        """
        corpus, order = self.corpus, len(self.tables)

        def get_lookup_keys(batch: pa.Table) -> list[np.ndarray]:
            ngrams = np.vstack(
                [_extract_ngrams(batch, order), np.full(order, _END_TOKEN, np.uint64)]
            )
            return [ngrams[:, -n:] for n in range(1, order + 1)]

        def score_batch(batch: pa.Table, lookup: Callable) -> pa.Table:
            doc_offsets = varints.sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            entries = [
                lookup(table_index, keys)
                for table_index, keys in enumerate(get_lookup_keys(batch))
            ]
            log_probs = np.log10(
                _compute_token_probabilities(entries, doc_offsets, corpus)[0]
            )
            counts = entries[0][:-1, 0]
            unigram_probs = (counts + 1) / (corpus.tokens + corpus.vocabulary + 1)
            score_columns = {
                "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_offsets),
                "score": np.add.reduceat(log_probs, doc_offsets),
            }
            if per_token:
                score_columns["token_scores"] = np.split(log_probs, doc_offsets[1:])
            return pa.table(
                {"key": batch["key"], "n_tokens": batch["n_tokens"], **score_columns}
            )

        def score_blocks(texts: DataFrame, _: int) -> DataFrame:
            schema = StructType(
                [texts.schema["key"], *StructType.fromDDL(_SCORES_SCHEMA)]
            )
            if per_token:
                schema.add("token_scores", ArrayType(DoubleType()))
            encoded_df = _encode_documents(texts, self.frequent_words)
            return tallies.lookup_totals(
                encoded_df, self.tables, get_lookup_keys, score_batch, schema
            )

        texts = with_dedup_key(docs.select("doc_id", "text")).select("key", "row.text")
        scored_df = apply_in_blocks(texts, score_blocks)
        return scored_df.select("key.doc_id", *scored_df.drop("key").columns)

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, once the data is complete."""
        folder = Folder(self.frequent_words.sparkSession, path)
        self.frequent_words.write.parquet(f"{folder.path}/frequent_words")
        for order, table in enumerate(self.tables, start=1):
            table.parcels.write.parquet(f"{folder.path}/ngrams/order={order}")
        shapes = [(table.shards, table.width) for table in self.tables]
        folder.create_text(
            "model.json", json.dumps({"tables": shapes, **asdict(self.corpus)})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text("model.json"))
        tables = [
            ShardedCounts(
                spark.read.schema(PARCELS).parquet(
                    f"{folder.path}/ngrams/order={order}"
                ),
                *shape,
            )
            for order, shape in enumerate(metadata.pop("tables"), start=1)
        ]
        frequent_words = spark.read.parquet(f"{folder.path}/frequent_words")
        return cls(tables, frequent_words, CorpusCounts(**metadata))
