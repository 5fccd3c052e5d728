"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative word count of its source, including the document, divided by the source's target. Sorting
by finish time interleaves the queues so that the target proportions hold throughout the mix. The
mix ends when the word budget is exhausted. Documents are never split, so each source deviates from
its share by less than one document.

The implementation uses only the DataFrame API. Running totals are computed over ordered slices, so
neither a large source nor a long list of sources has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.llm.steps import with_dedup_key, materialize
from repcadence.llm.words import word_count
from repcadence.operators.joins import lookup_join, null_safe_join
from repcadence.operators.ranking import with_preceding_row_count


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The word budget is ``budget_share`` times the corpus word count, and each document is sampled at
    most ``epochs`` times.
    """

    budget_share: float = 1.0
    epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "a mix needs at least one epoch and a budget that is not negative"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, with nulls last.
    """
    ranked = with_preceding_row_count(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    index = (F.col("rows_ahead") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in cycle])[index].alias("weight")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return the ``source_size`` and ``target`` of each source, and the total word budget.

    If a source cannot meet its share within the epoch limit, the shortfall is redistributed among
    the other sources by weight.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = materialize(null_safe_join(source_sizes, weights, ["source"], "left"))
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * config.epochs
    budget = (
        sources.agg(coalesce_zero(F.sum("source_size"))).first()[0]
        * config.budget_share
    )

    words_per_weight, previous = 0.0, -1.0
    while words_per_weight > previous:
        previous = words_per_weight
        is_capped = capacity <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            coalesce_zero(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if uncapped_weight:
            words_per_weight = max(previous, (budget - capped_words) / uncapped_weight)
    target = F.least(capacity, weight * words_per_weight).alias("target")
    return sources.select("source", "source_size", target), budget


def _build_schedule(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document sizes and a schedule with one row per sampled copy of a document."""
    size = word_count("row.text").alias("size")
    row_id = F.monotonically_increasing_id()
    doc_sizes = materialize(
        with_dedup_key(docs).select("key", "row.source", size, row_id.alias("number"))
    )
    targets, budget = _compute_source_targets(doc_sizes, weights, config)
    doc_sizes = lookup_join(doc_sizes, targets, ["source"], ["number"], null_safe=True)

    queued = doc_sizes.where((F.col("size") > 0) & (F.col("target") > 0))
    queued = queued.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(config.epochs)))
    )
    queued = queued.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "epoch", "key.doc_id")
    )
    queued = with_preceding_row_count(
        queued, ["source"], ["epoch", "draw", "key", "number"], "size"
    )
    finish_time = ((F.col("rows_ahead") + F.col("size")) / F.col("target")).alias(
        "finish"
    )
    finish_times = queued.select("key", "number", "source", "size", finish_time)

    interleaved = with_preceding_row_count(
        finish_times, [], ["finish", "source"], "size"
    )
    schedule = interleaved.where(F.col("rows_ahead") + F.col("size") <= budget)
    return doc_sizes, schedule.select(
        "key", "number", F.col("rows_ahead").alias("position")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row of ``docs`` is sampled, given a ``weight`` per ``source``.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    the number of ``copies``, the total words ``taken``, and ``first_position`` as a word offset.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and duplicate weight entries resolve to the maximum. Null or empty text has size 0 and is never
    sampled. Every row is a separate document, even with a null or duplicate id. Ties in finish time
    are broken by source name, so reruns are deterministic. Long texts are never truncated. Other
    columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes, schedule = _build_schedule(docs, weights, config)
    sample_counts = schedule.groupBy("number").agg(
        F.count("*").alias("copies"), F.min("position").alias("first_position")
    )
    copies = coalesce_zero(F.col("copies"))
    return doc_sizes.join(sample_counts, "number", "left").select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "first_position",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    position: str | None = None,
) -> DataFrame:
    """Return the input rows in mix order, each repeated as many times as ``plan_mix`` samples it.

    If ``position`` is set, the rows are left unsorted and a column of that name holds each row's
    word offset in the mix. Packing by that column then sorts the texts only once.
    """
    _, schedule = _build_schedule(docs, weights, config)
    # Plain numeric join keys let the deduplication and the join share one shuffle.
    join_keys = {"id_hash": F.xxhash64("key.doc_id"), "digest": F.col("key.digest")}
    schedule = materialize(
        schedule.withColumns(join_keys).select(*join_keys, "position")
    )
    unique_docs = (
        with_dedup_key(docs)
        .withColumns(join_keys)
        .drop("key")
        .dropDuplicates(list(join_keys))
    )
    mixed = lookup_join(
        schedule,
        unique_docs,
        list(join_keys),
        ["position"],
        "inner",
        may_broadcast=False,
    )
    if position is None:
        return mixed.orderBy("position").select("row.*")
    row_with_position = F.col("row").withField(position, F.col("position"))
    return mixed.select(row_with_position.alias("row")).select("row.*")
