"""Rule-based quality filtering that reads each text once and stores failures as a bitmask.

The metrics table holds each document's measurements and one failure bit per rule. A policy is a
versioned bitmask of the rules to enforce. Applying a different policy, comparing policies, or
running rule ablations reads only the metrics table, which takes a few bytes per document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.llm.measurements import measure_text
from repcadence.llm.steps import materialize


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[Column], Column]:
    return lambda m: 100 * m[numerator] > percent * m[denominator]


# Failure condition per rule. A rule's index is its bit in stored metrics, so append new rules last.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_passages": _exceeds_percent(30, "n_repeat_words", "n_words"),
    "many_symbols": _exceeds_percent(25, "n_symbols", "n_words"),
    "repeated_lines": _exceeds_percent(50, "n_dup_lines", "n_lines"),
    "shouting": _exceeds_percent(50, "n_capitals", "n_letters"),
    "few_letters": lambda m: 100 * m["n_letters"] < 50 * m["word_chars"],
    "overlong_words": lambda m: m["word_chars"] > 20 * m["n_words"],
    "one_word_dominates": _exceeds_percent(50, "n_top_word", "n_words"),
    "cut_off_lines": lambda m: 2 * m["n_cut_lines"]
    > F.greatest(m["n_lines"], F.lit(4)),
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of ``rules``. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def objections(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(sum(RULE_BITS[name] for name in set(self.rules)))

    def keeps(self, failure_bits: Column) -> Column:
        return self.objections(failure_bits) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
        "overlong_words",
        "one_word_dominates",
        "cut_off_lines",
    ),
)


def _failure_bits(measurements: Column) -> Column:
    return sum(
        fails(measurements).cast("long") * RULE_BITS[name]
        for name, fails in RULES.items()
    )


def _decode_rule_names(bits: Column) -> Column:
    names = (F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items())
    return F.array_compact(F.array(*names))


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store and return each row's ``doc_id``, measurements and ``failure_bits``.

    The table is written to a new Parquet directory at ``path``, or by default to the application's
    scratch space. Null or empty text has all-zero measurements and fails ``too_short``. Rows are
    evaluated independently, so null and duplicate ids pass through. A value exactly at a rule's
    threshold passes. Long texts are not truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    rows = docs.select("doc_id", measure_text("text").alias("measured"))
    bits = _failure_bits(F.col("measured")).alias("failure_bits")
    metrics = rows.select("doc_id", "measured.*", bits)
    if path is None:
        return materialize(metrics)
    metrics.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy_version``, a ``kept`` flag and any rejection ``reasons`` to each row."""
    bits = F.col("failure_bits")
    return metrics.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(bits),
            "reasons": F.array_join(_decode_rule_names(policy.objections(bits)), ","),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the input rows that pass the policy.

    Rules are evaluated as in ``build_quality_metrics``, but inline, so no join is needed.
    """
    return docs.where(policy.keeps(_failure_bits(measure_text("text"))))


def _aggregate_failure_patterns(metrics: DataFrame) -> DataFrame:
    """Count documents and words for each observed combination of rule failures."""
    totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return metrics.groupBy("failure_bits").agg(*totals)


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Measure the effect of removing each ``rule`` from the policy, or adding it.

    ``failing`` counts the documents that fail the rule. ``decided_documents`` and ``decided_words``
    count those whose outcome depends on that rule alone. ``implies`` lists the other rules that
    every failing document also fails. Rules with no failures are omitted.
    """
    bits, bit = F.col("failure_bits"), F.col("bit")
    rule_map = F.create_map(*(F.lit(x) for entry in RULE_BITS.items() for x in entry))
    other_bits = bits.bitwiseXOR(bit)
    passes_other_rules = policy.keeps(other_bits).cast("long")
    return (
        _aggregate_failure_patterns(metrics)
        .select("*", F.explode(rule_map).alias("rule", "bit"))
        .where(bits.bitwiseAND(bit) != 0)
        .groupBy("rule", (~policy.keeps(bit)).alias("in_policy"))
        .agg(
            F.sum("documents").alias("failing"),
            F.sum(passes_other_rules * F.col("documents")).alias("decided_documents"),
            F.sum(passes_other_rules * F.col("words")).alias("decided_words"),
            _decode_rule_names(F.bit_and(other_bits)).alias("implies"),
        )
    )


def compare_policies(
    metrics: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    bits = F.col("failure_bits")
    kept_flags = before.keeps(bits).alias("kept_before"), after.keeps(bits).alias(
        "kept_after"
    )
    totals = (F.sum(name).alias(name) for name in ("documents", "words"))
    return _aggregate_failure_patterns(metrics).groupBy(*kept_flags).agg(*totals)
