"""Run each corpus operator with default settings on a folder of ``<table name>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.llm.embedding_dedup import find_near_duplicate_vectors
from repcadence.llm.html_extraction import extract_main_text
from repcadence.llm.jaccard_join import find_near_duplicate_groups
from repcadence.llm.katz_model import KatzModel
from repcadence.llm.licence_scan import LicenceClassifier
from repcadence.llm.line_dedup import deduplicate_lines
from repcadence.llm.mixing import assign_cyclic_weights, plan_mix
from repcadence.llm.packing import pack_documents
from repcadence.llm.quality_ranking import rank_by_quality
from repcadence.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    build_quality_metrics,
)
from repcadence.llm.steps import materialize
from repcadence.llm.toxicity import ToxicityModel
from repcadence.llm.vector_codes import compress_vectors
from repcadence.operators.joins import lookup_join

_PASS_THRESHOLD = 0.3


def _read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by a deterministic hash of ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether it passes the filter."""
    evaluated_df = apply_policy(
        build_quality_metrics(_read_table(spark, folder, "documents"))
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        "reasons",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return pack_documents(_read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over 5-word shingles."""
    return find_near_duplicate_groups(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches, group and group representative at cosine similarity 0.95."""
    return find_near_duplicate_vectors(_read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(_read_table(spark, folder, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or fifty words from each text."""
    deduped_df = deduplicate_lines(
        _read_table(spark, folder, "documents").select("doc_id", "text")
    )
    num_removed_lines = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    return deduped_df.withColumn("n_removed_lines", num_removed_lines.cast("long"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licence notices in each document."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "text")
    return LicenceClassifier.fit(docs).scan(docs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken per document, with source weights cycling through 1, 2, 3."""
    docs = _read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs))
    leading_cols = ["doc_id", "size", "source_size", "target", "taken"]
    return plan_df.select(*leading_cols, *plan_df.drop(*leading_cols).columns)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a backoff model trained on 6 of 7 folds."""
    docs = _read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 7)
    model = KatzModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.corpus.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from a model trained on 4 of 5 folds."""
    is_held_out = _in_fold(0, 5)
    train_labels = _read_table(spark, folder, "labels").where(~is_held_out)
    ranked_df = rank_by_quality(
        _read_table(spark, folder, "documents"), train_labels, pass_mark=_PASS_THRESHOLD
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return ranked_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "strength"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 4 of 5 folds."""
    docs = _read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, _read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = model.score(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "pair_log_odds"
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 8-byte code, its quantization error, and its label's total error."""
    embeddings = _read_table(spark, folder, "embeddings")
    codes_df, codebooks = compress_vectors(embeddings, keep=["vec_id", "label"])
    label_errors_df = materialize(
        codes_df.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    return lookup_join(
        codes_df, label_errors_df, ["label"], ["vec_id"], null_safe=True
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
        "distances_computed",
    )
