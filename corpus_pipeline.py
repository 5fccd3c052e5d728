"""Pipeline that turns raw documents into packed training windows.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All
stages except the last preserve the input columns. Every stage processes texts of any length without
truncation, and handles empty input, null or duplicate ids, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.llm.jaccard_join import drop_near_duplicates
from repcadence.llm.line_dedup import drop_repeated_lines
from repcadence.llm.mixing import assign_cyclic_weights, mix_documents
from repcadence.llm.packing import pack_documents
from repcadence.llm.quality_rules import filter_by_policy
from repcadence.llm.steps import materialize, storage_order


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts.

    Rule thresholds are inclusive, and duplicate rows get the same result.
    """
    return filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become too short.

    A shortened text must still meet the quality rules' minimum length and retain 20% of its words.
    Each sequence is kept in the document with the smallest id, with ties broken by hash. Null and
    empty texts pass through unchanged, and duplicate rows are preserved.
    """
    deduped_df = drop_repeated_lines(docs, least_words=20, least_percent=20)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Ties are broken by hash, and duplicate rows collapse to one. Texts with no words are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources with weights of 1, 2 and 3, and sort the rows in that order.

    Oversampled documents keep their id, and each duplicate row counts as a separate document. Ties
    between sources are broken by name, and null is treated as its own source. Texts with no words
    are never sampled.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack their chunks into windows and add a checksum per chunk.

    Windows follow the rows' storage order, which is the mixing order. Every row is packed, with
    null text treated as empty. Ties between candidate windows go to the fullest one.
    """
    chunks_df = pack_documents(docs, order=storage_order())
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
