"""Shared helpers for the corpus operators: materialization, deduplication keys and sampling."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.session import materialized, staged

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and clean up the upstream shuffle files.

    Downstream steps read the stored copy, so losing an executor recomputes at most one step.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialized(rows)


@contextmanager
def saved_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the stored copy when the context exits."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            staged_df = stack.enter_context(staged(rows))
        yield staged_df


def with_dedup_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a ``key`` shared only by exact duplicates.

    Nesting prevents input columns from colliding with columns added later. Keys are never null
    and sort by ``doc_id``, with null ids last.
    """
    row = F.col("row")
    key = F.struct(
        row["doc_id"].isNull().alias("unnamed"),
        row["doc_id"].alias("doc_id"),
        F.xxhash64(row["text"], F.to_json(row.dropFields("text"))).alias("digest"),
    )
    return docs.select(F.struct("*").alias("row")).select(key.alias("key"), "row")


def sample_by_hash(rows: DataFrame, sample_size: int, *key_cols: str) -> DataFrame:
    """Sample about ``sample_size`` rows by hashing ``key_cols``, or all rows if there are fewer."""
    uniform_hash = F.xxhash64(*key_cols) / 2.0**64 + 0.5
    return rows.where(uniform_hash <= sample_size / max(rows.count(), 1))


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id`` from ``label_col``, dropping ids with conflicts."""
    non_null_df = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    return (
        non_null_df.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("least"), F.max("label").alias("label"))
        .where(F.col("least") == F.col("label"))
        .drop("least")
    )


def storage_order() -> Column:
    """Return a sort key that restores a table's write order, however Spark reads its files."""
    file_name = F.input_file_name()
    sort_cols = (
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return F.struct(*sort_cols)
