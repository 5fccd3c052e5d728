"""Hash-partition texts into size-bounded blocks, handling skew from heavily duplicated rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.llm import tallies
from repcadence.llm.steps import materialize, saved_briefly
from repcadence.operators.joins import lookup_join


def apply_in_blocks(
    texts_df: DataFrame, transform: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call ``transform`` with a DataFrame of ``key``, ``text`` and ``block``, and the block count.

    ``transform`` must return one row per input row, including its key. Rows with the same key hash
    to the same block, so if one key's duplicates would skew a block, the input is deduplicated by
    key and the results are joined back to the original rows.
    """

    def partition_and_apply(df: DataFrame, size_bytes: int | None) -> DataFrame:
        num_blocks = tallies.estimate_num_partitions(df, size_bytes or 0)
        return transform(
            df.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))),
            num_blocks,
        )

    row_bytes = tallies.estimate_row_bytes()
    sizes_df = texts_df.groupBy(F.xxhash64("key")).agg(
        F.sum(row_bytes), F.max(row_bytes)
    )
    sizes_df = sizes_df.toDF("hash", "every", "once")
    key_bytes = F.col("every")
    max_row_bytes = F.col("once")
    total_bytes, distinct_bytes, max_duplicate_bytes = sizes_df.agg(
        F.sum(key_bytes), F.sum(max_row_bytes), F.max(key_bytes - max_row_bytes)
    ).first()
    if (max_duplicate_bytes or 0) <= tallies.BLOCK_BYTES // 4:
        return partition_and_apply(texts_df, total_bytes)
    with saved_briefly(texts_df.dropDuplicates(["key"])) as deduplicated_df:
        results_df = materialize(partition_and_apply(deduplicated_df, distinct_bytes))
    keys_df = materialize(
        texts_df.select("key", F.monotonically_increasing_id().alias("repeat"))
    )
    return lookup_join(
        keys_df, results_df, ["key"], ["repeat"], may_broadcast=False
    ).drop("repeat")
