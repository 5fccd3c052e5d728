"""Rank rows within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import column, coalesce_zero
from repcadence.operators.joins import null_safe_join
from repcadence.session import reliable_checkpoint


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using map-side partial aggregation."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(F.max_by(values, order_by).alias("_latest"))
    return latest_df.select(*keys, "_latest.*")


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def with_preceding_row_count(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | str | None = None,
) -> DataFrame:
    """Add ``rows_ahead``, the count of preceding rows in the group, and its size, ``group_rows``.

    Each row counts ``weight`` times. ``order_by`` must have no ties within a group.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned;
    each partition computes a local running count, offset by the totals of the preceding
    partitions. The checkpoint keeps the sampled partition boundaries stable.
    """
    weight = F.lit(1) if weight is None else column(weight)
    partitioned_df = df.repartitionByRange(*group_keys, *order_by)
    checkpointed_df = reliable_checkpoint(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    group_partition_keys = [*group_keys, "_slice"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return coalesce_zero(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets_df = (
        checkpointed_df.groupBy(*group_partition_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_partition_keys,
            sum_preceding(F.col("_weight"), group_keys, ["_slice"]).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*group_keys)).alias("group_rows"),
        )
    )
    return (
        null_safe_join(checkpointed_df, offsets_df, group_partition_keys, "inner")
        .withColumn(
            "rows_ahead",
            F.col("_offset") + sum_preceding(weight, group_partition_keys, order_by),
        )
        .drop("_slice", "_offset")
    )
