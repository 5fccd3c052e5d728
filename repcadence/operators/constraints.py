"""Find violations of a table's declared constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.operators.joins import union_all
from repcadence.operators.slicing import (
    PARTITION_ID_COLUMN,
    Slices,
    exceeds_single_task_size,
    estimate_partition_count,
    include_partition_column,
)
from repcadence.session import estimate_input_bytes


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their ``row_count``.

    Keys are cheap to shuffle but all stay in memory, so large tables are hash-partitioned first.
    """

    def count_by_key(keys_df: DataFrame) -> DataFrame:
        grouped = keys_df.groupBy(*include_partition_column(keys_df, key))
        return grouped.agg(coalesce_zero(F.sum("row_count")).alias("row_count")).drop(
            PARTITION_ID_COLUMN
        )

    keys_df = df.select(*key, F.lit(1).alias("row_count"))
    if exceeds_single_task_size(input_bytes := estimate_input_bytes(df)):
        keys_df = Slices.by(
            key, estimate_partition_count(df.sparkSession, input_bytes)
        ).thinned(keys_df, count_by_key)
    return count_by_key(keys_df).where(F.col("row_count") > 1)


def orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys with no parent row, as ``column_name``, ``missing_id`` and ``row_count``.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid ids. Nulls are
    ignored. Ids are aggregated before the join, so frequent ones do not cause skew.
    """
    join_keys = ["column_name", "missing_id"]
    referenced_ids = df.unpivot([], list(parents), *join_keys).dropna()
    valid_ids = union_all(
        ids.toDF("missing_id").withColumn("column_name", F.lit(name))
        for name, ids in parents.items()
    )
    return (
        referenced_ids.groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
        .join(valid_ids, join_keys, "left_anti")
    )


def _profile_columns(
    df: DataFrame, aggs_by_column: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per column with its row count, null count and extra aggregates, in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            *extra_aggs,
        )
        for name, extra_aggs in aggs_by_column.items()
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` per column, even for empty input."""
    return _profile_columns(df, dict.fromkeys(columns, ()))


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return ``count_nulls`` for all columns plus a ``control_total`` to reconcile table copies.

    Numbers are summed as is, dates as days since the Unix epoch and strings as their length in
    code points.
    """
    numeric_converters = {"date": F.unix_date, "string": F.length}

    def build_control_total(name: str, sql_type: str) -> Column:
        numeric_value = numeric_converters.get(sql_type, F.col)(name)
        return coalesce_zero(F.sum(numeric_value.cast("decimal(28,2)"))).alias(
            "control_total"
        )

    return _profile_columns(
        df, {name: [build_control_total(name, dtype)] for name, dtype in df.dtypes}
    )


def find_length_violations(
    df: DataFrame, id_column: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return ``column_name``, ``row_id`` and both lengths (in code points) of overlong values."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(id_column).alias("row_id"),
            F.length(name).alias("text_length"),
            F.lit(max_length).alias("max_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    lengths_df = df.select(F.inline(F.array(*length_structs)))
    return lengths_df.where(F.col("text_length") > F.col("max_length"))
