"""Join helpers for nullable and skewed keys."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.session import estimate_input_bytes, create_local_df

# Keys with more rows are salted. Kept small so that the salted groups spread evenly across tasks.
ROWS_PER_TASK = 100_000
# Caps the list of salted keys. Any key beyond the cap holds under 1 / 10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Caps the replication of a lookup row. This many tasks saturate even a very large cluster.
MAX_TASKS_PER_KEY = 10_000
# Maximum number of ids to inline in an IN filter before falling back to a join.
MOST_LISTED_IDS = 1_000
# The Bloom filter has one 64-bit word per this many stored bytes of keys. Its size is capped so it
# can always be broadcast; additional keys only raise the false positive rate.
KEY_BYTES_PER_WORD, MOST_SIEVE_WORDS = 32, 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    where: Column | None = None,
) -> DataFrame:
    """Join on identically named key columns, preserving the left side's column order."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner joins and all left join types."""
    return _join_on_keys(left, right, keys, how, null_safe=True)


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``rows`` to the values in ``ids``, whose only column is named after the id column.

    A short list becomes an IN filter, which Spark pushes down through aggregations and windows to
    the scans. Longer lists use a semi join.
    """
    (id_column,) = ids.columns
    id_values = [value for (value,) in ids.take(MOST_LISTED_IDS + 1)]
    if len(id_values) <= MOST_LISTED_IDS:
        return rows.where(F.col(id_column).isin(id_values))
    return rows.join(ids, id_column, "left_semi").select(*rows.columns)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches of ``keys_df`` and definite non-matches.

    A bitmap of the key hashes is broadcast, so ``rows`` is split without a shuffle.
    """
    key_bytes = estimate_input_bytes(keys_df)
    dtypes = dict(rows.dtypes)
    num_words = (
        min(key_bytes // KEY_BYTES_PER_WORD + 1, MOST_SIEVE_WORDS)
        if key_bytes
        else MOST_SIEVE_WORDS
    )
    cast_keys = ", ".join(
        f"try_cast(`{name}` AS {dtypes[name]})" for name in keys_df.columns
    )
    word_index = F.expr(f"pmod(shiftright(xxhash64({cast_keys}), 6), {num_words})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({cast_keys}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed_df.where(is_set).select(*rows.columns), probed_df.where(
        ~is_set
    ).select(*rows.columns)


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to matches of ``keys_df`` without a shuffle, allowing false positives."""
    if fits_broadcast(keys_df):
        return null_safe_join(rows, F.broadcast(keys_df), keys_df.columns, "left_semi")
    return _split_by_bloom_filter(rows, keys_df)[0]


def bloom_filter_join(
    rows: DataFrame,
    keys_df: DataFrame,
    how: str,
    reduce_candidates: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Perform an exact, null-safe ``left_semi`` or ``left_anti`` join on all ``keys_df`` columns.

    If the keys are too large to broadcast, only rows that pass a Bloom filter are shuffled, after
    applying ``reduce_candidates`` to them. In that case an anti join scans ``rows`` twice.
    """
    if fits_broadcast(keys_df):
        return null_safe_join(rows, F.broadcast(keys_df), keys_df.columns, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, keys_df)
    joined_df = null_safe_join(
        reduce_candidates(candidates_df), keys_df, keys_df.columns, how
    )
    return unmatched_df.union(joined_df) if how == "left_anti" else joined_df


def _find_hot_keys(key_rows: DataFrame) -> DataFrame | None:
    """Return the keys with too many rows for one task and the ``_tasks`` each needs, or ``None``.

    The result is collected eagerly so that both sides of a join salt the same keys.
    """
    hot_keys = (
        key_rows.groupBy(*key_rows.columns)
        .agg(F.ceil(F.count("*") / ROWS_PER_TASK).alias("_tasks"))
        .where(F.col("_tasks") > 1)
    )
    top_keys = hot_keys.orderBy(F.desc("_tasks")).take(MAX_SALTED_KEYS)
    return (
        create_local_df(hot_keys.sparkSession, top_keys, hot_keys.schema.toDDL())
        if top_keys
        else None
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    key_rows: DataFrame | None = None,
    null_safe: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join potentially skewed detail rows to a lookup table with few rows per key.

    A small enough lookup is broadcast. Otherwise each hot key is salted across as many tasks as it
    needs, using a hash of the ``spread_by`` columns, and only the lookup rows for hot keys are
    replicated. The result equals a plain join (inner or any left type) on ``keys`` and ``where``.

    Hot keys are detected from ``rows``. If that is expensive to compute twice, pass ``key_rows``: a
    cheap DataFrame with a subset of the key columns, for which the lookup still has few rows per
    value.

    Spark estimates a file's size from its compressed bytes, so disable ``may_broadcast`` for a
    lookup with highly compressible arrays.
    """
    if not may_broadcast:
        lookup = lookup.hint("merge")
    elif fits_broadcast(lookup):
        return _join_on_keys(rows, F.broadcast(lookup), keys, how, null_safe, where)

    hot_keys = _find_hot_keys(rows.select(*keys) if key_rows is None else key_rows)
    if hot_keys is None:
        return _join_on_keys(rows, lookup, keys, how, null_safe, where)

    hot_key_columns = hot_keys.drop("_tasks").columns
    num_salts = F.least(F.coalesce("_tasks", F.lit(1)), F.lit(MAX_TASKS_PER_KEY))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_task_counts = null_safe_join(
            df, F.broadcast(hot_keys), hot_key_columns, "left"
        )
        return with_task_counts.withColumn("_salt", salt).drop("_tasks")

    left = add_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts))
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join_on_keys(left, right, [*keys, "_salt"], how, null_safe, where).drop(
        "_salt"
    )
