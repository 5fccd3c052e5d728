"""Temporal joins: as-of joins and sums over forward-looking windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import from_cents, to_cents
from repcadence.operators.joins import lookup_join

_DATE_BIN_DAYS = 64


def _date_bin(date_col: Column | str) -> Column:
    return F.floor(F.unix_date(date_col) / _DATE_BIN_DAYS)


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_date: str,
    event_date: str,
    within_days: int,
    spread_by: Sequence[str],
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the latest event for its key from 0 to ``within_days`` days earlier.

    ``events`` must have one row per key and date. Null keys and dates never match, and unmatched
    rows get null event columns. See ``lookup_join`` for ``spread_by`` and ``key_rows``.

    An event is valid until it expires or the next one supersedes it. These intervals never overlap,
    so the join cannot fan out, and joining on date bins bounds the comparisons per row.
    """
    if within_days < 0:
        raise ValueError(f"within_days must not be negative: {within_days}")
    next_date = F.lead(event_date).over(Window.partitionBy(*keys).orderBy(event_date))
    valid_to = F.least(F.date_sub(next_date, 1), F.date_add(event_date, within_days))
    intervals_df = (
        events.dropna(subset=[*keys, event_date])
        .withColumn("_until", valid_to)
        .withColumn(
            "_block", F.explode(F.sequence(_date_bin(event_date), _date_bin("_until")))
        )
    )
    joined_df = lookup_join(
        df.withColumn("_block", _date_bin(row_date)),
        intervals_df,
        [*keys, "_block"],
        spread_by,
        where=F.col(row_date).between(F.col(event_date), F.col("_until")),
        key_rows=key_rows,
    )
    return joined_df.drop("_block", "_until")


def sum_forward_window(
    anchors_df: DataFrame,
    amounts_df: DataFrame,
    days: int,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """For each anchor date, sum the amounts of each group that has any in the next ``days`` days.

    Columns are read by position. ``anchors_df`` has a join key and a date. ``amounts_df`` has that
    key, any further grouping columns, a date and a monetary amount. See ``lookup_join`` for
    ``key_rows``.

    An amount is added to a running total ``days`` before its date and subtracted on that date. The
    total is constant between changes, so an anchor matches each group at most once and individual
    amounts are not replicated.
    """
    (key, anchor_date), (*group_keys, amount_date, amount_col) = (
        anchors_df.columns,
        amounts_df.columns,
    )
    sign = F.col("_sign")
    window = Window.partitionBy(*group_keys).orderBy("_since")
    intervals_df = (
        amounts_df.withColumn("_sign", F.explode(F.lit([1, -1])))
        .groupBy(
            *group_keys,
            F.date_sub(amount_date, F.when(sign > 0, days).otherwise(0)).alias(
                "_since"
            ),
        )
        .agg(
            F.sum(sign).alias("_count"),
            F.sum(sign * to_cents(amount_col)).alias("_cents"),
        )
        .select(
            *group_keys,
            "_since",
            F.date_sub(F.lead("_since").over(window), 1).alias("_until"),
            F.sum("_count").over(window).alias("_count"),
            from_cents(F.sum("_cents").over(window)).alias(amount_col),
        )
        .where(F.col("_count") > 0)
        .withColumn(
            "_block", F.explode(F.sequence(_date_bin("_since"), _date_bin("_until")))
        )
    )
    binned_df = anchors_df.withColumn("_block", _date_bin(anchor_date))
    in_interval = F.col(anchor_date).between(F.col("_since"), F.col("_until"))
    joined_df = lookup_join(
        intervals_df,
        binned_df,
        [key, "_block"],
        group_keys,
        "inner",
        in_interval,
        key_rows,
    )
    return joined_df.select(*group_keys, anchor_date, amount_col)
