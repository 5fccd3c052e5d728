"""The dense (gap-filled) weekly and monthly facts, with prior-period and trailing columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import coalesce_zero
from repcadence.functions.periods import DateRange, Grain
from repcadence.operators.conform import cast_to_declared_types
from repcadence.operators.joins import lookup_join
from repcadence.operators.slicing import (
    PARTITION_ID_COLUMN,
    Slices,
    include_partition_column,
)
from repcadence.operators.timeseries import densify, roll_up
from repcadence.schemas import METRICS, REP_MONTH_KEY, SERIES_KEY, DenseLayout

# At this many periods, a series' dense rows use about as much memory as its events.
_BASELINE_PERIOD_COUNT = 16
# Growth factor for sizing partitions of cross-series totals, which have fewer and narrower rows.
TOTALS_GROWTH_FACTOR = 1 / 4


def dense_growth_factor(grain: Grain, calendar: DateRange) -> float:
    """Return the growth factor for sizing partitions of series densified over the calendar."""
    num_periods = grain.number_of(calendar.end) - grain.number_of(calendar.start) + 1
    return max(num_periods / _BASELINE_PERIOD_COUNT, 1)


def aggregate_by_period(
    daily_df: DataFrame,
    grain: Grain,
    date_range: DateRange,
    keys: Sequence[str] = SERIES_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Aggregate the events or daily rows in ``date_range`` to sparse totals per key and period."""
    period = grain.start("activity_date").alias(grain.column)
    return roll_up(
        daily_df.where(date_range.holds("activity_date")), [*keys, period], metrics
    )


def assign_periods(
    daily_df: DataFrame, grain: Grain, date_range: DateRange
) -> DataFrame:
    """Filter events or daily rows to ``date_range`` and truncate each date to its period start."""
    period = grain.start("activity_date").alias(grain.column)
    filtered_df = daily_df.where(date_range.holds("activity_date"))
    return filtered_df.select(
        *include_partition_column(daily_df, SERIES_KEY), period, *METRICS
    )


def aggregate_in_partitions(
    metrics_df: DataFrame, grain: Grain, partitioner: Slices
) -> DataFrame:
    """Sum metrics per series and period, applying ``partitioner`` unless already partitioned."""
    totals_df = roll_up(
        metrics_df,
        [*include_partition_column(metrics_df, SERIES_KEY), grain.column],
        METRICS,
    )
    return (
        totals_df
        if PARTITION_ID_COLUMN in totals_df.columns
        else partitioner.of(totals_df)
    )


def densify_series(
    totals_df: DataFrame,
    layout: DenseLayout,
    calendar: DateRange,
    per_period: Sequence[str] = (),
) -> DataFrame:
    """Densify sparse period totals over the full calendar, regardless of the rep's employment dates.

    Extra columns are preserved and must be constant within a series; see ``densify`` for
    ``per_period``. The totals are cast to the fact's types first, while the row count is small.
    """
    keys = totals_df.drop(layout.grain.column, *METRICS, *per_period).columns
    sparse_df = cast_to_declared_types(totals_df, layout.table)
    dense_df = densify(
        sparse_df, keys, layout.grain, calendar, layout.comparisons, per_period
    )
    return cast_to_declared_types(dense_df, layout.table)


def build_dense_fact(
    daily_df: DataFrame, layout: DenseLayout, calendar: DateRange
) -> DataFrame:
    """Build one row per calendar period for every series with an event in the calendar."""
    return densify_series(
        aggregate_by_period(daily_df, layout.grain, calendar), layout, calendar
    )


def with_goal_flag(
    monthly_df: DataFrame, goals_df: DataFrame, rep_ids_df: DataFrame | None = None
) -> DataFrame:
    """Add ``has_monthly_goal_flag``, which is 1 where a goal exists, regardless of its amount.

    If given, ``rep_ids_df`` is used instead of ``monthly_df`` to detect skewed join keys, i.e.
    reps with very many series.
    """
    flag_column = "has_monthly_goal_flag"
    goal_months_df = goals_df.select(*REP_MONTH_KEY, F.lit(1).alias(flag_column))
    flagged_df = lookup_join(
        monthly_df, goal_months_df, REP_MONTH_KEY, SERIES_KEY, key_rows=rep_ids_df
    )
    return flagged_df.withColumn(flag_column, coalesce_zero(flag_column))
