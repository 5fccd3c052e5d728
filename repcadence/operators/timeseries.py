"""Gap filling and prior-period comparisons for arbitrary keys and time grains.

Inputs have at most one row per key and period, so the size of a window partition is bounded by
the number of calendar periods, regardless of how many events its key has.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import from_cents, money_sum, coalesce_zero, to_cents
from repcadence.functions.periods import DAY, DateRange, Grain
from repcadence.schemas import TrailingComparison


def _decimal_columns(df: DataFrame) -> set[str]:
    return {name for name, sql_type in df.dtypes if sql_type.startswith("decimal")}


def sum_aggregates(
    df: DataFrame, metrics: Sequence[str], keep_nulls: bool = False
) -> list[Column]:
    """Return sum expressions for count and money columns, aliased to their original names.

    An all-null group sums to zero, or to null if ``keep_nulls`` is set.
    """
    money_columns = _decimal_columns(df)
    totals = {
        name: money_sum(name) if name in money_columns else F.sum(name)
        for name in metrics
    }
    return [
        (total if keep_nulls else coalesce_zero(total)).alias(name)
        for name, total in totals.items()
    ]


def roll_up(
    df: DataFrame, group_by: Sequence[Column | str], metrics: Sequence[str]
) -> DataFrame:
    """Sum ``metrics`` per group. An all-null group sums to zero."""
    if not metrics:
        return df.select(*group_by).distinct()
    return df.groupBy(*group_by).agg(*sum_aggregates(df, metrics))


def cross_join_periods(df: DataFrame, grain: Grain, date_range: DateRange) -> DataFrame:
    """Repeat each row for every period that overlaps ``date_range``."""
    return df.withColumn(grain.column, F.explode(grain.starts(date_range)))


def _fill_gaps(
    sparse_df: DataFrame,
    keys: Sequence[str],
    period_bounds: tuple[int, int],
    metrics: Sequence[str],
    cumulative_columns: Mapping[str, Column],
    per_period: Sequence[str],
) -> DataFrame:
    """Add a zero-filled row for each ``_period`` number in ``period_bounds`` that a key is missing.

    Each row generates the missing periods before it, and a key's last row also generates those
    after it. This avoids joining to a date spine and preserves the partitioning that later windows
    need. Each ``cumulative_columns`` entry becomes a running total over all earlier periods.
    """
    window = Window.partitionBy(*keys).orderBy("_period")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_period, last_period = map(F.lit, period_bounds)
    is_last_row = F.lead("_period").over(window).isNull()
    spans_df = sparse_df.select(
        "*",
        F.coalesce(F.lag("_period").over(window) + 1, first_period).alias("_since"),
        F.when(is_last_row, last_period).otherwise(F.col("_period")).alias("_until"),
        *(value.alias(f"{name}_own") for name, value in cumulative_columns.items()),
        *(
            F.sum(value).over(cumulative_window).alias(name)
            for name, value in cumulative_columns.items()
        ),
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(_since, _until)) AS _emitted"
    ).selectExpr(
        *keys,
        "_emitted AS _period",
        *(f"try_element_at({name}, _emitted) AS {name}" for name in per_period),
        *(f"if(_emitted = _period, {name}, 0) AS {name}" for name in metrics),
        *(
            f"{name} - if(_emitted > _period, 0, {name}_own) AS {name}"
            for name in cumulative_columns
        ),
    )


def densify(
    sparse_df: DataFrame,
    keys: Sequence[str],
    grain: Grain,
    date_range: DateRange,
    comparisons: Sequence[TrailingComparison] = (),
    per_period: Sequence[str] = (),
) -> DataFrame:
    """Return a row for every key and period in ``date_range``, with the ``comparisons`` added.

    ``sparse_df`` contains the keys, the grain's period column and non-null metrics, for periods
    within ``date_range``. Missing periods and periods before the first count as zero. A trailing
    sum is the difference of two running totals, so its cost is independent of the window length.

    ``per_period`` names map columns keyed by period number; each output row gets the value for its
    period. Joining these maps to the sparse rows avoids shuffling the much larger dense output.
    """
    metrics = [
        name
        for name in sparse_df.columns
        if name not in (*keys, grain.column, *per_period)
    ]
    money_columns = _decimal_columns(sparse_df)
    cumulative_columns = {
        f"_all_{c.metric}": (
            to_cents(c.metric) if c.metric in money_columns else F.col(c.metric)
        )
        for c in comparisons
        if c.periods > 1
    }
    window = Window.partitionBy(*keys).orderBy("_period")

    def build_comparison(comparison: TrailingComparison) -> Column:
        name, metric, num_periods = comparison
        if num_periods == 1:
            return F.lag(metric, 1, 0).over(window).alias(name)
        trailing_sum = F.col(f"_all_{metric}") - F.lag(
            f"_all_{metric}", num_periods, 0
        ).over(window)
        return (
            from_cents(trailing_sum) if metric in money_columns else trailing_sum
        ).alias(name)

    numbered_df = sparse_df.withColumn("_period", grain.number(grain.column))
    period_bounds = grain.number_of(date_range.start), grain.number_of(date_range.end)
    filled_df = _fill_gaps(
        numbered_df, keys, period_bounds, metrics, cumulative_columns, per_period
    )
    period_start = grain.first_day("_period").alias(grain.column)
    return filled_df.select(
        *keys, period_start, *metrics, *map(build_comparison, comparisons), *per_period
    )


def period_snapshot(
    df: DataFrame,
    keys: Sequence[str],
    grain: Grain,
    day: date,
    metrics: Sequence[str],
    comparisons: Sequence[TrailingComparison] = (),
) -> DataFrame:
    """Compute the ``densify`` output for the period containing ``day`` in a single aggregation.

    ``df`` contains the keys, the metrics and ``activity_date``, with any number of rows per key.
    """
    with_age_df = df.withColumn("_age", grain.number_of(day) - grain.number(DAY.column))
    periods_ago = F.col("_age")
    contributions = {
        **{name: F.when(periods_ago == 0, F.col(name)) for name in metrics},
        **{
            c.name: F.when(periods_ago.between(1, c.periods), F.col(c.metric))
            for c in comparisons
        },
    }
    contributions_df = with_age_df.withColumns(contributions)
    # A plain literal would turn downstream joins on the period into nested loop joins.
    period = F.max(grain.start(F.lit(day))).alias(grain.column)
    totals_df = contributions_df.groupBy(*keys).agg(
        period, *sum_aggregates(contributions_df, list(contributions))
    )
    return totals_df.where(grain.touches(DateRange(day, day)))


def with_prior_period(
    sparse_df: DataFrame,
    keys: Sequence[str],
    grain: Grain,
    metric: str,
    prior_column: str,
) -> DataFrame:
    """Return each key's ``metric`` and its prior-period value, for periods that have either."""
    period_start = F.col(grain.column)
    is_current = F.col("_is_own")
    contributions = {
        grain.column: F.when(is_current, period_start).otherwise(
            grain.first_day(grain.number(period_start) + 1)
        ),
        metric: F.when(is_current, F.col(metric)),
        prior_column: F.when(~is_current, F.col(metric)),
    }
    exploded_df = sparse_df.withColumn("_is_own", F.explode(F.lit([True, False])))
    return roll_up(
        exploded_df.withColumns(contributions),
        [*keys, grain.column],
        [metric, prior_column],
    )


def build_panel(
    members_df: DataFrame,
    sparse_df: DataFrame,
    key: str,
    grain: Grain,
    date_range: DateRange,
    comparisons: Sequence[TrailingComparison] = (),
) -> DataFrame:
    """Like ``densify``, but for exactly the rows of ``members_df``, even those with no activity."""
    zero_filled = {
        name: coalesce_zero(name)
        for name in sparse_df.columns
        if name not in (key, grain.column)
    }
    period_or_first = F.coalesce(grain.column, grain.start(F.lit(date_range.start)))
    seeded_df = members_df.join(sparse_df, key, "left").withColumns(
        {grain.column: period_or_first, **zero_filled}
    )
    return densify(seeded_df, members_df.columns, grain, date_range, comparisons)


def get_date_range(df: DataFrame, date_column: str) -> DateRange | None:
    """Return the column's min-to-max date range, or ``None`` if it has no dates."""
    min_date, max_date = df.select(F.min(date_column), F.max(date_column)).first()
    return DateRange(min_date, max_date) if min_date else None
