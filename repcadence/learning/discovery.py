"""Screen short-term behaviour features for leading indicators of monthly goal attainment."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import (
    correlation,
    clipped_log1p,
    money_sum_or_zero,
    coalesce_zero,
    ratio,
)
from repcadence.functions.periods import DAY, MONTH
from repcadence.functions.roster import employed_throughout, is_outside_sales
from repcadence.measures.star import join_dimension_attributes
from repcadence.model import SalesModel
from repcadence.operators.joins import union_all
from repcadence.operators.slicing import estimate_partition_count
from repcadence.operators.timeseries import roll_up, sum_aggregates
from repcadence.reports.goals import get_active_rep_goals
from repcadence.schemas import METRICS, REP_MONTH_KEY, TRACT
from repcadence.session import estimate_input_bytes

# Observation windows, as inclusive day offsets from the first day of the target month.
DAY_WINDOWS = {
    "last_3_days_before": (-3, -1),
    "last_week_before": (-7, -1),
    "third_week_before": (-21, -15),
    "four_weeks_before": (-28, -1),
    "first_3_days": (0, 2),
    "first_week": (0, 6),
    "first_two_weeks": (0, 13),
}
_WHOLE_MONTH_WINDOW = {"whole_month": (0, 30)}
_TOTAL_COLUMNS = (*METRICS, "tract_quoted", "quoting_days")
_MIN_DAY_OFFSET = min(start_offset for start_offset, _ in DAY_WINDOWS.values())


def _behaviour_features() -> dict[str, Column]:
    """Return the per-window feature expressions. Pace features are ratios to the prorated goal."""
    window_days = F.col("last") - F.col("first") + 1
    prorated_goal = F.col("goal_per_day") * window_days
    return {
        "quotes_per_day": F.col("issued_quote_count") / window_days,
        "share_of_days_quoting": F.col("quoting_days") / window_days,
        "quoting_pace": ratio("issued_quote_dollars", prorated_goal),
        "average_quote": ratio("issued_quote_dollars", "issued_quote_count"),
        "acceptances_per_day": F.col("accepted_quote_count") / window_days,
        "closed_rate": ratio("accepted_quote_count", "issued_quote_count"),
        "booking_pace": ratio("booked_sales_dollars", prorated_goal),
        "quoted_margin_rate": ratio(
            "issued_quote_direct_margin", "issued_quote_dollars"
        ),
        "booked_margin_rate": ratio(
            "booked_sales_direct_margin", "booked_sales_dollars"
        ),
        "tract_share_of_quotes": ratio("tract_quoted", "issued_quote_dollars"),
    }


def _explode_day_windows() -> Column:
    window_structs = [
        F.struct(
            F.lit(name).alias("span"),
            F.lit(start).alias("first"),
            F.lit(end).alias("last"),
        )
        for name, (start, end) in (DAY_WINDOWS | _WHOLE_MONTH_WINDOW).items()
    ]
    return F.inline(F.array(*window_structs))


def _aggregate_rep_days(model: SalesModel) -> DataFrame:
    """Aggregate metrics per rep and day, for days with at least one event."""
    activity_df = model.activity(["rep_id", "project_type_id"], grain=DAY)
    activity_df = join_dimension_attributes(model, activity_df, ["building_type"])
    return activity_df.groupBy("rep_id", DAY.column).agg(
        *sum_aggregates(activity_df, METRICS),
        money_sum_or_zero(
            "issued_quote_dollars", F.col("building_type") == TRACT
        ).alias("tract_quoted"),
        F.bool_or(F.col("issued_quote_count") > 0).cast("int").alias("quoting_days"),
    )


def _get_eligible_goals(model: SalesModel) -> DataFrame:
    """Return goals for outside-sales reps employed from the earliest window through month end."""
    return (
        get_active_rep_goals(model)
        .withColumn("observed_from", F.date_add(MONTH.column, _MIN_DAY_OFFSET))
        .where(is_outside_sales() & model.settings.calendar.holds("observed_from"))
        .where(employed_throughout("observed_from", F.last_day(MONTH.column)))
        .select(*REP_MONTH_KEY, "goal_amount")
    )


def _aggregate_day_windows(model: SalesModel) -> DataFrame:
    """Return each eligible goal with the rep's totals per window and for the whole month.

    A rep has at most one row per day and one per goal, so the input is repartitioned by rep before
    it is exploded by window. This avoids shuffling the exploded rows.
    """
    union_df = union_all([_aggregate_rep_days(model), _get_eligible_goals(model)])
    target_month = F.add_months(
        MONTH.start(DAY.column), (F.col("first") < 0).cast("int")
    )
    in_window = F.datediff(DAY.column, MONTH.column).between(
        F.col("first"), F.col("last")
    )
    windowed_df = (
        union_df.repartition(
            estimate_partition_count(model.spark, estimate_input_bytes(union_df)),
            "rep_id",
        )
        .select("*", _explode_day_windows())
        .withColumn(MONTH.column, F.coalesce(MONTH.column, target_month))
        .where(F.isnull(DAY.column) | in_window)
    )
    totals_df = roll_up(
        windowed_df,
        [*REP_MONTH_KEY, "span", "first", "last"],
        [*_TOTAL_COLUMNS, "goal_amount"],
    )
    return totals_df.where(F.col("goal_amount") > 0)


def _build_observations(model: SalesModel) -> DataFrame:
    """Return each feature's ``value`` per rep, month and window with the subsequent ``attainment``.

    For a window inside the target month, attainment covers only the remaining days. This prevents
    target leakage, since early bookings are part of the monthly total.
    """
    booked = F.col("booked_sales_dollars")
    features = _behaviour_features()
    whole_month_booked = F.when(F.col("span").isin(*_WHOLE_MONTH_WINDOW), booked)
    days_in_month = F.dayofmonth(F.last_day(MONTH.column))
    remaining_booked = F.col("month_booked") - F.when(F.col("first") < 0, 0).otherwise(
        booked
    )
    remaining_goal = F.col("goal_per_day") * (
        days_in_month - F.greatest(F.col("last") + 1, F.lit(0))
    )
    return (
        _aggregate_day_windows(model)
        .withColumn("goal_per_day", F.col("goal_amount") / days_in_month)
        .withColumn(
            "month_booked",
            F.max(whole_month_booked).over(Window.partitionBy(*REP_MONTH_KEY)),
        )
        .where(F.col("span").isin(*DAY_WINDOWS))
        .withColumns(
            {"attainment": ratio(remaining_booked, remaining_goal), **features}
        )
        .unpivot(
            [MONTH.column, "span", "attainment"], list(features), "behaviour", "value"
        )
        .where(F.isnotnull("value"))
    )


def discover_indicators(model: SalesModel, holdout_start: date) -> DataFrame:
    """Rank each feature and window by its absolute correlation with subsequent goal attainment.

    Both variables are log-transformed to limit the influence of very large deals. The ranking uses
    the months before ``holdout_start``. To guard against false positives from multiple comparisons,
    a candidate is ``confirmed`` only if its holdout correlation has the same sign and exceeds two
    standard errors.
    """
    rules = model.settings.tiers
    attainment = F.col("attainment")
    value = F.col("value")
    split_stats_df = (
        _build_observations(model)
        .withColumns(
            {"cause": clipped_log1p(value), "effect": clipped_log1p(attainment)}
        )
        .groupBy(
            "behaviour",
            "span",
            (F.col(MONTH.column) >= holdout_start).alias("held_out"),
        )
        .agg(
            F.count("*").alias("cases"),
            correlation("cause", "effect").alias("correlation"),
            F.avg(F.when(attainment >= rules.exceeding_share, value)).alias(
                "before_strong"
            ),
            F.avg(F.when(attainment < rules.medium_focus_share, value)).alias(
                "before_weak"
            ),
        )
    )

    def get_split_stat(name: str, held_out: bool = False) -> Column:
        return F.max(F.when(F.col("held_out") == held_out, F.col(name)))

    holdout_z_score = (
        F.signum("correlation")
        * F.col("held_out_correlation")
        * F.sqrt("held_out_cases")
    )
    # An unpartitioned window is safe: there is one row per feature and span at any input size.
    rank_window = Window.orderBy(
        F.desc_nulls_last(F.abs("correlation")), "behaviour", "span"
    )
    return (
        split_stats_df.groupBy("behaviour", "span")
        .agg(
            coalesce_zero(get_split_stat("cases")).alias("cases"),
            get_split_stat("correlation").alias("correlation"),
            get_split_stat("before_strong").alias("mean_before_strong"),
            get_split_stat("before_weak").alias("mean_before_weak"),
            coalesce_zero(get_split_stat("cases", held_out=True)).alias(
                "held_out_cases"
            ),
            get_split_stat("correlation", held_out=True).alias("held_out_correlation"),
        )
        .withColumn("confirmed", coalesce_zero(holdout_z_score) > 2)
        .select(F.row_number().over(rank_window).alias("indicator_rank"), "*")
        .orderBy("indicator_rank")
    )
