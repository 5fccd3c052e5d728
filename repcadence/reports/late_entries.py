"""Late-arriving bookings, entered after month end, and the restatements they cause."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import (
    count_sum_or_zero,
    money_sum_or_zero,
    coalesce_zero,
    ratio,
)
from repcadence.functions.periods import MONTH
from repcadence.functions.tiers import budget_tier
from repcadence.model import SalesModel
from repcadence.plans.tiering import with_goal_and_tenure
from repcadence.schemas import BOOKED_LINES_WITH_ENTRY_TIMES, REP_MONTH_KEY


def _get_lines_with_delay(model: SalesModel, *columns: str) -> DataFrame:
    """Return booked lines in the calendar with their month and ``days_late`` after month end."""
    days_late = F.datediff(F.col("entered_at").cast("date"), F.last_day("booked_date"))
    return (
        model.sources.once(
            BOOKED_LINES_WITH_ENTRY_TIMES,
            *columns,
            "booked_date",
            "revenue_amt",
            "entered_at",
        )
        .where(model.settings.calendar.holds("booked_date"))
        .withColumns(
            {
                MONTH.column: MONTH.start("booked_date"),
                "days_late": coalesce_zero(days_late),
            }
        )
    )


def tier_restatement(model: SalesModel) -> DataFrame:
    """Compare the month-end and current budget tiers for rep-months with late-arriving lines."""
    rules = model.settings.tiers
    is_late = F.col("days_late") > 0
    restated = (
        _get_lines_with_delay(model.whole_books(), "rep_id")
        .groupBy(*REP_MONTH_KEY)
        .agg(
            F.count_if(is_late).alias("late_lines"),
            money_sum_or_zero("revenue_amt", ~is_late).alias("booked_at_close"),
            money_sum_or_zero("revenue_amt").alias("booked_final"),
        )
        .where(F.col("late_lines") > 0)
    )
    return (
        with_goal_and_tenure(restated, model.sources)
        .where("is_tiered")
        .select(
            *restated.columns,
            budget_tier("booked_at_close", "goal_amount", rules).alias("tier_at_close"),
            budget_tier("booked_final", "goal_amount", rules).alias("tier_final"),
        )
    )


def close_completeness(
    model: SalesModel, waits: Sequence[int] = (0, 3, 7, 14, 30, 60)
) -> DataFrame:
    """Measure monthly booking completeness at each cutoff in ``waits`` (days after month end).

    Use this to decide how long to wait before publishing tiers. Shares are relative to the lines
    received so far, so they overstate completeness for the most recent months.
    """
    is_entered = F.col("days_late") <= F.col("days_after_close")
    return (
        _get_lines_with_delay(model)
        .groupBy(MONTH.column, "days_late")
        .agg(
            F.count("*").alias("lines"),
            money_sum_or_zero("revenue_amt").alias("dollars"),
        )
        .withColumn("days_after_close", F.explode(F.lit(sorted(set(waits)))))
        .groupBy(MONTH.column, "days_after_close")
        .agg(
            count_sum_or_zero("lines", is_entered).alias("entered_lines"),
            count_sum_or_zero("lines", ~is_entered).alias("outstanding_lines"),
            money_sum_or_zero("dollars", is_entered).alias("entered_dollars"),
            ratio(
                money_sum_or_zero("dollars", is_entered), money_sum_or_zero("dollars")
            ).alias("entered_share"),
        )
    )
