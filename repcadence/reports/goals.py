"""Goal reports: month-to-date pacing, daily pacing history and attainment by branch."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero, coalesce_zero, ratio
from repcadence.functions.periods import (
    DAY,
    MONTH,
    DateRange,
    count_business_days,
    is_business_day,
    month_start,
)
from repcadence.functions.roster import is_new_hire, is_outside_sales, terminated_before
from repcadence.functions.tiers import budget_tier
from repcadence.model import SalesModel
from repcadence.schemas import REP_MONTH_KEY, TOTAL_AMOUNT_TYPE
from repcadence.settings import TierRules

_BOOKED_COLUMN = "booked_sales_dollars"


def filter_valid_goals(goals: DataFrame, calendar: DateRange) -> DataFrame:
    """Keep positive goals dated the first day of a month that overlaps the calendar."""
    is_month_start = F.dayofmonth("month_start_date") == 1
    return goals.where(
        (F.col("goal_amount") > 0) & is_month_start & MONTH.touches(calendar)
    )


def get_active_rep_goals(model: SalesModel) -> DataFrame:
    """The attainable goals of rostered reps up to their termination month, with the roster row."""
    goals = filter_valid_goals(model.sources.goals(), model.settings.calendar)
    return goals.join(model.sources.roster(), "rep_id").where(
        ~terminated_before("month_start_date")
    )


def _with_pace(df: DataFrame, rules: TierRules) -> DataFrame:
    """Add elapsed business days, prorated goal, pace and pacing tier as of ``as_of_date``.

    The tier cross-multiplies by integer day counts, so comparisons are exact at the thresholds.
    """
    days_in_month = count_business_days(
        "month_start_date", F.last_day("month_start_date")
    )
    booked = F.col("booked_to_date")
    scaled_goal = F.col("goal_amount") * F.col("elapsed_days")
    return (
        df.withColumn(
            "elapsed_days", count_business_days("month_start_date", "as_of_date")
        )
        .withColumns({"booked_days": booked * days_in_month, "goal_days": scaled_goal})
        .withColumn("paced_goal", ratio("goal_days", days_in_month))
        .withColumn("pace", ratio(booked, "paced_goal"))
        .withColumn("pacing_tier", budget_tier("booked_days", "goal_days", rules))
    )


def goal_pacing(model: SalesModel, as_of: date) -> DataFrame:
    """Assign each active rep a pacing tier against the monthly goal prorated to ``as_of``."""
    if not model.settings.calendar.start <= as_of <= model.settings.calendar.end:
        raise ValueError(f"{as_of} lies outside the calendar {model.settings.calendar}")
    month = month_start(as_of)
    goals = (
        model.sources.goals()
        .where(F.col("month_start_date") == month)
        .drop("month_start_date")
    )
    mtd_bookings = model.whole_books().totals(
        ["rep_id"], [_BOOKED_COLUMN], DateRange(month, as_of)
    )
    reps = (
        model.sources.roster()
        .withColumns({"month_start_date": F.lit(month), "as_of_date": F.lit(as_of)})
        .where(~terminated_before("month_start_date"))
        .join(mtd_bookings, "rep_id", "left")
        .join(goals, "rep_id", "left")
        .withColumn("booked_to_date", coalesce_zero(_BOOKED_COLUMN))
    )
    return _with_pace(reps, model.settings.tiers).select(
        "rep_id", "booked_to_date", "goal_amount", "paced_goal", "pace", "pacing_tier"
    )


def _build_daily_pacing(model: SalesModel) -> DataFrame:
    """Build one row per goal and business day of its month, with pace and ``booked_in_month``.

    Running totals are computed over days with bookings and then forward-filled, so the dense
    daily grid is never shuffled.
    """
    daily_bookings = (
        model.whole_books()
        .activity(["rep_id"], [_BOOKED_COLUMN], DAY)
        .select(
            "rep_id",
            MONTH.start(DAY.column).alias("month_start_date"),
            F.dayofmonth(DAY.column).alias("booked_on"),
            _BOOKED_COLUMN,
        )
    )
    mtd_window = Window.partitionBy(*REP_MONTH_KEY).orderBy("booked_on")
    month_window = mtd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day, booked_on = F.col("day"), F.col("booked_on")
    month_length = F.dayofmonth(F.last_day("month_start_date"))
    window_columns = {
        "running": F.sum(_BOOKED_COLUMN).over(mtd_window).cast(TOTAL_AMOUNT_TYPE),
        "booked_in_month": coalesce_zero(F.sum(_BOOKED_COLUMN).over(month_window)).cast(
            TOTAL_AMOUNT_TYPE
        ),
        "since": F.when(F.row_number().over(mtd_window) == 1, 1).otherwise(booked_on),
        "until": F.coalesce(F.lead(booked_on).over(mtd_window) - 1, month_length),
    }
    daily_grid = (
        get_active_rep_goals(model)
        .join(daily_bookings, list(REP_MONTH_KEY), "left")
        .withColumns(window_columns)
        .withColumn("day", F.explode(F.sequence("since", "until")))
        .withColumn("as_of_date", F.date_add("month_start_date", day - 1))
        .withColumn(
            "booked_to_date", coalesce_zero(F.when(day >= booked_on, F.col("running")))
        )
        .where(is_business_day("as_of_date"))
    )
    return _with_pace(daily_grid, model.settings.tiers)


def pacing_history(model: SalesModel) -> DataFrame:
    """Compare month-to-date bookings with the prorated goal for every goal and business day."""
    return _build_daily_pacing(model).select(
        "rep_id", "as_of_date", "elapsed_days", "booked_to_date", "paced_goal", "pace"
    )


def pacing_reliability(model: SalesModel) -> DataFrame:
    """Measure how well each pacing tier predicts month-end results, by elapsed business days.

    Only established outside-sales reps are included, as a new hire's tier does not depend on pace.
    """
    final_tier = budget_tier("booked_in_month", "goal_amount", model.settings.tiers)

    def share_where(condition: Column) -> Column:
        return ratio(F.count_if(condition), F.count("*"))

    return (
        _build_daily_pacing(model)
        .where(
            is_outside_sales()
            & ~is_new_hire(MONTH.column, model.settings.tiers.new_hire_days)
        )
        .groupBy("elapsed_days", "pacing_tier")
        .agg(
            F.count("*").alias("rep_months"),
            share_where(F.col("pacing_tier") == final_tier).alias("same_tier_share"),
            share_where(F.col("booked_in_month") >= F.col("goal_amount")).alias(
                "goal_reached_share"
            ),
        )
    )


def branch_goal_attainment(model: SalesModel) -> DataFrame:
    """Compute attainment per roster branch and month, including reps with goals but no activity."""
    return (
        model.at_own_branches(get_active_rep_goals(model))
        .join(
            model.whole_books().activity(["rep_id"], [_BOOKED_COLUMN]),
            list(REP_MONTH_KEY),
            "left",
        )
        .groupBy("home_branch_id", "month_start_date")
        .agg(
            F.count("*").alias("reps_with_goal"),
            F.count_if(F.col(_BOOKED_COLUMN) >= F.col("goal_amount")).alias(
                "reps_at_goal"
            ),
            money_sum_or_zero("goal_amount").alias("goal_dollars"),
            money_sum_or_zero(_BOOKED_COLUMN).alias(_BOOKED_COLUMN),
        )
        .withColumn("attainment", ratio(_BOOKED_COLUMN, "goal_dollars"))
    )
