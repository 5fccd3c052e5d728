"""Tier rules as column expressions. Input rows need ``month_start_date`` and ``hire_date``.

Threshold comparisons use decimal multiplication instead of division, so rounding error cannot
misclassify a rep who is exactly at a threshold.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from repcadence.functions.numbers import column
from repcadence.functions.roster import hired_after, is_new_hire
from repcadence.settings import TierRules

# Tier labels shown in reports. The numeric prefix sets the display order.
NOT_YET_HIRED = "NA"
NEW_HIRE = "1-New Hire"
HIGH_FOCUS = "2-High Focus"
MEDIUM_FOCUS = "3-Medium Focus"
LOW_FOCUS = "4-Low Focus"
EXCEEDING_GOAL = "5-Exceeding Goal"
NO_GOAL = "6-No Monthly Goal"

ATTAINMENT_TIERS = (HIGH_FOCUS, MEDIUM_FOCUS, LOW_FOCUS, EXCEEDING_GOAL)


def _apply_tenure_rules(performance_tier: Column, rules: TierRules) -> Column:
    """Override the performance tier for new hires and reps who are not yet hired."""
    return F.coalesce(
        F.when(hired_after(F.last_day("month_start_date")), NOT_YET_HIRED),
        F.when(is_new_hire("month_start_date", rules.new_hire_days), NEW_HIRE),
        performance_tier,
    )


def budget_tier(booked: Column | str, goal: Column | str, rules: TierRules) -> Column:
    """Assign a tier by comparing ``booked`` with ``goal``. A zero goal is never attained."""
    booked, goal = column(booked), column(goal)
    signed_booked = F.when(goal > 0, booked).when(goal < 0, -booked)

    def meets_threshold(threshold: Decimal) -> Column:
        return signed_booked >= F.abs(goal) * threshold

    performance_tier = (
        F.when(goal.isNull(), NO_GOAL)
        .when(meets_threshold(rules.exceeding_share), EXCEEDING_GOAL)
        .when(meets_threshold(rules.low_focus_share), LOW_FOCUS)
        .when(meets_threshold(rules.medium_focus_share), MEDIUM_FOCUS)
        .otherwise(HIGH_FOCUS)
    )
    return _apply_tenure_rules(performance_tier, rules)


def trailing_tier(
    trailing_booked: Column | str, months: int, rules: TierRules
) -> Column:
    """Assign a tier from total bookings over the trailing ``months`` months.

    Thresholds are not prorated for reps with a shorter history.
    """
    trailing_booked = column(trailing_booked)
    performance_tier = (
        F.when(trailing_booked >= rules.low_focus_average * months, LOW_FOCUS)
        .when(trailing_booked >= rules.medium_focus_average * months, MEDIUM_FOCUS)
        .otherwise(HIGH_FOCUS)
    )
    return _apply_tenure_rules(performance_tier, rules)
