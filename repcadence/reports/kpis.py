"""The six core KPI reports.

Company metrics include the house account and all rep types. Individual productivity metrics
cover outside-sales reps only. Every report preserves the model's ``scope`` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import percent, ratio, round_half_away_from_zero
from repcadence.functions.roster import terminated_before
from repcadence.model import SalesModel
from repcadence.operators.joins import lookup_join
from repcadence.operators.timeseries import roll_up
from repcadence.plans.calendar import count_trailing_working_days
from repcadence.schemas import BRANCHES, PROJECT_TYPES


def booked_trend(model: SalesModel) -> DataFrame:
    """Return monthly company bookings with the month-over-month percentage change."""
    booked = "booked_sales_dollars"
    prior = "booked_sales_dollars_prior_month"
    return (
        model.monthly([], [booked, prior])
        .withColumn(
            "pct_change_vs_prior_month", percent(F.col(booked) - F.col(prior), prior)
        )
        .orderBy(*model.scope, "month_start_date")
    )


def closed_rate_by_month(model: SalesModel) -> DataFrame:
    """Return quotes accepted as a percentage of quotes issued each month, which can exceed 100."""
    issued = "issued_quote_count"
    accepted = "accepted_quote_count"
    per_rep = model.outside_only(model.monthly(["rep_id"], [issued, accepted]))
    return (
        roll_up(per_rep, [*model.scope, "month_start_date"], [issued, accepted])
        .withColumn("closed_rate_pct", percent(accepted, issued))
        .orderBy(*model.scope, "month_start_date")
    )


def margin_by_month(model: SalesModel) -> DataFrame:
    """Return monthly company direct margin from the order system as a percentage of bookings."""
    booked = "booked_sales_dollars"
    margin = "booked_sales_direct_margin"
    return (
        model.monthly([], [booked, margin])
        .withColumn("direct_margin_pct", percent(margin, booked))
        .orderBy(*model.scope, "month_start_date")
    )


def quote_velocity(model: SalesModel) -> DataFrame:
    """Rank active reps by quotes per business day over the three months before the latest month.

    The branch comes from the rep's events, so a transferred rep has one row per branch.
    """
    quotes = "issued_quotes_last3months"
    days = "working_days_last3months"
    issued = "issued_quote_count_last3months"
    quote_counts = model.monthly(
        ["rep_id", "home_branch_id"], [issued], model.settings.latest_month
    )
    reps = model.sources.outside_reps().select("rep_id", "rep_name", "termination_date")
    branches = model.sources.delivered(BRANCHES).withColumnRenamed(
        "branch_id", "home_branch_id"
    )
    active_reps = quote_counts.join(reps, "rep_id").where(
        ~terminated_before("month_start_date")
    )
    working_days = count_trailing_working_days(model.calendar(), "is_business_day")
    velocity_desc = F.desc_nulls_last("quotes_per_working_day_last3mo")
    return (
        lookup_join(active_reps, branches, ["home_branch_id"], ["rep_id"], "inner")
        .join(F.broadcast(working_days), "month_start_date")
        .groupBy(*model.scope, "rep_id", "branch_name", "rep_name")
        .agg(F.sum(issued).alias(quotes), F.max(days).alias(days))
        .withColumn(
            "quotes_per_working_day_last3mo",
            round_half_away_from_zero(ratio(quotes, days), 2),
        )
        .orderBy(*model.scope, velocity_desc, "rep_id", "branch_name")
    )


def tier_distribution(model: SalesModel) -> DataFrame:
    """Count active reps per budget tier in the latest month."""
    return (
        model.outside_only(model.budget_tiers(model.settings.latest_month))
        .groupBy(*model.scope, "budget_tier")
        .agg(F.count("*").alias("rep_count"))
        .orderBy(*model.scope, "budget_tier")
    )


def quote_mix(model: SalesModel) -> DataFrame:
    """Sum quoted dollars per month and building type to show any shift toward tract work."""
    per_type = model.monthly(["project_type_id"], ["issued_quote_dollars"])
    enriched = per_type.join(model.sources.delivered(PROJECT_TYPES), "project_type_id")
    group_columns = [*model.scope, "month_start_date", "building_type"]
    return roll_up(enriched, group_columns, ["issued_quote_dollars"]).orderBy(
        *map(F.asc_nulls_last, group_columns)
    )


KPI_REPORTS = (
    booked_trend,
    closed_rate_by_month,
    margin_by_month,
    quote_velocity,
    tier_distribution,
    quote_mix,
)
