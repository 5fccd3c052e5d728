"""Report entry points that run on a directory of Parquet source tables with default settings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from repcadence.measures.scorecards import get_series_rows
from repcadence.model import LiveModel, StoredModel
from repcadence.plans.refresh import refresh
from repcadence.reports import (
    acceptance,
    access,
    coaching,
    customers,
    entitlement,
    follow_through,
    goals,
    kpis,
    late_entries,
    margins,
    organisation,
    quoting,
    tiers,
    workforce,
)
from repcadence.schemas import ACCESS_GRANTS
from repcadence.settings import TierRules
from repcadence.sources.tables import ParquetFolder
from repcadence.sources.warehouse import Warehouse

# What-if tier rule scenarios for sales leadership to compare.
TIER_SCENARIOS = {
    "current": TierRules(),
    "whole_book": TierRules(trailing_rollup="sum"),
    "year_to_ramp": TierRules(new_hire_days=365),
    "stricter": TierRules(
        exceeding_share=Decimal("1.10"),
        low_focus_share=Decimal("0.85"),
        medium_focus_share=Decimal("0.60"),
        low_focus_average=Decimal("40000"),
        medium_focus_average=Decimal("20000"),
    ),
}


def booked_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return company bookings with a month-over-month comparison."""
    return kpis.booked_trend(LiveModel.from_folder(spark, folder))


def closed_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted over issued quotes per month, for outside sales."""
    return kpis.closed_rate_by_month(LiveModel.from_folder(spark, folder))


def margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly company direct margin as a percentage of bookings."""
    return kpis.margin_by_month(LiveModel.from_folder(spark, folder))


def quote_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaderboard of trailing quotes per business day."""
    return kpis.quote_velocity(LiveModel.from_folder(spark, folder))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count active outside-sales reps per budget tier in the latest month."""
    return kpis.tier_distribution(LiveModel.from_folder(spark, folder))


def quote_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return quoted dollars by month and building type."""
    return kpis.quote_mix(LiveModel.from_folder(spark, folder))


def rep_month_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three tiers and their input metrics for each active rep and month."""
    return LiveModel.from_folder(spark, folder).rep_tiers()


def summed_trailing_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing tiers from each rep's total bookings and flag differences from the default."""
    return tiers.summed_trailing_tiers(LiveModel.from_folder(spark, folder))


def tier_rule_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reps in each tier, and those moving into it, under each rule scenario."""
    return tiers.compare_tier_scenarios(
        LiveModel.from_folder(spark, folder), TIER_SCENARIOS
    )


def month_close_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each month's bookings entered by given cutoffs after month end."""
    return late_entries.close_completeness(LiveModel.from_folder(spark, folder))


def tier_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return months whose bookings, and possibly budget tier, were restated after close."""
    return late_entries.tier_restatement(LiveModel.from_folder(spark, folder))


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-over-month tier transitions for outside-sales reps."""
    return tiers.tier_transitions(LiveModel.from_folder(spark, folder))


def high_focus_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of two or more consecutive months in the lowest budget tier."""
    return tiers.high_focus_streaks(LiveModel.from_folder(spark, folder))


def tier_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast attainment tier transition probabilities for the next twelve months."""
    return tiers.tier_outlook(LiveModel.from_folder(spark, folder))


def coaching_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ranked list of reps to coach for each branch manager."""
    return coaching.coaching_list(LiveModel.from_folder(spark, folder))


def rep_peer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank established reps by trailing bookings within their region."""
    return coaching.peer_ranking(LiveModel.from_folder(spark, folder))


def approx_tier_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the trailing tier thresholds with the actual distribution of rep bookings."""
    return coaching.tier_cutoffs(LiveModel.from_folder(spark, folder))


def goal_pacing(
    spark: SparkSession, folder: str, as_of: date = date(2026, 3, 17)
) -> DataFrame:
    """Assign rep tiers against the monthly goal prorated to ``as_of``."""
    return goals.goal_pacing(LiveModel.from_folder(spark, folder), as_of)


def daily_pacing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-to-date bookings against goal for each business day."""
    return goals.pacing_history(LiveModel.from_folder(spark, folder))


def pacing_tier_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each business day's pacing tier matched the month's final budget tier."""
    return goals.pacing_reliability(LiveModel.from_folder(spark, folder))


def branch_goal_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Return goals and goal attainment by branch and month."""
    return goals.branch_goal_attainment(LiveModel.from_folder(spark, folder))


def active_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new, leaving and idle outside-sales reps per month."""
    return workforce.active_headcount(LiveModel.from_folder(spark, folder))


def new_hire_ramp(spark: SparkSession, folder: str) -> DataFrame:
    """Return quotes and bookings by months since hire for each quarterly hire cohort."""
    return workforce.new_hire_ramp(LiveModel.from_folder(spark, folder))


def rep_branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each rep's branch assignment history from events."""
    return workforce.branch_history(LiveModel.from_folder(spark, folder))


def holiday_quote_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing quotes per working day, excluding holidays, by rep and month."""
    return quoting.holiday_quote_velocity(LiveModel.from_folder(spark, folder))


def quoting_slowdown_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return weeks in which a rep's quote rate is below half of their baseline."""
    return quoting.slowdown_alerts(LiveModel.from_folder(spark, folder))


def quote_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversion rate and time to acceptance for each monthly quote cohort."""
    return quoting.cohort_conversion(LiveModel.from_folder(spark, folder))


def approx_quote_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quote amount percentiles by month and building type."""
    return quoting.quote_size_percentiles(LiveModel.from_folder(spark, folder))


def open_quote_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rep's open quotes at each month end, by age bucket."""
    return quoting.open_backlog(LiveModel.from_folder(spark, folder))


def quote_acceptance_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative acceptance rate by quote age, adjusted for right-censoring."""
    return acceptance.acceptance_curve(LiveModel.from_folder(spark, folder))


def open_quote_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast acceptances and dollars from each rep's open quotes over the next 30 days."""
    return acceptance.open_quote_outlook(LiveModel.from_folder(spark, folder))


def quote_booking_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile accepted and booked dollars by rep, branch and month."""
    return follow_through.quote_booking_reconciliation(
        LiveModel.from_folder(spark, folder)
    )


def booking_quote_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each booked line to the most likely accepted quote."""
    return follow_through.booking_attribution(LiveModel.from_folder(spark, folder))


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly metrics to branch, region and company level."""
    return organisation.hierarchy_rollup(LiveModel.from_folder(spark, folder))


def org_ladder_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly quotes and bookings to each unit in the org hierarchy."""
    return organisation.ladder_rollup(LiveModel.from_folder(spark, folder))


def house_account_share(spark: SparkSession, folder: str) -> DataFrame:
    """Branch bookings split between outside reps, the house account and other owners."""
    return organisation.house_account_share(LiveModel.from_folder(spark, folder))


def cross_branch_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's retained, outbound and inbound bookings."""
    return organisation.cross_branch_bookings(LiveModel.from_folder(spark, folder))


def entitled_rows(
    spark: SparkSession, folder: str, login: str = "analyst_01"
) -> DataFrame:
    """Return monthly fact rows for the branches granted directly to ``login``."""
    model = LiveModel.from_folder(spark, folder)
    return access.entitled_rows(
        get_series_rows(model), model.sources.delivered(ACCESS_GRANTS), login
    )


def entitled_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly totals that each login has access to."""
    return access.entitled_scorecards(LiveModel.from_folder(spark, folder))


def entitled_reports(
    spark: SparkSession, folder: str, login: str | None = None
) -> DataFrame:
    """Publish the headline reports and coaching list for each login, and return their metrics."""
    sources = ParquetFolder(spark, folder)
    warehouse = Warehouse.scratch(spark)
    refresh(sources, warehouse)
    entitlement.publish_entitled_reports(StoredModel(warehouse, sources), login)
    return entitlement.read_published_metrics(warehouse, login)


def margin_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each outside-sales rep's booked margin with the estimate from accepted quotes."""
    return margins.margin_leakage(LiveModel.from_folder(spark, folder))


def tract_mix_margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's change in margin rate into mix and rate effects."""
    return margins.tract_mix_margin_bridge(LiveModel.from_folder(spark, folder))


def top_customers_per_rep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outside-sales rep's three largest customers over the trailing year."""
    return customers.top_customers(LiveModel.from_folder(spark, folder))


def customer_booking_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split each rep's quarterly bookings change into new, churn, expansion and contraction."""
    return customers.booking_bridge(LiveModel.from_folder(spark, folder))


def departed_rep_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention outcomes for the customers of departed reps."""
    return customers.departed_rep_accounts(LiveModel.from_folder(spark, folder))


def account_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Group reps into teams based on shared customers."""
    return customers.account_teams(LiveModel.from_folder(spark, folder))


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of quoted and booked customers by scope and period."""
    return customers.customer_reach(LiveModel.from_folder(spark, folder))
