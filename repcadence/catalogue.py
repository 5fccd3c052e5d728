"""Registries of the built-in queries, audits and reports, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from repcadence.learning import indicators
from repcadence.learning import queries as learning
from repcadence.measures import queries as measures
from repcadence.measures import scorecards
from repcadence.model import SalesModel
from repcadence.plans import queries as jobs
from repcadence.quality import audits
from repcadence.quality import queries as quality
from repcadence.reports import (
    acceptance,
    access,
    coaching,
    customers,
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
from repcadence.reports import queries as reports
from repcadence.sources.tables import SourceTables

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


# Each query takes a SparkSession and a directory of Parquet source tables.
QUERIES = collect_queries(jobs, quality, reports, measures, learning)

# Each audit takes the source tables.
AUDITS: dict[str, Callable[[SourceTables], DataFrame]] = {
    audit.__name__: audit
    for audit in (
        audits.duplicate_keys,
        audits.inconsistent_events,
        audits.missing_values,
        audits.orphan_keys,
        audits.overlong_text,
    )
}

# Each report requires only a sales model, either stored or live.
REPORTS: dict[str, Callable[[SalesModel], DataFrame]] = {
    report.__name__: report
    for report in (
        *kpis.KPI_REPORTS,
        acceptance.acceptance_curve,
        acceptance.open_quote_outlook,
        access.entitled_scorecards,
        coaching.coaching_list,
        coaching.peer_ranking,
        coaching.tier_cutoffs,
        customers.account_teams,
        customers.booking_bridge,
        customers.customer_reach,
        customers.departed_rep_accounts,
        customers.top_customers,
        follow_through.booking_attribution,
        follow_through.quote_booking_reconciliation,
        goals.branch_goal_attainment,
        goals.pacing_history,
        goals.pacing_reliability,
        indicators.booking_regression,
        indicators.lead_correlations,
        late_entries.close_completeness,
        late_entries.tier_restatement,
        margins.margin_leakage,
        margins.tract_mix_margin_bridge,
        organisation.cross_branch_bookings,
        organisation.hierarchy_rollup,
        organisation.house_account_share,
        organisation.ladder_rollup,
        quoting.cohort_conversion,
        quoting.holiday_quote_velocity,
        quoting.open_backlog,
        quoting.quote_size_percentiles,
        quoting.slowdown_alerts,
        scorecards.period_scorecard,
        scorecards.quotes_per_rep_per_day,
        scorecards.ratio_cube,
        scorecards.weekly_booked_per_day,
        tiers.high_focus_streaks,
        tiers.summed_trailing_tiers,
        tiers.tier_outlook,
        tiers.tier_transitions,
        workforce.active_headcount,
        workforce.branch_history,
        workforce.new_hire_ramp,
    )
}
