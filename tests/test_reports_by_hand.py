"""Report tests on small boundary-case datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from repcadence.model import LiveModel
from repcadence.reports import (
    acceptance,
    coaching,
    customers,
    follow_through,
    goals,
    late_entries,
    margins,
    organisation,
    quoting,
    tiers,
    workforce,
)
from repcadence.schemas import (
    BRANCHES,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    ORG_UNITS,
    PROJECT_TYPES,
    QUOTES,
    ROSTER,
)
from repcadence.settings import TierRules
from tests.comparing import to_sorted_tuples

HIGH = "2-High Focus"
MEDIUM = "3-Medium Focus"
LOW = "4-Low Focus"
EXCEEDING = "5-Exceeding Goal"
NO_GOAL_TIER = "6-No Monthly Goal"
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))
DIMENSIONS = {
    ROSTER: "\n".join(
        f"{rep},Rep,Outside Sales,{1 if rep < 5 else ''}" for rep in range(1, 6)
    ),
    BRANCHES: "1,North,Hills\n2,South,Hills",
    PROJECT_TYPES: "1,Villa,Custom\n2,Subdivision,Tract/Production",
}


def line(
    day, dollars, rep=1, customer=1, home=1, serving=1, kind=1, margin="", entered=""
):
    return (
        f"{rep},{home},{serving},{kind},{customer},{day},{dollars},,{margin},{entered}"
    )


def make_quote_row(issued, accepted="", dollars=100, rep=1, margin=""):
    return f"{rep},1,1,1,1,{issued},{accepted},{dollars},{margin}"


@pytest.fixture
def model_of(tables_of):
    """Return a factory that builds a LiveModel from booked lines and quotes, with IDs from 1."""

    def to_csv_with_ids(rows):
        return "\n".join(f"{row_id},{row}" for row_id, row in enumerate(rows, start=1))

    def build_model(lines=(), quotes=(), overrides=None):
        events = {
            BOOKED_LINES_WITH_ENTRY_TIMES: to_csv_with_ids(lines),
            QUOTES: to_csv_with_ids(quotes),
        }
        return LiveModel(tables_of(DIMENSIONS | events | (overrides or {})))

    return build_model


def test_acceptance_curve_censors_open_quotes_at_observed_age(model_of):
    model = model_of(
        quotes=[
            make_quote_row("2026-03-01", "2026-03-03"),
            make_quote_row("2026-03-26", "2026-04-02"),
            make_quote_row("2026-03-01", "2026-03-11"),
            make_quote_row("2026-03-01", dollars=40, rep=2),
            make_quote_row("2026-03-05", "2026-03-04"),
        ]
    )
    assert to_sorted_tuples(acceptance.acceptance_curve(model)) == [
        ("Custom", 2, 4, 1, 0.25),
        ("Custom", 5, 3, 0, 0.25),
        ("Custom", 10, 2, 1, 0.625),
        ("Custom", 30, 1, 0, 0.625),
    ]
    assert to_sorted_tuples(acceptance.open_quote_outlook(model)) == [
        (1, 1, 100, 0.5, 50),
        (2, 1, 40, 0, 0),
    ]


def test_late_entries_affect_close_completeness_and_restate_tiers(model_of):
    entries = {"2025-01-31T23:59:59": 50, "2025-02-03T23:00": 30, "2025-02-04": 20}
    lines = [
        line("2025-01-10", dollars, entered=entered)
        for entered, dollars in entries.items()
    ]
    model = model_of(lines, overrides={GOALS: "1,2025-01-01,100"})
    assert to_sorted_tuples(
        late_entries.close_completeness(model, waits=(0, 3, 7))
    ) == [
        (JANUARY, 0, 1, 2, 50, 0.5),
        (JANUARY, 3, 2, 1, 80, 0.8),
        (JANUARY, 7, 3, 0, 100, 1),
    ]
    restated = to_sorted_tuples(late_entries.tier_restatement(model))
    assert restated == [(1, JANUARY, 2, 50, 100, MEDIUM, EXCEEDING)]


def test_pacing_is_unreliable_early_in_month(model_of):
    lines = [line("2025-02-03", 2000), line("2025-02-03", 100, rep=2)]
    model = model_of(lines, overrides={GOALS: "1,2025-02-01,2000\n2,2025-02-01,2000"})
    assert to_sorted_tuples(goals.pacing_reliability(model))[:5] == [
        (1, EXCEEDING, 2, 0.5, 0.5),
        (2, MEDIUM, 1, 0, 0),
        (2, EXCEEDING, 1, 1, 1),
        (3, HIGH, 1, 1, 0),
        (3, EXCEEDING, 1, 1, 1),
    ]


def test_branch_history_closes_interval_when_top_monthly_branch_changes(model_of):
    branches = {
        "2025-01-09": [1],
        "2025-03-09": [2, 1],
        "2025-05-09": [1, 2, 2, "", "", ""],
    }
    model = model_of(
        [line(day, 1, home=home) for day in branches for home in branches[day]]
    )
    assert to_sorted_tuples(workforce.branch_history(model)) == [
        (1, 1, JANUARY, date(2025, 4, 30), True),
        (1, 2, MAY, None, False),
    ]


def test_booking_bridge_components_sum_to_total_change(model_of):
    q1_lines = [
        line("2025-03-31", dollars, customer=c)
        for c, dollars in ((1, 100), (2, 50), (3, 30))
    ]
    q2_lines = [
        line("2025-04-01", dollars, customer=c)
        for c, dollars in ((1, 120), (2, 10), (4, 5))
    ]
    assert to_sorted_tuples(
        customers.booking_bridge(model_of(q1_lines + q2_lines))
    ) == [
        (1, APRIL, 180, 5, 20, -40, -30, 135),
        (1, date(2025, 7, 1), 135, 0, 0, 0, -135, 0),
    ]


def test_scenario_comparison_counts_reps_that_change_tier(model_of):
    model = model_of(
        [line("2026-02-02", 45_000, customer=customer) for customer in (1, 2)]
    )
    assert to_sorted_tuples(
        tiers.compare_tier_scenarios(model, {"book": TierRules(trailing_rollup="sum")})
    ) == [
        ("book", "budget", NO_GOAL_TIER, 1, 0),
        ("book", "three_month", LOW, 1, 1),
        ("book", "twelve_month", HIGH, 1, 0),
    ]


def test_high_focus_streaks_and_tier_transitions(model_of):
    goals_csv = "\n".join(f"1,2025-0{month}-01,100" for month in (1, 2, 3, 4))
    model = model_of(
        [line("2025-02-03", 49.99), line("2025-03-03", 50)],
        overrides={GOALS: goals_csv},
    )
    streaks = to_sorted_tuples(tiers.high_focus_streaks(model))
    assert streaks == [(1, JANUARY, FEBRUARY, 2, Decimal("150.01"), MEDIUM)]
    assert to_sorted_tuples(tiers.tier_transitions(model))[:4] == [
        ("budget", FEBRUARY, HIGH, HIGH, 1, 1),
        ("budget", MARCH, HIGH, MEDIUM, 1, 1),
        ("budget", APRIL, MEDIUM, HIGH, 1, 1),
        ("budget", MAY, HIGH, NO_GOAL_TIER, 1, 1),
    ]


def test_departed_rep_accounts_cover_ninety_days_before_and_after_termination(model_of):
    departed_rep_sales = {
        "2025-01-30": 1,
        "2025-01-31": 2,
        "2025-04-30": 4,
        "2025-05-01": 1000,
    }
    lines = [line(day, dollars) for day, dollars in departed_rep_sales.items()]
    lines += [line("2025-04-30", 32, rep=4), line("2025-05-01", 8, rep=3)]
    lines += [line("2025-07-29", 8, rep=2), line("2025-07-30", 16, rep=3)]
    lines += [
        line("2025-06-01", 64, rep=""),
        *(line("2025-03-01", 5, customer=c) for c in (2, 3)),
    ]
    lines += [
        line("2025-05-05", 9, -3, customer=3),
        line("2025-06-06", -9, -3, customer=3),
    ]
    model = model_of(lines, overrides={ROSTER: "1,Rep,Outside Sales,1,,2025-04-30"})
    accounts = to_sorted_tuples(customers.departed_rep_accounts(model))
    assert accounts == [(1, 1, 6, 16, 2), (1, 2, 5, 0, None), (1, 3, 5, 0, -3)]


def test_top_customers_break_ties_by_id_and_skip_net_credits(model_of):
    sales_by_customer = {9: 40, 8: 20, 7: 20, 6: 20, 5: -5, "": 500}
    lines = [
        line("2025-03-01", amount, customer=c)
        for c, amount in sales_by_customer.items()
    ]
    model = model_of([*lines, line("2025-02-28", 999), line("2026-03-01", 999)])
    top = to_sorted_tuples(customers.top_customers(model))
    assert top == [(1, 1, 9, 40, 4, 0.4), (1, 2, 6, 20, 4, 0.2), (1, 3, 7, 20, 4, 0.2)]


def test_account_teams_are_transitive_and_ignore_house_account_and_null_customers(
    model_of,
):
    rep_customer_pairs = [
        (3, 1),
        (2, 1),
        (2, 2),
        (1, 2),
        (-3, 2),
        (-3, 3),
        (4, 3),
        (4, ""),
        (1, ""),
    ]
    model = model_of(
        [line("2025-01-09", 10, rep, customer) for rep, customer in rep_customer_pairs]
    )
    teams = to_sorted_tuples(customers.account_teams(model))
    assert teams == [(1, 1, 3, 50), (2, 1, 3, 50), (3, 1, 3, 50), (4, 4, 1, 20)]


def test_quote_attribution_uses_ninety_day_window_and_quoted_margin_rate(model_of):
    quotes = [
        make_quote_row("2024-12-01", "2025-01-01", 200, margin=margin)
        for margin in (99, 25)
    ]
    sales_by_date = {"2025-01-01": 1, "2025-04-01": -1, "2025-04-02": 7}
    model = model_of(
        [line(day, dollars, margin=0.03) for day, dollars in sales_by_date.items()],
        quotes,
    )
    attributed = to_sorted_tuples(follow_through.booking_attribution(model))
    assert attributed == [(1, 2, 0, 1), (2, 2, 90, -1), (3, None, None, 7)]
    assert to_sorted_tuples(margins.margin_leakage(model)) == [
        (1, JANUARY, 1, 1, 1, *map(Decimal, ("0.13", "0.03", "0.10"))),
        (1, APRIL, 2, 1, -1, *map(Decimal, ("-0.13", "0.03", "-0.16"))),
    ]
    assert to_sorted_tuples(follow_through.quote_booking_reconciliation(model)) == [
        (1, 1, JANUARY, 2, 400, 1, 1, -399, -399, "both"),
        (1, 1, APRIL, 0, 0, 2, 6, 6, -393, "bookings_only"),
    ]


def test_mix_and_rate_effects_sum_to_margin_change(model_of):
    lines = [
        line("2025-01-09", 50, kind=2, margin=5),
        line("2025-01-09", 50, margin=15),
    ]
    lines += [
        line("2025-02-09", 80, kind=2, margin=8),
        line("2025-02-09", 20, kind="", margin=8),
    ]
    january, february = to_sorted_tuples(
        margins.tract_mix_margin_bridge(model_of(lines))
    )
    assert january == (JANUARY, 0.5, 0.1, 0.3, None, None)
    assert february[1:] == pytest.approx((0.8, 0.1, 0.4, -0.06, 0.02))


def test_peer_ranking_handles_ties_and_interpolates_median(model_of):
    sales_by_rep = {1: 10, 2: 30, 3: 30}
    model = model_of(
        [line("2025-01-09", dollars, rep) for rep, dollars in sales_by_rep.items()]
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(coaching.peer_ranking(model))
        if row[1] == APRIL
    ] == [
        ("Hills", 10, 4, 3, 20),
        ("Hills", 30, 4, 1, 20),
        ("Hills", 30, 4, 1, 20),
        ("Hills", 0, 4, 4, 20),
        (None, 0, 1, 1, 0),
    ]


def test_coaching_list_orders_by_signals_then_shortfall_then_id(model_of):
    goals_csv = "1,2026-03-01,1000\n2,2026-03-01,1000\n4,2026-03-01,10"
    lines = [
        line("2026-03-02", dollars, rep)
        for rep, dollars in enumerate((600, 600, 1, 1, 1), 1)
    ]
    coaching_df = coaching.coaching_list(model_of(lines, overrides={GOALS: goals_csv}))
    assert to_sorted_tuples(
        coaching_df, "home_branch_id", "priority", "rep_id", "shortfall"
    ) == [
        (None, 1, 5, 0),
        (1, 1, 4, 9),
        (1, 2, 1, 400),
        (1, 3, 2, 400),
        (1, 4, 3, 0),
    ]


def test_organisation_reports_handle_regions_branch_roles_and_cyclic_hierarchy(
    model_of,
):
    lines = [line("2025-01-09", 1), line("2025-01-09", 3, rep=-3, serving=2)]
    lines += [line("2025-01-09", 10, rep=77, home=2), line("2025-01-09", 100, home="")]
    model = model_of(
        lines, overrides={ORG_UNITS: "1,2,,,1\n2,1,,,\n3,2,,,2\n4,3,,,2\n5,99,,,"}
    )
    rollup_df = organisation.hierarchy_rollup(model)
    assert to_sorted_tuples(
        rollup_df, "org_level", "region", "home_branch_id", "booked_sales_dollars"
    ) == [
        ("branch", None, None, 100),
        ("branch", "Hills", 1, 4),
        ("branch", "Hills", 2, 10),
        ("company", None, None, 114),
        ("region", None, None, 100),
        ("region", "Hills", None, 14),
    ]
    unit_rollup_df = organisation.ladder_rollup(model).where(
        "month_start_date = '2025-01-01'"
    )
    unit_totals = to_sorted_tuples(
        unit_rollup_df, "unit_id", "branch_count", "booked_sales_dollars"
    )
    assert unit_totals == [(1, 2, 14), (2, 2, 14), (3, 1, 10), (4, 1, 10), (5, 0, 0)]
    cross_branch_rows = to_sorted_tuples(organisation.cross_branch_bookings(model))
    assert cross_branch_rows == [
        (1, JANUARY, 1, 3, 10, 7, 1),
        (2, JANUARY, 0, 10, 3, -7, 1),
    ]
    assert to_sorted_tuples(
        organisation.house_account_share(model).drop("month_start_date")
    ) == [
        (None, "outside", 1, 100, 1),
        (1, "house", 1, 3, 0.75),
        (1, "outside", 1, 1, 0.25),
        (2, "unknown", 1, 10, 1),
    ]


def test_open_backlog_age_buckets_have_inclusive_bounds(model_of):
    dollars_by_issue_date = {
        "2025-01-01": 1,
        "2024-12-31": 2,
        "2024-11-02": 4,
        "2024-11-01": 8,
    }
    quotes = [
        make_quote_row(day, "2025-02-01", dollars)
        for day, dollars in dollars_by_issue_date.items()
    ]
    model = model_of(
        quotes=[*quotes, make_quote_row("2025-01-05", "2025-01-31"), make_quote_row("")]
    )
    assert to_sorted_tuples(quoting.open_backlog(model)) == [
        (1, date(2025, 1, 31), 4, 15, 1, 6, 8)
    ]


def test_cohort_conversion_interpolates_median_days_to_acceptance(model_of):
    accepted_dates = (
        "2025-01-01",
        "2025-01-31",
        "2025-02-01",
        "2027-01-01",
        "2024-12-31",
    )
    model = model_of(
        quotes=[make_quote_row("2025-01-01", day) for day in accepted_dates]
    )
    cohorts = to_sorted_tuples(quoting.cohort_conversion(model))
    assert cohorts == [(JANUARY, "Custom", 5, 4, 2, 400, 0.8, 30.5)]


def test_slowdown_alert_requires_minimum_baseline_and_rate_below_half(model_of):
    counts_by_rep = {1: (13, 1), 2: (13, 2), 3: (12, 0)}
    quotes = [
        make_quote_row(day, rep=rep)
        for rep, (baseline_count, recent_count) in counts_by_rep.items()
        for day in ["2025-01-06"] * baseline_count + ["2025-05-04"] * recent_count
    ]
    alerts = to_sorted_tuples(quoting.slowdown_alerts(model_of(quotes=quotes)))
    assert alerts == [(1, date(2025, 5, 5), 1, 13, 0.25)]


def test_rep_is_active_from_hire_month_through_termination_month(model_of):
    lines = [line("2025-02-03", 10), line("2025-04-03", 99)]
    model = model_of(
        lines, overrides={ROSTER: "1,Rep,Outside Sales,1,2025-02-28,2025-03-01"}
    )
    assert [
        row[1:] for row in to_sorted_tuples(workforce.active_headcount(model))[:4]
    ] == [
        (0, 0, 0, 0),
        (1, 1, 0, 0),
        (1, 1, 1, 1),
        (0, 0, 0, 0),
    ]
    ramp = to_sorted_tuples(workforce.new_hire_ramp(model))
    assert ramp == [(JANUARY, 0, 1, 0, 10, 0, 10), (JANUARY, 1, 1, 0, 0, 0, 0)]
