"""End-to-end tests on a small example dataset with hand-calculated expected results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from repcadence.model import LiveModel, StoredModel
from repcadence.plans.refresh import refresh
from repcadence.reports import kpis
from repcadence.reports.goals import goal_pacing
from repcadence.schemas import (
    DAILY_FACT,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    MONTHLY_FACT,
    ROSTER,
    TIER_COLUMNS,
)
from repcadence.settings import Settings, TierRules
from repcadence.sources.warehouse import Warehouse
from tests.comparing import to_sorted_tuples


def month(year_month):
    return date.fromisoformat(f"{year_month}-01")


@pytest.fixture(scope="module")
def stored(spark, worked_example, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("example")))
    refresh(worked_example, warehouse)
    return StoredModel(warehouse, worked_example)


@pytest.fixture(scope="module")
def fact(stored):
    return stored.warehouse.delivered(MONTHLY_FACT).collect()


def test_monthly_fact_fills_gaps_for_every_series_with_events(stored, fact):
    assert stored.warehouse.delivered(DAILY_FACT).count() == 19
    assert len(fact) == 7 * 15
    assert {row.rep_id for row in fact} == {-3, 1, 2, 3, 4, 5}


@pytest.mark.parametrize(
    ("rep_id", "in_month", "tier_initials"),
    [
        pytest.param(1, "2025-01", "522", id="exactly at goal, earlier years ignored"),
        pytest.param(1, "2025-02", "422", id="exactly three quarters of goal"),
        pytest.param(1, "2025-03", "332", id="exactly half of goal"),
        pytest.param(
            1, "2025-04", "242", id="idle month, average exactly on the threshold"
        ),
        pytest.param(1, "2025-05", "232", id="one cent under half of goal"),
        pytest.param(1, "2025-06", "222", id="zero goal"),
        pytest.param(1, "2025-07", "622", id="no goal"),
        pytest.param(2, "2025-06", "522", id="termination month"),
        pytest.param(2, "2025-07", "---", id="month after termination"),
        pytest.param(3, "2025-02", "NNN", id="before hire"),
        pytest.param(3, "2025-03", "111", id="hire month"),
        pytest.param(3, "2025-09", "622", id="exactly 180 days after hire"),
        pytest.param(5, "2026-03", "632", id="largest of two series"),
        pytest.param(-3, "2025-02", "---", id="house account"),
    ],
)
def test_tier_assignment(fact, rep_id, in_month, tier_initials):
    rows = [
        row
        for row in fact
        if (row.rep_id, row.month_start_date) == (rep_id, month(in_month))
    ]
    actual = {"".join((row[tier] or "-")[0] for tier in TIER_COLUMNS) for row in rows}
    assert actual == {tier_initials}


def test_termination_repress_flags_only_months_after_termination(fact):
    flagged_rows = [row for row in fact if row.termination_repress]
    assert {row.rep_id for row in flagged_rows} == {2}
    assert min(row.month_start_date for row in flagged_rows) == month("2025-07")
    assert sum(row.booked_sales_dollars for row in flagged_rows) == 1000


def test_trailing_window_drops_bookings_after_twelve_months(fact):
    trailing_sales = {
        r.month_start_date: r.booked_sales_dollars_last12months
        for r in fact
        if r.rep_id == 1
    }
    assert [
        str(trailing_sales[month(m)]) for m in ("2026-01", "2026-02", "2026-03")
    ] == [
        "114999.99",
        "74999.99",
        "44999.99",
    ]


def test_monthly_percentages(stored):
    reports = (kpis.booked_trend, kpis.closed_rate_by_month, kpis.margin_by_month)
    percentages = [
        {row[0]: row[-1] for row in report(stored).collect()} for report in reports
    ]
    expected = {
        "2025-01": [None, 0.0, 25.0],
        "2025-02": [25.0, None, 20.0],
        "2025-07": [-93.3, None, -20.0],
        "2025-08": [-100.0, None, None],
        "2026-01": [None, 200.0, None],
        "2026-02": [None, 0.0, 25.0],
    }
    assert {
        m: [report[month(m)] for report in percentages] for m in expected
    } == expected


def test_latest_month_reports(stored):
    leaderboard = [(row[0], *row[3:]) for row in kpis.quote_velocity(stored).collect()]
    assert leaderboard == [(1, 2, 65, 0.03), (5, 1, 65, 0.02), (3, 0, 65, 0.0)]
    assert to_sorted_tuples(kpis.tier_distribution(stored)) == [
        ("6-No Monthly Goal", 3)
    ]


def test_quote_mix(stored):
    mix = to_sorted_tuples(kpis.quote_mix(stored))
    assert len(mix) == 30
    assert [row[1:] for row in mix if row[0] == month("2026-01")] == [
        ("Custom", 500),
        ("Tract/Production", 4000),
    ]


def test_sum_rollup_across_series_can_raise_trailing_tier(worked_example):
    model = LiveModel(worked_example, Settings(tiers=TierRules(trailing_rollup="sum")))
    latest = model.rep_tiers(model.settings.latest_month).where("rep_id = 5").first()
    assert latest.booked_sales_dollars_last3months == 100_000
    assert latest.three_month_booked_tier == "4-Low Focus"


def test_tier_thresholds_are_configurable(worked_example):
    lenient_rules = replace(
        TierRules(), new_hire_days=20, medium_focus_share=Decimal("0.49")
    )
    tiers_df = LiveModel(worked_example, Settings(tiers=lenient_rules)).budget_tiers()
    may_tiers = dict(
        to_sorted_tuples(
            tiers_df.where("month_start_date = '2025-05-01'"), "rep_id", "budget_tier"
        )
    )
    assert (may_tiers[1], may_tiers[3]) == ("3-Medium Focus", "6-No Monthly Goal")


def test_tier_boundaries_avoid_floating_point_errors(tables_of):
    tables = tables_of(
        {
            ROSTER: "1,A,Outside Sales,1,2020-01-01\n2,B,Outside Sales,1,\n3,C,Outside Sales,1,",
            BOOKED_LINES_WITH_ENTRY_TIMES: """
                1,1,1,1,1,1,2025-01-15,30000.12
                2,2,1,1,1,1,2025-01-15,360000.00
                3,3,1,1,1,1,2025-01-15,-75.00
                4,1,1,1,1,1,2026-03-17,9.09
            """,
            GOALS: "1,2025-01-01,40000.16\n2,2025-01-01,\n3,2025-01-01,-100\n1,2026-03-01,22.22",
        }
    )
    model = LiveModel(tables)
    tiers = model.rep_tiers().collect()
    january_tiers = {
        row.rep_id: row.budget_tier
        for row in tiers
        if row.month_start_date == month("2025-01")
    }
    assert january_tiers == {1: "4-Low Focus", 2: "6-No Monthly Goal", 3: "4-Low Focus"}
    assert sum(row.twelve_month_booked_tier == "4-Low Focus" for row in tiers) == 12
    pacing_row = goal_pacing(model, date(2026, 3, 17)).where("rep_id = 1").first()
    assert pacing_row.pacing_tier == "4-Low Focus"
