"""Tests for row-level security in reports. The logins and their grants are synthetic."""

import pytest

from repcadence.catalogue import REPORTS
from repcadence.model import LiveModel, StoredModel
from repcadence.plans.refresh import refresh
from repcadence.reports import entitlement, kpis
from repcadence.reports.entitlement import EntitledModel
from repcadence.schemas import (
    ACCESS_GRANTS,
    BRANCHES,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    ROSTER,
)
from tests.comparing import (
    assert_dataframes_equal,
    run_checks_concurrently,
    to_sorted_tuples,
)

# Rep 1 moved from branch 2 to branch 1, and reaches each tier only with bookings from both.
TWO_BRANCH_TABLES = {
    BRANCHES: "1,North,Hills\n2,South,Hills",
    ROSTER: "1,Mover,Outside Sales,1\n2,Southerner,Outside Sales,2\n3,Northerner,Outside Sales,1",
    GOALS: "1,2026-03-01,100\n2,2026-03-01,100\n3,2026-03-01,100",
    ACCESS_GRANTS: "north,1\nnorth,1\nsouth,2",
    BOOKED_LINES_WITH_ENTRY_TIMES: """
        1,1,1,1,1,1,2026-03-02,10,,,2026-04-02
        2,1,2,1,1,1,2026-03-02,90
        3,1,2,1,1,1,2026-01-05,90000
        4,2,2,1,1,1,2026-03-02,7000
        5,3,1,1,1,1,2026-03-02,1
        6,3,,1,1,1,2026-03-02,20
    """,
}
REP_EVALUATION_REPORTS = (
    "coaching_list",
    "pacing_history",
    "peer_ranking",
    "summed_trailing_tiers",
    "tier_restatement",
)


@pytest.fixture(scope="module")
def company(tables_of):
    return LiveModel(tables_of(TWO_BRANCH_TABLES))


@pytest.fixture(scope="module")
def for_logins(request, company):
    north_model = EntitledModel(company, "north")
    unauthorised_model = EntitledModel(company, "North ")

    def check_report(name):
        report = REPORTS[name]
        assert unauthorised_model.answer(report).isEmpty()
        visible_df = north_model.answer(report)
        if name in REP_EVALUATION_REPORTS:
            assert_dataframes_equal(visible_df, report(company).where("rep_id <> 2"))
        for row in visible_df.toArrow().to_pylist():
            assert row.get("rep_id") != 2 and row.get("login_name") != "south"
            assert 7000 not in row.values() and row.get("home_branch_id") != 2

    return run_checks_concurrently(request, check_report)


@pytest.mark.parametrize("name", REPORTS)
def test_report_excludes_other_branches(name, for_logins):
    for_logins[name].result()


def test_amounts_are_branch_scoped_but_tiers_are_company_wide(company):
    north_model = EntitledModel(company, "north")
    assert max(
        to_sorted_tuples(kpis.booked_trend(north_model), "booked_sales_dollars")
    ) == (11,)
    assert to_sorted_tuples(kpis.tier_distribution(north_model)) == [
        ("2-High Focus", 1),
        ("5-Exceeding Goal", 1),
    ]


def test_reports_are_published_for_all_logins_and_refreshed_for_one(
    company, warehouse, tables_of
):
    def read_quote_velocity(login):
        return entitlement.read_published_report(warehouse, kpis.quote_velocity, login)

    refresh(company.sources, warehouse)
    sources_without_events = tables_of(
        TWO_BRANCH_TABLES | {BOOKED_LINES_WITH_ENTRY_TIMES: ""}
    )
    entitlement.publish_entitled_reports(StoredModel(warehouse, sources_without_events))
    expected_df = kpis.quote_velocity(EntitledModel(company, "south"))
    assert_dataframes_equal(
        read_quote_velocity("south").drop("login_name"), expected_df
    )

    sources_without_grants = tables_of(TWO_BRANCH_TABLES | {ACCESS_GRANTS: ""})
    entitlement.publish_entitled_reports(
        StoredModel(warehouse, sources_without_grants), "south"
    )
    assert to_sorted_tuples(read_quote_velocity(None), "login_name", "rep_id") == [
        ("north", 1),
        ("north", 3),
    ]
