"""Tests that reports return the same results from stored facts as from raw tables."""

from datetime import date
from functools import partial

import pytest

from repcadence.catalogue import REPORTS
from repcadence.functions.periods import DateRange
from repcadence.measures import scorecards
from repcadence.model import LiveModel, StoredModel
from repcadence.plans.refresh import refresh, refresh_monthly, refresh_weekly
from repcadence.reports.goals import goal_pacing
from repcadence.reports.kpis import KPI_REPORTS
from repcadence.schemas import (
    BOOKED_LINES,
    METRICS,
    MONTHLY_FACT,
    MONTHLY_LAYOUT,
    QUOTES,
)
from repcadence.settings import Settings
from tests.comparing import assert_dataframes_equal, run_checks_concurrently

# A week that starts in one month and ends in the next.
SPLIT_WEEK = DateRange.parse("2025-10-01..2025-10-03")
SPRING_RANGE = DateRange.parse("2025-04-20..2025-06-02")
WEEKLY_LAYOUT = Settings().weekly_layout
QUERY_CASES = {
    **REPORTS,
    "rep_tiers": lambda model: model.rep_tiers(),
    "goal_pacing": lambda model: goal_pacing(model, date(2025, 7, 12)),
    "drill_through_card": partial(
        scorecards.drill_through_card, month=SPLIT_WEEK, week=SPLIT_WEEK
    ),
    "some_months": lambda model: model.monthly(
        ["rep_id"], list(MONTHLY_LAYOUT.figures), SPRING_RANGE
    ),
    "one_week": lambda model: model.dense(
        WEEKLY_LAYOUT, ["rep_id"], list(WEEKLY_LAYOUT.figures), SPLIT_WEEK
    ),
    "no_month": lambda model: model.monthly(
        [], METRICS, DateRange.parse("2030-01-01..2030-01-31")
    ),
}


@pytest.fixture(scope="module")
def on_both_models(request, awkward, rebuilt):
    models = StoredModel(rebuilt, awkward), LiveModel(awkward)
    return run_checks_concurrently(
        request, lambda name: assert_dataframes_equal(*map(QUERY_CASES[name], models))
    )


@pytest.mark.parametrize("name", QUERY_CASES)
def test_stored_model_matches_live_model(name, on_both_models):
    on_both_models[name].result()


@pytest.mark.parametrize("report", KPI_REPORTS)
def test_kpi_reports_do_not_scan_raw_events(report, awkward, rebuilt):
    files = " ".join(report(StoredModel(rebuilt, awkward)).inputFiles())
    assert MONTHLY_FACT.name in files
    assert QUOTES.name not in files and BOOKED_LINES.name not in files


def test_latest_month_report_prunes_other_partitions(awkward, rebuilt):
    files = REPORTS["tier_distribution"](StoredModel(rebuilt, awkward)).inputFiles()
    assert all("2026-03-01" in file for file in files if MONTHLY_FACT.name in file)


def test_raw_scan_uses_predicate_pushdown_and_column_pruning(awkward):
    activity_df = (
        LiveModel(awkward)
        .activity(["rep_id"], ["booked_sales_dollars"])
        .where("rep_id = 3")
    )
    scan_metadata = (
        activity_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    for predicate in (
        "GreaterThanOrEqual(booked_date,2025-01-01)",
        "EqualTo(rep_id,3)",
    ):
        assert predicate in scan_metadata.apply("PushedFilters")
    assert "customer_id" not in scan_metadata.apply("ReadSchema")


def test_missing_or_untiered_facts_raise_errors(worked_example, warehouse):
    with pytest.raises(FileNotFoundError, match="run a refresh first"):
        StoredModel(warehouse)
    refresh_monthly(worked_example, warehouse, from_daily=False)
    with pytest.raises(ValueError, match="not been tiered"):
        StoredModel(warehouse, worked_example).rep_tiers()


def test_weekly_fact_is_used_unless_stale(worked_example, awkward, warehouse):
    refresh(worked_example, warehouse)
    refresh_weekly(warehouse)
    weekly_df = scorecards.weekly_booked_per_day(StoredModel(warehouse))
    assert all(WEEKLY_LAYOUT.table.name in file for file in weekly_df.inputFiles())

    refresh(awkward, warehouse)
    stored_model = StoredModel(warehouse)
    live_model = LiveModel(awkward)
    assert_dataframes_equal(
        *map(scorecards.weekly_booked_per_day, (stored_model, live_model))
    )
