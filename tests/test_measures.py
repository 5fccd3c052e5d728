"""Tests for measures with date selections, filters and groupings, mostly on the worked example."""

from datetime import date
from decimal import Decimal

import pytest

from repcadence.functions.periods import DateRange
from repcadence.measures import library, scorecards
from repcadence.measures.evaluation import evaluate
from repcadence.measures.library import DAILY, distinct, total
from repcadence.model import LiveModel, StoredModel
from repcadence.reports.access import build_login_filter
from repcadence.schemas import METRICS, TRACT
from repcadence.session import create_local_df
from tests.comparing import assert_dataframes_equal, to_sorted_tuples

JANUARY_2026 = DateRange.month_of(date(2026, 1, 1))


def test_booked_measures_require_exactly_one_month(example_model):
    selections = {
        "a few days": DateRange.parse("2025-03-01..2025-03-02"),
        "before the calendar": DateRange.parse("2024-12-01..2024-12-31"),
        "two months": DateRange.parse("2025-02-28..2025-03-01"),
    }
    measures = [
        "booked",
        "booked_prior_month",
        "booked_vs_prior_month",
        "booked_last3months_avg",
    ]
    assert to_sorted_tuples(
        evaluate(example_model, [*measures, "booked_sales_dollars"], dates=selections)
    ) == [
        ("a few days", 20000, 50000, -0.6, 30000, 0),
        ("before the calendar", None, None, None, None, None),
        ("two months", None, None, None, None, 0),
    ]


@pytest.fixture(params=["live", "stored"])
def model(request, awkward, rebuilt):
    return (
        LiveModel(awkward) if request.param == "live" else StoredModel(rebuilt, awkward)
    )


@pytest.mark.parametrize(
    ("grain", "column"), [("day", "date"), ("week", "week_start_date")]
)
def test_daily_and_weekly_measures_match_scorecard(model, grain, column):
    measures_df = evaluate(
        model, [*METRICS, "closed_rate", "direct_margin_rate"], [column, "region"]
    )
    scorecard_df = scorecards.period_scorecard(model, ["region"]).where(
        f"grain = '{grain}'"
    )
    assert_dataframes_equal(
        measures_df.withColumnRenamed(column, "period_start"),
        scorecard_df.drop("grain"),
    )


def test_daily_totals_sum_to_monthly_totals_per_tier(model):
    measure = "booked_sales_dollars"
    group_cols = ["budget_tier", "month_start_date"]
    monthly_df = evaluate(model, [measure], group_cols)
    rollup_df = (
        evaluate(model, [measure], [*group_cols, "date"])
        .groupBy(*group_cols)
        .sum(measure)
    )
    assert [row for row in to_sorted_tuples(rollup_df) if row[-1]] == [
        row for row in to_sorted_tuples(monthly_df) if row[-1]
    ]


def test_totals_include_only_selected_days(example_model):
    measures = ["booked_sales_dollars"]
    cross_month_range = DateRange.parse("2025-02-15..2025-03-14")
    assert to_sorted_tuples(
        evaluate(example_model, measures, dates=cross_month_range)
    ) == [(40000,)]
    assert to_sorted_tuples(
        evaluate(example_model, measures, where={"day_of_week_num": 5})
    ) == [(90000,)]


def test_partial_week_returns_full_week_daily_average(example_model):
    selections = {
        end_day: DateRange.parse(f"2026-02-09..2026-02-{end_day}")
        for end_day in ("09", "15", "16")
    }
    per_day_df = evaluate(example_model, ["booked_weekly_per_day"], dates=selections)
    assert to_sorted_tuples(per_day_df) == [("09", 20000), ("15", 20000), ("16", None)]


def test_ratios_include_all_reps_and_return_zero_for_zero_denominator(example_model):
    measures = [
        "closed_rate",
        "direct_margin_rate",
        "rep_count",
        "quotes_per_rep_per_day",
    ]
    assert to_sorted_tuples(evaluate(example_model, measures, dates=JANUARY_2026)) == [
        (1, 0, 6, 2 / (6 * 22))
    ]


def test_working_days_exclude_holidays(spark, example_model):
    holidays_df = create_local_df(
        spark, [(date(2026, 1, 1),), (date(2026, 1, 3),)], "holiday_date date"
    )
    working_days_df = evaluate(
        example_model, ["working_days"], dates=JANUARY_2026, holidays=holidays_df
    )
    assert to_sorted_tuples(working_days_df) == [(21,)]


def test_composed_measures_combine_facts_and_dimensions(example_model):
    measures = {
        "on_selected_days": total("booked_sales_dollars", DAILY),
        "share_of_month": total("booked_sales_dollars", DAILY) / library.BOOKED * 100,
        "segments_plus_one": distinct("customer_segment") + 1,
    }
    first_half = DateRange.parse("2025-02-01..2025-02-15")
    assert to_sorted_tuples(
        evaluate(example_model, measures, by=["home_branch_name"], dates=first_half)
    ) == [
        ("North", 30000, 60, 3),
        ("South", None, None, 3),
    ]


@pytest.mark.parametrize(
    ("where", "dollars"),
    [
        ({"building_type": "Custom"}, "58000"),
        ({"building_type": TRACT, "operational_region": "Shore"}, "61000"),
        ({"rep_id": [3, 5], "year_month": "2025-04"}, "8000"),
        ({"rep_name": None}, "20000"),
        (
            {
                "termination_date": lambda termination_date: termination_date
                < date(2026, 1, 1)
            },
            "11000",
        ),
        ({"termination_repress": 1}, "1000"),
    ],
)
def test_filters(example_model, where, dollars):
    booked_df = evaluate(example_model, ["booked_sales_dollars"], where=where)
    assert to_sorted_tuples(booked_df) == [(Decimal(dollars),)]


def test_stored_and_live_models_match_when_grouped_by_tier(awkward, rebuilt):
    def evaluate_by_tier(model):
        return evaluate(
            model, ["rep_count", "closed_rate"], ["budget_tier", "quarter_start_date"]
        )

    assert_dataframes_equal(
        evaluate_by_tier(StoredModel(rebuilt, awkward)),
        evaluate_by_tier(LiveModel(awkward)),
    )


@pytest.mark.parametrize(
    ("measures", "by", "complaint"),
    [
        (["bookings"], [], "unknown measures"),
        (["booked"], ["colour"], "cannot be grouped"),
        (["booked_weekly_per_day"], ["budget_tier"], "weekly fact cannot be grouped"),
        ({"x": total("revenue")}, [], "has no figure"),
    ],
)
def test_invalid_measure_or_grouping_raises_descriptive_error(
    example_model, measures, by, complaint
):
    with pytest.raises(ValueError, match=complaint):
        evaluate(example_model, measures, by)


@pytest.mark.parametrize(
    ("login", "branches"),
    [("analyst_01", [1, 4, 99]), ("director", [1, 2]), ("nobody", [])],
)
def test_login_filter_restricts_rows_to_permitted_branches(awkward, login, branches):
    model = LiveModel(awkward)
    group_cols = ["home_branch_id"]
    all_rows = to_sorted_tuples(evaluate(model, ["booked_sales_dollars"], group_cols))
    filtered_df = evaluate(
        model, ["booked_sales_dollars"], group_cols, build_login_filter(awkward, login)
    )
    assert to_sorted_tuples(filtered_df) == [
        row for row in all_rows if row[0] in branches
    ]
