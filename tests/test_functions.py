"""Tests for column expressions and settings, using plain Python as the reference."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from repcadence.functions.numbers import (
    correlation,
    money_sum,
    money_sum_or_zero,
    percent,
    ratio,
    round_half_away_from_zero,
)
from repcadence.functions.periods import (
    DAY,
    MONTH,
    QUARTER,
    WEEK,
    DateRange,
    count_business_days,
    weekly_grain,
)
from repcadence.plans.calendar import build_calendar, count_trailing_working_days
from repcadence.session import create_local_df
from repcadence.settings import Settings, TierRules
from tests.comparing import to_sorted_tuples


def test_money_sums_are_exact_beyond_double_precision(spark):
    amounts = [
        (1, Decimal("999999999999999.99")),
        (1, Decimal("0.02")),
        (1, None),
        (2, None),
    ]
    grouped = create_local_df(spark, amounts, "id int, amount decimal(18,2)").groupBy(
        "id"
    )
    total = Decimal("1000000000000000.01")
    totals_df = grouped.agg(
        money_sum("amount").alias("sum"), money_sum_or_zero("amount").alias("total")
    )
    assert to_sorted_tuples(totals_df) == [(1, total, total), (2, None, 0)]


def test_rounding_and_zero_denominators(spark):
    pairs_df = create_local_df(
        spark, [(23, 40), (1, 8), (-1, 8), (-1, 10**6), (1, 0)], "a int, b int"
    )
    results = pairs_df.select(
        round_half_away_from_zero(ratio("a", "b"), 2), percent("a", "b")
    ).collect()
    assert [tuple(map(repr, row)) for row in results] == [
        ("0.57", "57.5"),
        ("0.13", "12.5"),
        ("-0.13", "-12.5"),
        ("0.0", "0.0"),
        ("None", "None"),
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(9).selectExpr("id", "7 - 2 * id AS falling", "0.1d AS flat")
    negative_corr, constant_corr = df.select(
        correlation("id", "falling"), correlation("id", "flat")
    ).first()
    assert (negative_corr, constant_corr) == (pytest.approx(-1), None)


@pytest.mark.parametrize(
    ("grain", "expected_start"),
    [
        (DAY, lambda day: day),
        (WEEK, lambda day: day - timedelta(day.weekday())),
        (weekly_grain("sunday"), lambda day: day - timedelta(day.isoweekday() % 7)),
        (MONTH, lambda day: day.replace(day=1)),
        (QUARTER, lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1)),
    ],
)
def test_period_boundaries_before_and_after_origin(spark, grain, expected_start):
    days_df = spark.range(800).selectExpr("DATE '2000-01-01' + int(id) AS day")
    rows = days_df.select(
        "day", grain.start("day"), grain.first_day(grain.number("day"))
    ).collect()
    assert all(
        start == start_from_number == expected_start(day)
        for day, start, start_from_number in rows
    )
    for day, start, _ in rows:
        period = grain.periods_of(DateRange(day, day))
        assert period.start == start == expected_start(period.end)
        assert not grain.is_one_period(period.ending_later(1))
        assert grain.periods_of(period, earlier=1).start == expected_start(
            start - timedelta(1)
        )


def test_business_days_between_any_two_weekdays(spark):
    days = [date(2025, 12, 20) + timedelta(n) for n in range(25)]
    date_ranges = [(a, b) for a in days[:8] for b in days if a <= b]
    counts_df = create_local_df(spark, date_ranges, "a date, b date").select(
        "a", "b", count_business_days("a", "b")
    )
    for start, end, count in counts_df.collect():
        assert count == sum(start <= day <= end and day.weekday() < 5 for day in days)


def test_trailing_working_days_start_in_second_month(spark):
    holidays_df = create_local_df(spark, [(date(2025, 1, 1),)] * 2, "holiday_date date")
    calendar_df = build_calendar(
        spark, DateRange.parse("2025-01-01..2025-05-31"), holidays_df
    )
    counts = to_sorted_tuples(
        count_trailing_working_days(calendar_df, "is_working_day")
    )[:4]
    assert [(start.month, days) for start, days in counts] == [
        (2, 22),
        (3, 42),
        (4, 63),
        (5, 63),
    ]


def test_settings_json_round_trip():
    rules = TierRules(low_focus_share=0.8, trailing_rollup="sum")
    settings = Settings(
        DateRange.parse("2024-02-03..2024-09-10"), "sunday", (2, 8), rules
    )
    assert Settings.from_json(settings.to_json()) == settings
    assert Settings.from_json({}) == Settings()
    assert rules.low_focus_share == Decimal("0.8")


@pytest.mark.parametrize(
    "values",
    [
        {"calender": "2025-01-01..2025-12-31"},
        {"calendar": "2025-02-01..2025-01-31"},
        {"week_start": "someday"},
        {"trailing_weeks": [13, 4]},
        {"tiers": {"trailing_rollup": "mean"}},
        {"tiers": {"low_focus_share": "0.25"}},
        {"tiers": {"medium_focus_average": 0}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.from_json(values)
