"""Measure definitions: formulas over aggregates, evaluated separately for each report cell.

Measures compose with ``+``, ``-``, ``*`` and ``/``, so a ratio is always a ratio of sums::

    average_quote = total("issued_quote_dollars") / total("issued_quote_count")
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from repcadence.functions.numbers import ratio
from repcadence.schemas import METRICS

# Source tables available to measures.
DAILY = "daily"
WEEKLY = "weekly"
MONTHLY = "monthly"
DATES = "dates"
# Events on exactly the selected days, read from the coarsest fact that can resolve those days.
SELECTED = "selected"


class Aggregate(NamedTuple):
    """A sum or distinct count of one table column, computed per group."""

    table: str
    column: str
    distinct: bool = False

    @property
    def name(self) -> str:
        return f"{'distinct' if self.distinct else 'sum'}_{self.table}_{self.column}"


@dataclass(frozen=True)
class Measure:
    """A ``formula`` over the output columns of its ``aggregates``. Null means a blank cell."""

    aggregates: frozenset[Aggregate]
    formula: Callable[[], Column]

    def __add__(self, other: Operand) -> Measure:
        return combine(operator.add, self, other)

    def __sub__(self, other: Operand) -> Measure:
        return combine(operator.sub, self, other)

    def __mul__(self, other: Operand) -> Measure:
        return combine(operator.mul, self, other)

    def __truediv__(self, other: Operand) -> Measure:
        """Divide without rounding, returning null when the divisor is zero or null."""
        return combine(ratio, self, other)

    def or_else(self, fallback: Operand) -> Measure:
        return combine(F.coalesce, self, fallback)

    def for_single(self, period: str) -> Measure:
        """Return null unless the group's selected days fall in exactly one calendar ``period``."""
        return combine(
            lambda value, n: F.when(n == 1, value), self, distinct(period, DATES)
        )


Operand = Measure | int | float


def combine(function: Callable[..., Column], *operands: Operand) -> Measure:
    """Build a measure by applying a column function to measures and constants."""
    measures = [operand for operand in operands if isinstance(operand, Measure)]

    def formula() -> Column:
        return function(
            *(o.formula() if isinstance(o, Measure) else F.lit(o) for o in operands)
        )

    return Measure(
        frozenset().union(*(measure.aggregates for measure in measures)), formula
    )


def _measure_from_aggregate(aggregate: Aggregate) -> Measure:
    return Measure(frozenset([aggregate]), lambda: F.col(aggregate.name))


def total(column: str, table: str | None = None) -> Measure:
    """Sum a metric over the selected days, or any column of the given ``table``.

    In the weekly and monthly facts, a period is included in full if any of its days is selected.
    """
    return _measure_from_aggregate(
        Aggregate(table or (SELECTED if column in METRICS else MONTHLY), column)
    )


def distinct(column: str, table: str = MONTHLY) -> Measure:
    """Return the exact distinct count of a column, counting null as a value."""
    return _measure_from_aggregate(Aggregate(table, column, distinct=True))


def switch(attribute: str, cases: Mapping[str, Measure]) -> Measure:
    """Select a measure by the value of a grouping column, returning null if no case matches."""

    def select_case(*values: Column) -> Column:
        return F.coalesce(
            *(F.when(F.col(attribute) == k, v) for k, v in zip(cases, values))
        )

    return combine(select_case, *cases.values())


WORKING_DAYS = combine(lambda days: days.cast("int"), total("is_working_day", DATES))
REP_COUNT = distinct("rep_id")

BOOKED = total("booked_sales_dollars", MONTHLY).for_single("month_start_date")
BOOKED_PRIOR_MONTH = total("booked_sales_dollars_prior_month").for_single(
    "month_start_date"
)
BOOKED_VS_PRIOR_MONTH = (BOOKED - BOOKED_PRIOR_MONTH) / BOOKED_PRIOR_MONTH
BOOKED_LAST_3_MONTHS = total("booked_sales_dollars_last3months").for_single(
    "month_start_date"
)
BOOKED_LAST_3_MONTHS_AVERAGE = BOOKED_LAST_3_MONTHS / 3
BOOKED_IN_WEEK = total("booked_sales_dollars", WEEKLY).for_single("week_start_date")
WORKING_DAYS_OF_WEEK = total("working_days_of_week", DATES) / distinct("date", DATES)
BOOKED_WEEKLY_PER_DAY = BOOKED_IN_WEEK / WORKING_DAYS_OF_WEEK

CLOSED_RATE = (total("accepted_quote_count") / total("issued_quote_count")).or_else(0)
DIRECT_MARGIN = total("booked_sales_direct_margin")
DIRECT_MARGIN_RATE = (DIRECT_MARGIN / total("booked_sales_dollars")).or_else(0)
AVERAGE_QUOTE = total("issued_quote_dollars") / total("issued_quote_count")
QUOTES_PER_REP_PER_DAY = (
    total("issued_quote_count") / (REP_COUNT * WORKING_DAYS)
).or_else(0)

# Shared by all scorecard pages. Each date selection must be named after its origin page.
DRILL_THROUGH_BOOKED = switch(
    "selection",
    {
        "Monthly": BOOKED,
        "Quarterly": BOOKED_LAST_3_MONTHS_AVERAGE,
        "Weekly": BOOKED_WEEKLY_PER_DAY,
    },
)

NAMED_MEASURES = {
    **{metric: total(metric) for metric in METRICS},
    "average_quote": AVERAGE_QUOTE,
    "booked": BOOKED,
    "booked_prior_month": BOOKED_PRIOR_MONTH,
    "booked_vs_prior_month": BOOKED_VS_PRIOR_MONTH,
    "booked_last3months": BOOKED_LAST_3_MONTHS,
    "booked_last3months_avg": BOOKED_LAST_3_MONTHS_AVERAGE,
    "booked_weekly_per_day": BOOKED_WEEKLY_PER_DAY,
    "closed_rate": CLOSED_RATE,
    "direct_margin_rate": DIRECT_MARGIN_RATE,
    "drill_through_booked": DRILL_THROUGH_BOOKED,
    "quotes_per_rep_per_day": QUOTES_PER_REP_PER_DAY,
    "rep_count": REP_COUNT,
    "working_days": WORKING_DAYS,
}
