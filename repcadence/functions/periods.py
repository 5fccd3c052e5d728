"""Date ranges and the time grains (day, week, month, quarter) that divide them into periods."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from repcadence.functions.numbers import column

ONE_DAY = timedelta(days=1)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_DEFAULT_ORIGIN = date(2001, 1, 1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"date range ends on {self.end}, before its start {self.start}"
            )

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range in the format ``2025-01-01..2025-03-31``."""
        start, end = text.split("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        return cls(month_start(day), month_start(day, 1) - ONE_DAY)

    @classmethod
    def months_before(cls, day: date, months: int) -> DateRange:
        """Return the ``months`` full months preceding the month of ``day``."""
        return cls(month_start(day, -months), month_start(day) - ONE_DAY)

    @classmethod
    def spanning(cls, ranges: Collection[DateRange]) -> DateRange:
        return cls(
            min(dates.start for dates in ranges), max(dates.end for dates in ranges)
        )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @property
    def whole_months(self) -> DateRange:
        """This range expanded to month boundaries."""
        return DateRange(month_start(self.start), DateRange.month_of(self.end).end)

    def starting_earlier(self, days: int) -> DateRange:
        return DateRange(self.start - timedelta(days=days), self.end)

    def ending_later(self, days: int) -> DateRange:
        return DateRange(self.start, self.end + timedelta(days=days))

    def overlap(self, other: DateRange) -> DateRange | None:
        """Return the intersection of the two ranges, or ``None`` if they are disjoint."""
        start = max(self.start, other.start)
        end = min(self.end, other.end)
        return DateRange(start, end) if start <= end else None

    def holds(self, date_col: str) -> Column:
        """Return a predicate that is true when ``date_col`` falls within this range."""
        return F.expr(
            f"`{date_col}` >= DATE '{self.start}' AND `{date_col}` <= DATE '{self.end}'"
        )


@dataclass(frozen=True)
class Grain:
    """A time grain whose periods are ``months`` or ``days`` long and indexed from ``origin``."""

    name: str
    column: str
    months: int = 0
    days: int = 0
    origin: date = _DEFAULT_ORIGIN

    def start(self, day: Column | str) -> Column:
        """Truncate ``day`` to the first day of its period."""
        if self.months:
            return F.trunc(day, self.name)
        if self.days == 1:
            return column(day)
        return F.date_sub(day, F.pmod(F.datediff(day, F.lit(self.origin)), self.days))

    def number(self, day: Column | str) -> Column:
        """Return the index of the period containing ``day``. Adjacent periods differ by one."""
        if self.months:
            elapsed = (
                (F.year(day) - self.origin.year) * 12 + F.month(day) - self.origin.month
            )
        else:
            elapsed = F.datediff(day, F.lit(self.origin))
        return F.floor(elapsed / (self.months or self.days)).cast("int")

    def first_day(self, period_index: Column | str) -> Column:
        """Return the first day of the period at ``period_index``."""
        if self.months:
            return F.add_months(F.lit(self.origin), column(period_index) * self.months)
        return F.date_add(F.lit(self.origin), column(period_index) * self.days)

    def starts(self, dates: DateRange) -> Column:
        """Return an array of the start dates of all periods that overlap ``dates``."""
        step = (
            f"INTERVAL {self.months} MONTHS"
            if self.months
            else f"INTERVAL {self.days} DAYS"
        )
        return F.sequence(
            F.lit(self.periods_of(dates).start), F.lit(dates.end), F.expr(step)
        )

    def touches(self, dates: DateRange) -> Column:
        """Return a predicate that is true when a row's period overlaps ``dates``."""
        return self.periods_of(dates).holds(self.column)

    def number_of(self, day: date) -> int:
        """Return the period index of a Python date; the scalar equivalent of ``number``."""
        if self.months:
            elapsed = (day.year - self.origin.year) * 12 + day.month - self.origin.month
            return elapsed // self.months
        return (day - self.origin).days // self.days

    def is_one_period(self, dates: DateRange) -> bool:
        return self.number_of(dates.start) == self.number_of(dates.end)

    def periods_of(self, dates: DateRange, earlier: int = 0) -> DateRange:
        """Expand ``dates`` to period boundaries, with a lookback of ``earlier`` periods."""

        def period_start(period_index: int) -> date:
            if self.months:
                return month_start(self.origin, period_index * self.months)
            return self.origin + timedelta(days=period_index * self.days)

        first_index = self.number_of(dates.start) - earlier
        last_index = self.number_of(dates.end)
        return DateRange(
            period_start(first_index), period_start(last_index + 1) - ONE_DAY
        )


def weekly_grain(weekday: str) -> Grain:
    """Return a weekly grain whose weeks start on ``weekday``, such as ``"sunday"``."""
    if weekday not in WEEKDAYS:
        raise ValueError(f"a week must start on one of {WEEKDAYS}, not {weekday!r}")
    origin = _DEFAULT_ORIGIN + timedelta(days=WEEKDAYS.index(weekday))
    return Grain("week", "week_start_date", days=7, origin=origin)


DAY = Grain("day", "activity_date", days=1)
WEEK = weekly_grain("monday")
MONTH = Grain("month", "month_start_date", months=1)
QUARTER = Grain("quarter", "quarter_start_date", months=3)


def is_business_day(day: Column | str) -> Column:
    return F.weekday(day) < 5


def count_business_days(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) from ``start`` to ``end``, inclusive."""
    days_from_monday = F.datediff(end, start) + F.weekday(start) + 1
    weekdays_from_monday = F.floor(days_from_monday / 7) * 5 + F.least(
        days_from_monday % 7, F.lit(5)
    )
    return (weekdays_from_monday - F.least(F.weekday(start), F.lit(5))).cast("int")
