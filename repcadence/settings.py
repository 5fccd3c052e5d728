"""Configuration for the reporting calendar, weekly grain and tier thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date
from decimal import Decimal
from typing import Any

from repcadence.functions.periods import DateRange, Grain, weekly_grain
from repcadence.schemas import DenseLayout

TRAILING_ROLLUPS = ("max", "sum")


@dataclass(frozen=True)
class TierRules:
    """Thresholds for the budget tier and the two trailing tiers.

    Shares are fractions of the monthly goal and averages are dollars per month.
    ``trailing_rollup`` controls how bookings are aggregated for the trailing tiers: ``"max"`` uses
    the rep's largest single series, and ``"sum"`` uses the total across all of the rep's series.
    """

    new_hire_days: int = 180
    exceeding_share: Decimal = Decimal("1.00")
    low_focus_share: Decimal = Decimal("0.75")
    medium_focus_share: Decimal = Decimal("0.50")
    low_focus_average: Decimal = Decimal("30000")
    medium_focus_average: Decimal = Decimal("15000")
    trailing_rollup: str = "max"

    def __post_init__(self) -> None:
        for field in fields(self):
            if isinstance(field.default, Decimal):
                object.__setattr__(
                    self, field.name, Decimal(str(getattr(self, field.name)))
                )
        if self.trailing_rollup not in TRAILING_ROLLUPS:
            raise ValueError(
                f"trailing_rollup must be 'max' or 'sum': {self.trailing_rollup!r}"
            )
        if not self.medium_focus_share <= self.low_focus_share <= self.exceeding_share:
            raise ValueError("goal shares must rise from medium focus to exceeding")
        if not 0 < self.medium_focus_average <= self.low_focus_average:
            raise ValueError(
                "trailing averages must be positive and rise from medium to low focus"
            )


@dataclass(frozen=True)
class Settings:
    """All configuration that affects the contents of the fact tables."""

    calendar: DateRange = DateRange(date(2025, 1, 1), date(2026, 3, 31))
    week_start: str = "monday"
    trailing_weeks: tuple[int, int] = (4, 13)
    tiers: TierRules = TierRules()

    def __post_init__(self) -> None:
        """Validate the weekly layout up front to avoid failing partway through a refresh."""
        DenseLayout(weekly_grain(self.week_start), *self.trailing_weeks)

    @property
    def latest_month(self) -> DateRange:
        """The last month of the calendar, even if it has no activity."""
        return DateRange.month_of(self.calendar.end)

    @property
    def week(self) -> Grain:
        return weekly_grain(self.week_start)

    @property
    def weekly_layout(self) -> DenseLayout:
        return DenseLayout(self.week, *self.trailing_weeks)

    def to_json(self) -> dict[str, Any]:
        """Serialize to a JSON-compatible dict for settings files and fact table metadata."""
        tiers = {
            name: str(value) if isinstance(value, Decimal) else value
            for name, value in asdict(self.tiers).items()
        }
        return {
            "calendar": str(self.calendar),
            "week_start": self.week_start,
            "trailing_weeks": list(self.trailing_weeks),
            "tiers": tiers,
        }

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> Settings:
        """Deserialize the output of ``to_json``, using defaults for missing keys."""
        parsers = {
            "calendar": DateRange.parse,
            "week_start": str,
            "trailing_weeks": tuple,
            "tiers": lambda tiers: TierRules(**tiers),
        }
        if unknown_keys := sorted(set(values) - set(parsers)):
            raise ValueError(f"unknown settings: {unknown_keys}")
        return cls(**{name: parsers[name](value) for name, value in values.items()})
