"""Warehouse table definitions: schemas, keys, constraints and partitioning."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from repcadence.functions.periods import MONTH, Grain

# Values with a fixed meaning in the source systems.
HOUSE_ACCOUNT_ID = -3
OUTSIDE_SALES = "Outside Sales"
TRACT = "Tract/Production"

AMOUNT_TYPE = "decimal(12,2)"
FACT_AMOUNT_TYPE = "decimal(14,2)"
TOTAL_AMOUNT_TYPE = "decimal(18,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema, constraints and partitioning of a table.

    ``columns`` maps names to SQL types, in order. If ``month_of`` is set, the table is partitioned
    by the month of that date column. Every column not listed as ``optional`` is required.
    """

    namespace: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    month_of: str | None = None
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def extended(self, **columns: str) -> TableSpec:
        """Return a copy with additional optional columns. Existing columns are left unchanged."""
        added = {
            name: sql_type
            for name, sql_type in columns.items()
            if name not in self.columns
        }
        return replace(
            self, columns={**self.columns, **added}, optional=(*self.optional, *added)
        )


# This composite key identifies a series, the finest dimensional grain in the fact tables.
SERIES_KEY = (
    "rep_id",
    "home_branch_id",
    "operational_branch_id",
    "project_type_id",
    "customer_id",
)
REP_MONTH_KEY = ("rep_id", "month_start_date")
_SERIES_COLUMNS = dict.fromkeys(SERIES_KEY, "bigint")

BRANCHES = TableSpec(
    "dim",
    "dim_branch",
    {"branch_id": "bigint", "branch_name": "string", "region": "string"},
    key=("branch_id",),
    max_lengths={"branch_name": 100, "region": 50},
)
ROSTER = TableSpec(
    "dim",
    "dim_sales_rep",
    {
        "rep_id": "bigint",
        "rep_name": "string",
        "job_family_grouping": "string",
        "home_branch_id": "bigint",
        "hire_date": "date",
        "termination_date": "date",
    },
    key=("rep_id",),
    optional=("termination_date",),
    max_lengths={"rep_name": 100, "job_family_grouping": 50},
    parents={"home_branch_id": BRANCHES},
)
CUSTOMERS = TableSpec(
    "dim",
    "dim_customer_account",
    {"customer_id": "bigint", "customer_name": "string", "customer_segment": "string"},
    key=("customer_id",),
    max_lengths={"customer_name": 200, "customer_segment": 50},
)
PROJECT_TYPES = TableSpec(
    "dim",
    "dim_project_type",
    {"project_type_id": "bigint", "project_type": "string", "building_type": "string"},
    key=("project_type_id",),
    max_lengths={"project_type": 100, "building_type": 50},
)

QUOTE_VALUE_COLUMNS = {
    **_SERIES_COLUMNS,
    "issued_date": "date",
    "accepted_date": "date",
    "quote_amount": AMOUNT_TYPE,
    "quote_direct_margin": AMOUNT_TYPE,
}
QUOTES = TableSpec(
    "fact",
    "fact_quote_events",
    {"quote_id": "bigint", **QUOTE_VALUE_COLUMNS},
    key=("quote_id",),
    month_of="issued_date",
    optional=("accepted_date",),
    parents={"project_type_id": PROJECT_TYPES, "customer_id": CUSTOMERS},
)
BOOKED_LINES = TableSpec(
    "fact",
    "fact_booked_sales_lines",
    {
        "order_line_id": "bigint",
        **_SERIES_COLUMNS,
        "booked_date": "date",
        "revenue_amt": AMOUNT_TYPE,
        "cost_amt": AMOUNT_TYPE,
        "direct_margin_amt": AMOUNT_TYPE,
    },
    key=("order_line_id",),
    month_of="booked_date",
    parents={"project_type_id": PROJECT_TYPES, "customer_id": CUSTOMERS},
)
GOALS = TableSpec(
    "fact",
    "fact_rep_goals",
    {"rep_id": "bigint", "month_start_date": "date", "goal_amount": AMOUNT_TYPE},
    key=REP_MONTH_KEY,
)

DIMENSIONS = (BRANCHES, ROSTER, CUSTOMERS, PROJECT_TYPES)
SOURCE_TABLES = (*DIMENSIONS, QUOTES, BOOKED_LINES, GOALS)

# Booked lines as landed by the order system, including their entry timestamps.
BOOKED_LINES_WITH_ENTRY_TIMES = BOOKED_LINES.extended(entered_at="timestamp_ntz")
SOURCES_WITH_ENTRY_TIMES = (*DIMENSIONS, QUOTES, BOOKED_LINES_WITH_ENTRY_TIMES, GOALS)

QUOTE_CHANGES = TableSpec(
    "feed",
    "quote_changes",
    {
        "change_id": "bigint",
        "quote_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **QUOTE_VALUE_COLUMNS,
    },
    key=("change_id",),
)
ORDER_FILE_LINES = TableSpec(
    "feed",
    "booking_file_lines",
    {
        "file_line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    key=("file_line_id",),
)
HOLIDAYS = TableSpec(
    "dim", "dim_holiday", {"holiday_date": "date", "holiday_name": "string"}
)
ORG_UNITS = TableSpec(
    "dim",
    "dim_org_unit",
    {
        "unit_id": "bigint",
        "parent_unit_id": "bigint",
        "unit_name": "string",
        "unit_kind": "string",
        "branch_id": "bigint",
    },
    key=("unit_id",),
)
ACCESS_GRANTS = TableSpec(
    "dim",
    "access_grants",
    {"login_name": "string", "branch_id": "bigint", "unit_id": "bigint"},
)

# Additive metrics present at every fact grain.
METRIC_TYPES = {
    "issued_quote_count": "int",
    "issued_quote_dollars": FACT_AMOUNT_TYPE,
    "issued_quote_direct_margin": FACT_AMOUNT_TYPE,
    "accepted_quote_count": "int",
    "booked_sales_count": "int",
    "booked_sales_dollars": FACT_AMOUNT_TYPE,
    "booked_sales_direct_margin": FACT_AMOUNT_TYPE,
}
METRICS = tuple(METRIC_TYPES)
# Metrics used in period-over-period comparisons.
HEADLINE_METRICS = (
    "issued_quote_count",
    "issued_quote_dollars",
    "accepted_quote_count",
    "booked_sales_dollars",
)
TIER_COLUMNS = ("budget_tier", "three_month_booked_tier", "twelve_month_booked_tier")


class TrailingComparison(NamedTuple):
    """A column that sums ``metric`` over the preceding ``periods``, excluding the current one."""

    name: str
    metric: str
    periods: int


@dataclass(frozen=True)
class DenseLayout:
    """Grain and short and long trailing window lengths of a dense (gap-filled) fact table."""

    grain: Grain
    short: int
    long: int

    def __post_init__(self) -> None:
        if not 0 < self.short < self.long:
            raise ValueError(
                f"trailing lengths must rise from 1: {self.short}, {self.long}"
            )

    @property
    def comparisons(self) -> list[TrailingComparison]:
        """Prior-period and short-window sums of headline metrics, plus long-window bookings."""
        unit = self.grain.name

        def build_comparison(metric: str, periods: int) -> TrailingComparison:
            return TrailingComparison(f"{metric}_last{periods}{unit}s", metric, periods)

        return [
            *(
                TrailingComparison(f"{metric}_prior_{unit}", metric, 1)
                for metric in HEADLINE_METRICS
            ),
            *(build_comparison(metric, self.short) for metric in HEADLINE_METRICS),
            build_comparison("booked_sales_dollars", self.long),
        ]

    @property
    def figures(self) -> dict[str, str]:
        """Mapping from each additive column to its base metric."""
        return {metric: metric for metric in METRICS} | {
            c.name: c.metric for c in self.comparisons
        }

    def metrics_behind(self, columns: Collection[str]) -> list[str]:
        """Return the distinct base metrics needed to compute ``columns``."""
        return list(dict.fromkeys(self.figures[name] for name in columns))

    def comparisons_in(self, columns: Collection[str]) -> list[TrailingComparison]:
        return [
            comparison for comparison in self.comparisons if comparison.name in columns
        ]

    @property
    def table(self) -> TableSpec:
        metric_columns = {
            name: METRIC_TYPES[metric] for name, metric in self.figures.items()
        }
        return TableSpec(
            "fact",
            f"fact_sales_productivity_{self.grain.name}ly",
            {**_SERIES_COLUMNS, self.grain.column: "date", **metric_columns},
            key=(*SERIES_KEY, self.grain.column),
            month_of=self.grain.column,
        )


CALENDAR = TableSpec(
    "dim",
    "dim_date",
    {
        "date": "date",
        "day_of_week_num": "int",
        "is_business_day": "int",
        "week_start_date": "date",
        "month_start_date": "date",
        "month_end_date": "date",
        "year_month": "string",
        "sunday_week_start_date": "date",
        "is_working_day": "int",
    },
    key=("date",),
)
DAILY_FACT = TableSpec(
    "fact",
    "fact_sales_productivity_daily",
    {**_SERIES_COLUMNS, "activity_date": "date", **METRIC_TYPES},
    key=(*SERIES_KEY, "activity_date"),
    month_of="activity_date",
)
MONTHLY_LAYOUT = DenseLayout(MONTH, short=3, long=12)
UNTIERED_MONTHLY_FACT = MONTHLY_LAYOUT.table.extended(has_monthly_goal_flag="int")
MONTHLY_FACT = UNTIERED_MONTHLY_FACT.extended(
    termination_repress="int", **dict.fromkeys(TIER_COLUMNS, "string")
)
