"""Reporting interface to the star schema: facts at any granularity, plus the dimensions.

A report requests the measures, keys and dates it needs and runs unchanged on either model.
``StoredModel`` reads the published facts; ``LiveModel`` computes the same results from the raw
tables. All measures are additive, so the live model aggregates before filling gaps, and a report
by branch never builds the dense grid of all series.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repcadence.functions.periods import MONTH, DateRange, Grain
from repcadence.operators.joins import lookup_join, union_all
from repcadence.operators.timeseries import (
    densify,
    cross_join_periods,
    build_panel,
    period_snapshot,
    roll_up,
)
from repcadence.plans.activity import (
    EVENT_KINDS,
    get_events_in_range,
    has_event,
    event_kinds_for_metrics,
    get_other_active_keys,
)
from repcadence.plans.calendar import build_calendar
from repcadence.plans.dense import aggregate_by_period
from repcadence.plans.marks import (
    has_metadata,
    is_tiered,
    get_published_settings,
    weekly_metadata,
)
from repcadence.plans.tiering import (
    TRAILING_BOOKED_COLUMNS,
    aggregate_rep_months,
    build_tier_columns,
    with_goal_and_tenure,
    with_rep_status,
)
from repcadence.schemas import (
    DAILY_FACT,
    METRICS,
    MONTHLY_FACT,
    MONTHLY_LAYOUT,
    REP_MONTH_KEY,
    SERIES_KEY,
    TIER_COLUMNS,
    TrailingComparison,
    DenseLayout,
)
from repcadence.settings import Settings
from repcadence.sources.tables import ParquetFolder, SourceTables
from repcadence.sources.warehouse import StoredTable, Warehouse

_TIER_INPUT_COLUMNS = ("booked_sales_dollars", *TRAILING_BOOKED_COLUMNS)
_REP_TIER_COLUMNS = (
    *REP_MONTH_KEY,
    *_TIER_INPUT_COLUMNS,
    "goal_amount",
    "days_since_hire",
    *TIER_COLUMNS,
)
_BUDGET_TIER_COLUMNS = (
    *REP_MONTH_KEY,
    "booked_sales_dollars",
    "goal_amount",
    "budget_tier",
)


class SalesModel(ABC):
    """Query the facts within the reporting calendar; ``sources`` provides the other tables."""

    # Columns that identify each view when the model holds several at once, such as one per login.
    # They come first in every result, and reports that support scoping include them as group keys.
    scope: tuple[str, ...] = ()

    def __init__(self, sources: SourceTables, settings: Settings = Settings()):
        self.sources = sources
        self.settings = settings
        self.spark = sources.spark

    def activity(
        self,
        group_keys: Sequence[str],
        metrics: Sequence[str] = METRICS,
        grain: Grain = MONTH,
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Return sparse ``metrics`` totals by period and ``group_keys`` within ``date_range``.

        ``group_keys`` are series id columns. A group has a row only for periods with an event of a
        kind that contributes to one of the metrics. If ``metrics`` is empty, any event counts.
        """
        activity_df = self.dated_rows(
            group_keys, metrics, date_range, by_day=not grain.months
        )
        period = grain.start("activity_date").alias(grain.column)
        return roll_up(activity_df, [*self.scope, *group_keys, period], metrics)

    def totals(
        self,
        group_keys: Sequence[str],
        metrics: Sequence[str],
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Aggregate like ``activity``, treating all of ``date_range`` as a single period."""
        activity_df = self.dated_rows(group_keys, metrics, date_range, by_day=False)
        return roll_up(activity_df, [*self.scope, *group_keys], metrics)

    def monthly(
        self,
        group_keys: Sequence[str],
        measures: Sequence[str],
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Return the result of ``dense`` for the monthly fact."""
        return self.dense(MONTHLY_LAYOUT, group_keys, measures, date_range)

    def rep_panel(
        self,
        reps: DataFrame,
        metrics: Sequence[str],
        comparisons: Sequence[TrailingComparison] = (),
        grain: Grain = MONTH,
    ) -> DataFrame:
        """Return metrics for each row of ``reps`` in every period, even for reps with no events."""
        sparse_df = self.activity(["rep_id"], metrics, grain)
        return build_panel(
            reps, sparse_df, "rep_id", grain, self.settings.calendar, comparisons
        )

    def budget_tiers(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the ``rep_tiers`` rows with only the month's bookings, goal and budget tier."""
        return self.rep_tiers(date_range).select(*_BUDGET_TIER_COLUMNS)

    def calendar(self, holidays: DataFrame | None = None) -> DataFrame:
        """Return the date dimension, excluding ``holidays`` from its working days."""
        return build_calendar(self.spark, self.settings.calendar, holidays)

    def months(self) -> DataFrame:
        """Return the ``month_start_date`` of every month in the calendar."""
        single_row_df = self.spark.range(1, numPartitions=1).drop("id")
        return cross_join_periods(single_row_df, MONTH, self.settings.calendar)

    def outside_only(self, df: DataFrame) -> DataFrame:
        """The rows of outside-sales reps; the house account and unknown reps drop out."""
        return df.join(self.sources.outside_reps(), "rep_id", "left_semi")

    def rostered_series(
        self, measures: Sequence[str], date_range: DateRange | None = None
    ) -> DataFrame:
        """``monthly`` by series, possibly without the house account and unknown reps."""
        return self.monthly(SERIES_KEY, measures, date_range)

    def whole_books(self) -> SalesModel:
        """Return the model used to evaluate this model's reps, with their events at any branch."""
        return self

    def at_own_branches(self, reps: DataFrame) -> DataFrame:
        """Filter to reps whose ``home_branch_id`` is visible to this model (by default, all)."""
        return reps

    def ranked_company_wide(
        self, ranking_fn: Callable[[SalesModel], DataFrame]
    ) -> DataFrame:
        """Rank all reps company-wide and return the rows visible to this model."""
        return ranking_fn(self)

    @abstractmethod
    def dense(
        self,
        layout: DenseLayout,
        group_keys: Sequence[str],
        measures: Sequence[str],
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Aggregate a gap-filled fact's ``measures`` by period and its ``group_keys`` columns.

        Any group with an event in the calendar gets every period that overlaps ``date_range``.
        """

    @abstractmethod
    def rep_tiers(self, date_range: DateRange | None = None) -> DataFrame:
        """Return the three tiers and their inputs for each rostered, unrepressed rep and month."""

    @abstractmethod
    def key_rows(self, id_column: str) -> DataFrame:
        """Return a cheap id column for skew detection, where ids with many series are frequent."""

    @abstractmethod
    def dated_rows(
        self,
        group_keys: Sequence[str],
        metrics: Sequence[str],
        date_range: DateRange | None,
        by_day: bool,
    ) -> DataFrame:
        """Return activity rows to aggregate. Unless ``by_day`` is set, dates may be monthly."""


class LiveModel(SalesModel):
    """Computes results from the raw tables, for use before or without a refresh."""

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> LiveModel:
        """Create a model with default settings from a folder of Parquet source tables."""
        return cls(ParquetFolder(spark, folder))

    def dense(
        self,
        layout: DenseLayout,
        group_keys: Sequence[str],
        measures: Sequence[str],
        date_range: DateRange | None = None,
    ) -> DataFrame:
        if not set(group_keys) <= set(SERIES_KEY):
            return self._monthly_by_status(group_keys, measures, date_range)
        return self._dense(
            layout, group_keys, measures, date_range, lambda events: events
        )

    def rostered_series(
        self, measures: Sequence[str], date_range: DateRange | None = None
    ) -> DataFrame:
        def filter_to_roster(events: DataFrame) -> DataFrame:
            reps = self.sources.roster().select("rep_id")
            rep_ids = self.key_rows("rep_id")
            return lookup_join(
                events, reps, ["rep_id"], SERIES_KEY, "left_semi", key_rows=rep_ids
            )

        return self._dense(
            MONTHLY_LAYOUT, SERIES_KEY, measures, date_range, filter_to_roster
        )

    def _dense(
        self,
        layout: DenseLayout,
        group_keys: Sequence[str],
        measures: Sequence[str],
        date_range: DateRange | None,
        filter_events: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        grain = layout.grain
        calendar = self.settings.calendar
        output_range = grain.periods_of(date_range or calendar).overlap(calendar)
        if output_range is None:
            return self.dense(layout, group_keys, measures).where(F.lit(False))

        metrics = layout.metrics_behind(measures)
        comparisons = layout.comparisons_in(measures)
        lookback_periods = max(
            (comparison.periods for comparison in comparisons), default=0
        )
        input_range = grain.periods_of(output_range, earlier=lookback_periods).overlap(
            calendar
        )
        events = filter_events(
            self._events_of_all_groups(group_keys, metrics, input_range)
        )
        if grain.is_one_period(output_range):
            dense_df = period_snapshot(
                events, group_keys, grain, output_range.end, metrics, comparisons
            )
        else:
            sparse_df = aggregate_by_period(
                events, grain, input_range, group_keys, metrics
            )
            dense_df = densify(
                sparse_df, group_keys, grain, input_range, comparisons
            ).where(grain.touches(output_range))
        return dense_df.select(*group_keys, grain.column, *measures)

    def rep_tiers(self, date_range: DateRange | None = None) -> DataFrame:
        rules = self.settings.tiers
        totals = aggregate_rep_months(
            self.rostered_series(_TIER_INPUT_COLUMNS, date_range), rules
        )
        eligible_df = with_goal_and_tenure(totals, self.sources).where("is_tiered")
        return eligible_df.withColumns(build_tier_columns(rules)).select(
            *_REP_TIER_COLUMNS
        )

    def budget_tiers(self, date_range: DateRange | None = None) -> DataFrame:
        totals = self.monthly(["rep_id"], ["booked_sales_dollars"], date_range)
        eligible_df = with_goal_and_tenure(totals, self.sources).where("is_tiered")
        tier = build_tier_columns(self.settings.tiers)["budget_tier"]
        return eligible_df.withColumn("budget_tier", tier).select(*_BUDGET_TIER_COLUMNS)

    def key_rows(self, id_column: str) -> DataFrame:
        return self.sources.event_ids(id_column)

    def dated_rows(
        self,
        group_keys: Sequence[str],
        metrics: Sequence[str],
        date_range: DateRange | None,
        by_day: bool,
    ) -> DataFrame:
        calendar = self.settings.calendar
        kinds = event_kinds_for_metrics(metrics) or EVENT_KINDS
        events = get_events_in_range(
            self.sources, date_range or calendar, kinds, group_keys, metrics
        )
        return events.where(calendar.holds("activity_date"))

    def _events_of_all_groups(
        self, group_keys: Sequence[str], metrics: Sequence[str], input_range: DateRange
    ) -> DataFrame:
        """Return the events for ``metrics`` in ``input_range`` and placeholders for other groups."""
        kinds = event_kinds_for_metrics(metrics)
        calendar = self.settings.calendar
        event_dfs = (
            [get_events_in_range(self.sources, input_range, kinds, group_keys, metrics)]
            if kinds
            else []
        )
        placeholder_dfs = [
            keys_df.withColumn("activity_date", F.lit(input_range.end))
            for keys_df in get_other_active_keys(
                self.sources, calendar, kinds, input_range, group_keys
            )
        ]
        return union_all([*event_dfs, *placeholder_dfs])

    def _monthly_by_status(
        self,
        group_keys: Sequence[str],
        measures: Sequence[str],
        date_range: DateRange | None,
    ) -> DataFrame:
        """Aggregate by a flag or tier, which requires the full series grid that a refresh builds."""
        series_df = self.monthly(
            SERIES_KEY,
            list(dict.fromkeys([*measures, *_TIER_INPUT_COLUMNS])),
            date_range,
        )
        tiered_df = with_rep_status(
            series_df, self.sources, self.settings.tiers, self.key_rows("rep_id")
        )
        return roll_up(tiered_df, [*group_keys, MONTH.column], measures)


class StoredModel(SalesModel):
    """Reads a warehouse's published facts, using the settings they were built with.

    Dimensions and raw rows come from ``sources``, which defaults to the warehouse itself. Weekly
    queries fall back to the daily fact when the weekly fact is missing or stale.
    """

    def __init__(self, warehouse: Warehouse, sources: SourceTables | None = None):
        self.warehouse = warehouse
        self._daily = warehouse.table(DAILY_FACT)
        self._monthly = warehouse.table(MONTHLY_FACT)
        settings = get_published_settings(self._monthly)
        weekly_table = warehouse.table(settings.weekly_layout.table)
        if weekly_table.exists():
            weekly_settings = get_published_settings(weekly_table)
            settings = replace(
                settings,
                week_start=weekly_settings.week_start,
                trailing_weeks=weekly_settings.trailing_weeks,
            )
        super().__init__(sources or warehouse, settings)

    def current_fact(self, layout: DenseLayout) -> StoredTable | None:
        """Return the stored fact table for ``layout``, or ``None`` if it is missing or stale."""
        if layout == MONTHLY_LAYOUT:
            return self._monthly
        weekly_table = self.warehouse.table(layout.table)
        is_current = has_metadata(
            weekly_table, weekly_metadata(self.settings, self._daily)
        )
        return (
            weekly_table
            if is_current and layout == self.settings.weekly_layout
            else None
        )

    def dense(
        self,
        layout: DenseLayout,
        group_keys: Sequence[str],
        measures: Sequence[str],
        date_range: DateRange | None = None,
    ) -> DataFrame:
        grain = layout.grain
        calendar = self.settings.calendar
        output_range = grain.periods_of(date_range or calendar)
        if fact_table := self.current_fact(layout):
            dense_df = fact_table.read(output_range)
        else:
            metrics = layout.metrics_behind(measures)
            sparse_df = aggregate_by_period(
                self._daily.read(calendar), grain, calendar, group_keys, metrics
            )
            dense_df = densify(
                sparse_df, group_keys, grain, calendar, layout.comparisons_in(measures)
            )
        return roll_up(
            dense_df.where(grain.touches(output_range)),
            [*group_keys, grain.column],
            measures,
        )

    def rep_tiers(self, date_range: DateRange | None = None) -> DataFrame:
        if not is_tiered(self._monthly):
            raise ValueError("the stored monthly fact has not been tiered yet")
        tiered_df = self._monthly.read(date_range).where(F.isnotnull("budget_tier"))
        totals = aggregate_rep_months(
            tiered_df, self.settings.tiers, carry=TIER_COLUMNS
        )
        return with_goal_and_tenure(totals, self.sources).select(*_REP_TIER_COLUMNS)

    def key_rows(self, id_column: str) -> DataFrame:
        return self._monthly.read().select(id_column)

    def dated_rows(
        self,
        group_keys: Sequence[str],
        metrics: Sequence[str],
        date_range: DateRange | None,
        by_day: bool,
    ) -> DataFrame:
        calendar = self.settings.calendar
        kinds = event_kinds_for_metrics(metrics) or EVENT_KINDS
        if not by_day and (date_range is None or date_range == date_range.whole_months):
            monthly_df = self._monthly.read(date_range)
            return monthly_df.where(has_event(kinds)).withColumnRenamed(
                MONTH.column, "activity_date"
            )
        date_range = date_range or calendar
        in_range = date_range.holds("activity_date") & calendar.holds("activity_date")
        return self._daily.read(date_range).where(has_event(kinds) & in_range)
