"""Persisted rep-month status, which lets incremental updates skip a rep's unchanged series.

Alongside the flags and tiers on a rep's monthly rows, the table stores the summary metrics used to
compute them. Each metric is additive across series, so an update subtracts the old rows of the
changed series and adds the new ones. The maximum across series is not additive, but tiering only
checks whether any series reaches a threshold, so the summary counts the series that do.
"""

import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.periods import MONTH
from repcadence.operators.joins import filter_by_ids, union_all
from repcadence.operators.slicing import PARTITION_ID_COLUMN, include_partition_column
from repcadence.operators.timeseries import densify, roll_up, sum_aggregates
from repcadence.plans.dense import TOTALS_GROWTH_FACTOR
from repcadence.plans.marks import has_metadata
from repcadence.plans.tiering import (
    STATUS_COLUMNS,
    TRAILING_BOOKED_COLUMNS,
    TRAILING_TIERS,
    with_status,
)
from repcadence.schemas import (
    MONTHLY_FACT,
    MONTHLY_LAYOUT,
    REP_MONTH_KEY,
    SERIES_KEY,
    TOTAL_AMOUNT_TYPE,
    TableSpec,
)
from repcadence.session import estimate_input_bytes
from repcadence.settings import Settings
from repcadence.sources.tables import FilteredTables, SourceTables
from repcadence.sources.warehouse import Markers, StoredTable, Warehouse

_BOOKED_COLUMNS = ("booked_sales_dollars", *TRAILING_BOOKED_COLUMNS)
_FOCUS_LEVELS = ("low", "medium")
_SUMMARY_COLUMN_TYPES = {
    "fact_rows": "bigint",
    **dict.fromkeys(_BOOKED_COLUMNS, TOTAL_AMOUNT_TYPE),
    **{
        f"{level}_focus_series_last{months}months": "bigint"
        for _, months in TRAILING_TIERS.values()
        for level in _FOCUS_LEVELS
    },
}
REP_MONTH_STATUS = TableSpec(
    "fact",
    "fact_rep_month_status",
    {
        **{name: MONTHLY_FACT.columns[name] for name in REP_MONTH_KEY},
        **_SUMMARY_COLUMN_TYPES,
        **{name: MONTHLY_FACT.columns[name] for name in STATUS_COLUMNS},
    },
    key=REP_MONTH_KEY,
    month_of=MONTH.column,
)
_STATUS_VERSION_KEY = "rep_month_status"


def new_status_version() -> Markers:
    """Generate version metadata to publish on both the monthly fact and its status table."""
    return {_STATUS_VERSION_KEY: uuid.uuid4().hex}


def has_status_changed() -> Column:
    """Return whether a row's status differs from ``before``, or null if it had no prior status."""
    return F.col("before") != F.struct(*STATUS_COLUMNS)


@dataclass(frozen=True)
class RepMonthStatusTable:
    """Status table for a warehouse's tiered fact. ``sources`` provides the roster and goals."""

    warehouse: Warehouse
    sources: SourceTables
    settings: Settings

    @property
    def table(self) -> StoredTable:
        return self.warehouse.table(REP_MONTH_STATUS)

    def bookings_of(self, totals: DataFrame) -> DataFrame:
        """Densify sparse ``totals`` into monthly rows with only the metrics needed for tiering."""
        series_key = include_partition_column(totals, SERIES_KEY)
        bookings = totals.select(*series_key, MONTH.column, "booked_sales_dollars")
        comparisons = MONTHLY_LAYOUT.comparisons_in(TRAILING_BOOKED_COLUMNS)
        return densify(bookings, series_key, MONTH, self.settings.calendar, comparisons)

    def replace(self, monthly_df: DataFrame, status_version: Markers) -> DataFrame:
        """Rebuild the status table from all rows of a monthly fact that is about to be published.

        Summaries are aggregated, tiered and written in partitions keyed by rep. Contributions are
        pre-aggregated in their existing partitions to avoid skew from reps with many series.
        """
        input_bytes = estimate_input_bytes(
            monthly_df, self.sources.goals(), self.sources.roster()
        )
        partitioner = self.table.slices(input_bytes, TOTALS_GROWTH_FACTOR)
        partial_sums = roll_up(
            self._shares(monthly_df),
            include_partition_column(monthly_df, REP_MONTH_KEY),
            list(_SUMMARY_COLUMN_TYPES),
        )
        summaries = roll_up(
            partitioner.of(partial_sums),
            [*REP_MONTH_KEY, PARTITION_ID_COLUMN],
            list(_SUMMARY_COLUMN_TYPES),
        )
        self.table.replace(self._judged(summaries, self.sources), status_version)
        return self.table.read()

    def rejudged(self) -> DataFrame:
        """Recompute each status from the current roster and goals; ``before`` holds the old one."""
        stored_df = (
            self._current().read().withColumn("before", F.struct(*STATUS_COLUMNS))
        )
        return self._judged(stored_df, self.sources).withColumn(
            "is_changed", has_status_changed()
        )

    def revised(
        self, rep_ids: DataFrame, old_rows: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Recompute the status rows for ``rep_ids`` after ``new_rows`` replace ``old_rows``.

        ``before`` holds the previous status, and ``is_changed`` flags rows that must be rewritten.
        """
        stored_df = (
            self._current()
            .matching(rep_ids)
            .withColumn("before", F.struct(*STATUS_COLUMNS))
        )
        stored_df = stored_df.withColumn("old_book", F.struct(*_SUMMARY_COLUMN_TYPES))
        deltas = union_all([self._shares(old_rows, sign=-1), self._shares(new_rows)])
        combined_df = union_all(
            [stored_df, roll_up(deltas, REP_MONTH_KEY, list(_SUMMARY_COLUMN_TYPES))]
        )
        previous_values = (F.max(name).alias(name) for name in ("before", "old_book"))
        summaries = combined_df.groupBy(*REP_MONTH_KEY).agg(
            *sum_aggregates(combined_df, list(_SUMMARY_COLUMN_TYPES)), *previous_values
        )
        filtered_sources = FilteredTables(
            self.sources, lambda _, df: filter_by_ids(df, rep_ids)
        )
        is_changed = (
            ~F.equal_null("old_book", F.struct(*_SUMMARY_COLUMN_TYPES))
            | has_status_changed()
        )
        return (
            self._judged(summaries, filtered_sources)
            .withColumn("is_changed", is_changed)
            .drop("old_book")
        )

    def store(self, revised_df: DataFrame, status_version: Markers) -> None:
        """Upsert changed rows, deleting those of reps with no remaining series."""
        self.table.upsert(
            revised_df.where("is_changed"), F.col("fact_rows") == 0, status_version
        )

    def _current(self) -> StoredTable:
        """Return the table, rebuilt from the fact if an interrupted job left them out of sync."""
        fact = self.warehouse.table(MONTHLY_FACT)
        status_version = {_STATUS_VERSION_KEY: fact.marks().get(_STATUS_VERSION_KEY)}
        if not (
            status_version[_STATUS_VERSION_KEY]
            and has_metadata(self.table, status_version)
        ):
            summaries = roll_up(
                self._shares(fact.read()),
                [*REP_MONTH_KEY, *STATUS_COLUMNS],
                list(_SUMMARY_COLUMN_TYPES),
            )
            self.table.replace(summaries, status_version)
        return self.table

    def _thresholds(self, months: int) -> dict[str, Decimal]:
        """Map a trailing window's series-count columns to dollar thresholds, highest first."""
        rules = self.settings.tiers
        averages = zip(
            _FOCUS_LEVELS, (rules.low_focus_average, rules.medium_focus_average)
        )
        return {
            f"{level}_focus_series_last{months}months": average * months
            for level, average in averages
        }

    def _shares(self, monthly_df: DataFrame, sign: int = 1) -> DataFrame:
        """Compute each monthly row's signed contribution to its rep-month summary."""
        threshold_flags = {
            name: (F.col(metric) >= threshold).cast("long")
            for metric, months in TRAILING_TIERS.values()
            for name, threshold in self._thresholds(months).items()
        }
        contributions = {
            "fact_rows": F.lit(1),
            **{name: F.col(name) for name in _BOOKED_COLUMNS},
            **threshold_flags,
        }
        return monthly_df.withColumns(
            contributions
            if sign > 0
            else {name: -value for name, value in contributions.items()}
        )

    def _judged(self, summaries: DataFrame, sources: SourceTables) -> DataFrame:
        """Compute status, using the highest threshold reached as a proxy for the series maximum."""

        def build_tier_metric(metric: str, months: int) -> Column:
            if self.settings.tiers.trailing_rollup == "sum":
                return F.col(metric)
            thresholds_met = (
                F.when(F.col(name) > 0, threshold)
                for name, threshold in self._thresholds(months).items()
            )
            return F.coalesce(*thresholds_met, F.lit(0))

        tier_metrics = {
            f"judged_{name}": build_tier_metric(name, months)
            for name, months in TRAILING_TIERS.values()
        }
        status = with_status(
            summaries.withColumns(tier_metrics), sources, self.settings.tiers, "judged_"
        )
        return status.select(*dict.fromkeys([*summaries.columns, *STATUS_COLUMNS]))
