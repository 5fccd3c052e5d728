"""Scheduled full refresh, plus jobs that run each step independently.

Each job overwrites a table and returns its stored contents. Fact tables are published with their
build settings as metadata, so downstream jobs and reports do not need them passed in again.
"""

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from repcadence.functions.periods import MONTH, DateRange, Grain
from repcadence.plans.activity import (
    daily_totals,
    estimate_event_bytes,
    get_partitioned_events,
)
from repcadence.plans.calendar import build_calendar
from repcadence.plans.dense import (
    dense_growth_factor,
    densify_series,
    assign_periods,
    aggregate_in_partitions,
)
from repcadence.plans.marks import (
    lineage_metadata,
    has_metadata,
    monthly_metadata,
    get_published_settings,
    source_metadata,
    weekly_metadata,
)
from repcadence.plans.rep_months import RepMonthStatusTable, new_status_version
from repcadence.plans.tiering import (
    finished_months,
    join_rep_status,
    build_untiered_status,
)
from repcadence.schemas import (
    BOOKED_LINES,
    CALENDAR,
    DAILY_FACT,
    GOALS,
    MONTHLY_FACT,
    MONTHLY_LAYOUT,
    QUOTES,
    ROSTER,
)
from repcadence.session import cached, estimate_input_bytes
from repcadence.settings import Settings, TierRules
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Markers, StoredTable, Warehouse

log = logging.getLogger(__name__)

STAGES = ("daily", "monthly")


def refresh_calendar(
    warehouse: Warehouse, dates: DateRange, holidays: DataFrame | None = None
) -> DataFrame:
    """Rebuild the date dimension."""
    table = warehouse.table(CALENDAR)
    table.replace(build_calendar(warehouse.spark, dates, holidays))
    return table.read()


def _build_daily_rows(sources: SourceTables, table: StoredTable) -> DataFrame:
    """Deduplicate events, aggregate them by day and bucket the result in a single shuffle."""
    return daily_totals(
        get_partitioned_events(sources, table.slices(estimate_event_bytes(sources)))
    )


def _aggregate_daily_fact(
    daily_table: StoredTable, table: StoredTable, grain: Grain, calendar: DateRange
) -> DataFrame:
    """Aggregate the daily fact to sparse totals, partitioned for the dense target ``table``."""
    daily_df = daily_table.read(calendar)
    partitioner = table.slices(
        estimate_input_bytes(daily_df), dense_growth_factor(grain, calendar)
    )
    return aggregate_in_partitions(
        partitioner.of(assign_periods(daily_df, grain, calendar)), grain, partitioner
    )


def refresh_daily(sources: SourceTables, warehouse: Warehouse) -> DataFrame:
    """Step 1: rebuild the daily fact from the quotes and booked lines."""
    sources.check_schemas(QUOTES, BOOKED_LINES)
    table = warehouse.table(DAILY_FACT)
    table.replace(_build_daily_rows(sources, table), source_metadata(sources))
    return table.read()


def refresh_monthly(
    sources: SourceTables,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    from_daily: bool = True,
) -> DataFrame:
    """Step 2: rebuild the untiered monthly fact from the stored daily fact.

    If the warehouse has no daily fact, pass ``from_daily=False`` to build from the source tables.
    """
    table = warehouse.table(MONTHLY_FACT)
    calendar = settings.calendar
    if from_daily:
        daily_table = warehouse.table(DAILY_FACT)
        totals = _aggregate_daily_fact(daily_table, table, MONTH, calendar)
        metadata = lineage_metadata(daily_table)
    else:
        partitioner = table.slices(
            estimate_event_bytes(sources), dense_growth_factor(MONTH, calendar)
        )
        events = assign_periods(
            get_partitioned_events(sources, partitioner), MONTH, calendar
        )
        totals = aggregate_in_partitions(events, MONTH, partitioner)
        metadata = source_metadata(sources)
    monthly_df = finished_months(
        totals, build_untiered_status(sources.goals(), calendar), calendar
    )
    table.replace(monthly_df, {**monthly_metadata(settings, tiered=False), **metadata})
    return table.read()


def refresh_tiers(
    sources: SourceTables, warehouse: Warehouse, rules: TierRules | None = None
) -> DataFrame:
    """Step 3: set flags and tiers on the stored monthly fact. Rerun after roster changes."""
    table = warehouse.table(MONTHLY_FACT)
    settings = get_published_settings(table)
    settings = replace(settings, tiers=rules or settings.tiers)
    monthly_df = table.read()
    status_version = new_status_version()
    status = RepMonthStatusTable(warehouse, sources, settings).replace(
        monthly_df, status_version
    )
    metadata = {
        **table.marks(),
        **monthly_metadata(settings, tiered=True),
        **status_version,
    }
    table.replace(join_rep_status(monthly_df, status), metadata)
    return table.read()


def refresh_weekly(warehouse: Warehouse, settings: Settings = Settings()) -> DataFrame:
    """Rebuild the weekly fact from the stored daily fact."""
    layout = settings.weekly_layout
    daily_table = warehouse.table(DAILY_FACT)
    table = warehouse.table(layout.table)
    metadata = weekly_metadata(settings, daily_table)
    totals = _aggregate_daily_fact(daily_table, table, layout.grain, settings.calendar)
    table.replace(densify_series(totals, layout, settings.calendar), metadata)
    return table.read()


def refresh(
    sources: SourceTables,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    run_id: str | None = None,
    stop_after: str = "monthly",
) -> DataFrame:
    """Rebuild the daily fact, then the tiered monthly fact, and return the last stage's table.

    Flags and tiers are applied before the monthly fact's single write, so readers never see an
    untiered intermediate state. Each stage is published with the run ID and settings, so reusing
    an interrupted run's ``run_id`` skips its completed stages.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}: {stop_after!r}")
    sources.check_schemas(QUOTES, BOOKED_LINES, GOALS, ROSTER)
    run_id = run_id or uuid.uuid4().hex
    run_metadata = {"run_id": run_id, "settings": settings.to_json()}
    input_metadata = source_metadata(sources)

    def needs_rebuild(table: StoredTable, upstream_metadata: Markers) -> bool:
        is_complete = has_metadata(table, {**run_metadata, **upstream_metadata})
        log.info(
            "run %s: %s %s",
            run_id,
            "keeping" if is_complete else "building",
            table.spec.name,
        )
        return not is_complete

    daily_table = warehouse.table(DAILY_FACT)
    if needs_rebuild(daily_table, {"entered_before": input_metadata["entered_before"]}):
        daily_table.replace(
            _build_daily_rows(sources, daily_table), {**run_metadata, **input_metadata}
        )
    if stop_after == "daily":
        return daily_table.read()

    monthly_table = warehouse.table(MONTHLY_FACT)
    if needs_rebuild(monthly_table, lineage_metadata(daily_table)):
        metadata = {
            **run_metadata,
            **lineage_metadata(daily_table),
            **monthly_metadata(settings, tiered=True),
        }
        calendar = settings.calendar
        status_version = new_status_version()
        status_table = RepMonthStatusTable(warehouse, sources, settings)
        totals = _aggregate_daily_fact(daily_table, monthly_table, MONTH, calendar)
        with cached(totals, eager=True):
            status = status_table.replace(
                status_table.bookings_of(totals), status_version
            )
            monthly_table.replace(
                finished_months(totals, status, calendar),
                {**metadata, **status_version},
            )
    return monthly_table.read()
