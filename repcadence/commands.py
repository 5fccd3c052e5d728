"""CLI command handlers. Each handler's docstring is used as its help text."""

import argparse
import inspect
import json
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from repcadence.catalogue import AUDITS, QUERIES, REPORTS
from repcadence.functions.periods import month_start
from repcadence.learning import quote_acceptance, rep_models, scoring, segments
from repcadence.measures.evaluation import evaluate
from repcadence.model import StoredModel
from repcadence.plans import (
    corrections,
    end_to_end,
    incremental,
    loading,
    month_end,
    publishing,
    staffing,
)
from repcadence.plans import refresh as refreshing
from repcadence.quality.reconciliation import reconcile_warehouse
from repcadence.reports.access import build_login_filter
from repcadence.reports.entitlement import EntitledModel, publish_entitled_reports
from repcadence.schemas import (
    BOOKED_LINES,
    GOALS,
    HOLIDAYS,
    ORDER_FILE_LINES,
    QUOTE_CHANGES,
    QUOTES,
    SOURCE_TABLES,
    SOURCES_WITH_ENTRY_TIMES,
    TableSpec,
)
from repcadence.session import build_session
from repcadence.settings import Settings
from repcadence.sources.csv_files import CsvFolder
from repcadence.sources.tables import ParquetFolder, SourceTables, TablesAsOf
from repcadence.sources.warehouse import Warehouse
from repcadence.streaming import bookings, facts, quoting
from repcadence.streaming.runtime import AVAILABLE_NOW_TRIGGER, read_landing_stream

MODELS = (*scoring.PREDICTORS, "rep_segments")
STREAMS = (
    "facts",
    "quote_changes",
    "rolling_quotes",
    "order_files",
    "goals",
    "unbooked",
)


class Options(argparse.Namespace):
    """Parsed CLI arguments, with lazy access to the session, warehouse, sources and settings."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse, self.catalog)

    @cached_property
    def tables(self) -> SourceTables:
        if self.csv:
            return CsvFolder(self.spark, self.csv)
        return ParquetFolder(self.spark, self.sources) if self.sources else self.store

    @property
    def tables_as_of(self) -> SourceTables:
        return (
            TablesAsOf(self.tables, self.entered_before)
            if self.entered_before
            else self.tables
        )

    @cached_property
    def given_settings(self) -> Settings | None:
        if self.settings_file is None:
            return None
        return Settings.from_json(json.loads(self.settings_file.read_text()))

    @property
    def settings(self) -> Settings:
        return self.given_settings or Settings()

    def feed(self, path: str | None, spec: TableSpec) -> DataFrame | None:
        return self.spark.read.schema(spec.ddl).parquet(path) if path else None

    @property
    def corrections(self) -> tuple[DataFrame | None, DataFrame | None]:
        change_log_df = self.feed(self.quote_changes, QUOTE_CHANGES)
        return change_log_df, self.feed(self.order_lines, ORDER_FILE_LINES)


def queries(options: Options) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(options: Options) -> DataFrame:
    """Run a built-in query on a directory of Parquet source tables."""
    return QUERIES[options.name](options.spark, options.folder)


def build(options: Options) -> DataFrame:
    """Load and audit a directory of CSV files, then write the fact tables and headline reports."""
    return end_to_end.build_warehouse(options.folder, options.store, options.settings)


def create(options: Options) -> DataFrame:
    """Initialize a warehouse from scratch, with source tables loaded and both fact tables empty."""
    loading.create_warehouse(options.tables, options.store)
    return loading.load_totals(options.store)


def load(options: Options) -> DataFrame:
    """Overwrite the warehouse's source tables."""
    specs = SOURCES_WITH_ENTRY_TIMES if options.entry_times else SOURCE_TABLES
    if options.enforce:
        loading.load_with_constraints(options.tables, options.store, specs)
        return loading.load_outcomes(options.store)
    loading.load_sources(options.tables, options.store, specs)
    return loading.load_totals(options.store)


def audit(options: Options) -> DataFrame:
    """Audit the source tables and save the results."""
    return options.store.save_result(
        "audit", options.name, AUDITS[options.name](options.tables)
    )


def refresh(options: Options) -> None:
    """Rebuild the daily and final monthly fact tables."""
    refreshing.refresh(
        options.tables_as_of, options.store, options.settings, options.run_id
    )
    if options.weekly:
        refreshing.refresh_weekly(options.store, options.settings)


def reconcile(options: Options) -> DataFrame:
    """Reconcile the fact tables against the raw tables, and fail on a mismatch."""
    return reconcile_warehouse(options.tables, options.store)


def retier(options: Options) -> None:
    """Recompute the monthly fact's repression flags and tiers after roster or threshold changes."""
    rules = options.given_settings.tiers if options.given_settings else None
    refreshing.refresh_tiers(options.tables, options.store, rules)


def update_roster(options: Options) -> DataFrame:
    """Load the source roster and goals, and list the reps whose flags or tiers changed."""
    roster_df = options.tables.roster()
    goals_df = options.tables.delivered(GOALS)
    return staffing.update_roster_and_goals(options.store, roster_df, goals_df)


def fold_bookings(options: Options) -> DataFrame:
    """Merge unprocessed booked lines entered after the fact tables' cutoff."""
    return incremental.fold_new_bookings(options.tables_as_of, options.store)


def roll_forward(options: Options) -> DataFrame:
    """Process newly loaded data and extend the fact tables' calendar."""
    return incremental.roll_forward(options.tables, options.store, options.end)


def correct(options: Options) -> None:
    """Apply a quote change log, order files or both to the stored source and fact tables."""
    corrections.apply_corrections(options.store, *options.corrections)


def close_month(options: Options) -> DataFrame:
    """Ingest new rows, extend the calendar, apply corrections and reconcile all three facts."""
    paths = {QUOTES: options.new_quotes, BOOKED_LINES: options.new_lines}
    new_batches = {
        spec: options.feed(path, spec) for spec, path in paths.items() if path
    }
    return month_end.close_month(
        options.store, options.end, new_batches, *options.corrections
    )


def report(options: Options) -> DataFrame:
    """Run a report against the stored fact tables."""
    model = StoredModel(options.store, options.tables)
    report_fn = REPORTS[options.name]
    if options.login is None:
        return report_fn(model)
    return EntitledModel(model, options.login).answer(report_fn)


def publish(options: Options) -> None:
    """Publish the headline reports and coaching list, filtered by each login's entitlements."""
    publish_entitled_reports(StoredModel(options.store, options.tables), options.login)


def publish_star(options: Options) -> DataFrame:
    """Publish the star schema (facts, calendar and completed dimensions) for BI tools."""
    star_warehouse = Warehouse(options.spark, options.destination, options.catalog)
    holidays_df = options.feed(options.holidays, HOLIDAYS)
    publishing.publish_star_schema(
        options.store, star_warehouse, options.tables, holidays_df
    )
    return publishing.compute_member_totals(star_warehouse)


def measure(options: Options) -> DataFrame:
    """Evaluate named measures over the stored fact tables."""
    filters = defaultdict(list)
    for attribute, value in options.where:
        filters[attribute].append(value)
    if options.login is not None:
        login_filter = build_login_filter(options.tables, options.login)
        if overlap := sorted(login_filter.keys() & filters.keys()):
            raise ValueError(f"--login already filters {overlap}")
        filters |= login_filter
    model = StoredModel(options.store, options.tables)
    return evaluate(model, options.names, options.by, filters, options.dates)


def train(options: Options) -> DataFrame:
    """Train a model, publish it to the warehouse and score the holdout set."""
    tables = options.tables
    store = options.store
    settings = options.settings
    holdout_start = options.held_out_from or month_start(settings.calendar.end, -2)
    match options.model:
        case "goal_miss":
            return rep_models.train_goal_miss(tables, store, holdout_start, settings)
        case "booking_forecast":
            return rep_models.train_booking_forecast(
                tables, store, holdout_start, settings
            )
        case "departure_risk":
            return rep_models.train_departure_risk(
                tables, store, holdout_start, settings
            )
        case "quote_acceptance":
            holdout_range = quote_acceptance.get_settled_date_range(
                holdout_start, settings
            )
            return quote_acceptance.train_quote_acceptance(
                tables, store, holdout_range, settings
            )
        case _:
            return segments.fit_segments(
                segments.build_segment_features(tables, settings), store
            )


def score(options: Options) -> DataFrame:
    """Score the records in a date range with a published model."""
    return scoring.score(
        options.model, options.tables, options.store, options.dates, options.settings
    )


def stream(options: Options) -> None:
    """Run a streaming job on the Parquet files that land in <landing>/<table name>/."""
    tables = options.tables
    store = options.store
    settings = options.settings
    event_specs = [QUOTES, BOOKED_LINES]
    job, specs, job_args = {
        "facts": (
            facts.maintain_facts,
            event_specs,
            [tables, store, options.given_settings],
        ),
        "quote_changes": (
            quoting.follow_quote_changes,
            [QUOTE_CHANGES],
            [store, settings],
        ),
        "rolling_quotes": (
            quoting.maintain_rolling_quotes,
            [QUOTES],
            [tables, store, settings],
        ),
        "order_files": (bookings.load_order_files, [ORDER_FILE_LINES], [store]),
        "goals": (
            bookings.track_goal_attainment,
            [BOOKED_LINES],
            [tables, store, settings],
        ),
        "unbooked": (
            bookings.watch_unbooked_acceptances,
            event_specs,
            [store, settings],
        ),
    }[options.job]
    streams = [
        read_landing_stream(options.spark, f"{options.landing}/{s.name}", s)
        for s in specs
    ]
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    job(*streams, *job_args, trigger=trigger).awaitTermination()


def status(options: Options) -> None:
    """List the stored tables with their current version and job metadata."""
    for table in options.store.stored_tables():
        version = table.version()
        print(f"{table.spec.full_name}\tv{version.number}\t{json.dumps(version.marks)}")


def compact(options: Options) -> None:
    """Compact a stored table's files and rebucket it for its current size."""
    options.store.stored_table(*options.table.split(".", 1)).compact()


def superseded(options: Options) -> None:
    """List data directories that no current table references, for a retention job to delete."""
    for table in options.store.stored_tables():
        for folder in table.superseded_folders():
            print(folder)
