"""Convert quotes and booked lines to events, and aggregate the events into the sparse daily fact.

The two sources have no common key and are never joined. Each row becomes one or two dated events
with zero in the metrics of the other event kinds, so a single aggregation combines them all.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.periods import DateRange
from repcadence.operators.conform import cast_to_declared_types
from repcadence.operators.joins import any_of, union_all
from repcadence.operators.slicing import (
    PARTITION_ID_COLUMN,
    Slices,
    exceeds_single_task_size,
    estimate_partition_count,
    include_partition_column,
)
from repcadence.operators.timeseries import sum_aggregates
from repcadence.schemas import (
    AMOUNT_TYPE,
    BOOKED_LINES,
    DAILY_FACT,
    METRIC_TYPES,
    METRICS,
    QUOTES,
    SERIES_KEY,
    TableSpec,
)
from repcadence.session import estimate_input_bytes
from repcadence.sources.tables import Repartitioner, SourceTables


@dataclass(frozen=True, eq=False)
class EventKind:
    """Defines how a source row contributes to the metrics for one kind of event.

    ``amounts`` maps metrics to the source columns they sum. If ``needs_date`` is set, a row with a
    null date produces no event; otherwise it produces an event with a null date.
    """

    table: TableSpec
    date: str
    count: str
    amounts: Mapping[str, str]
    needs_date: bool = False

    def record(self, metrics: Sequence[str], condition: str = "true") -> Column:
        """Build a row's event struct. ``happened`` is true only if the row meets ``condition``."""

        def get_metric_sql(metric: str) -> str:
            if METRIC_TYPES[metric] == "int":
                return "1" if metric == self.count else "0"
            return self.amounts.get(metric, f"CAST(0 AS {AMOUNT_TYPE})")

        fields = {
            "happened": (
                f"{condition} AND {self.date} IS NOT NULL"
                if self.needs_date
                else condition
            ),
            "activity_date": self.date,
            **{metric: get_metric_sql(metric) for metric in metrics},
        }
        return F.expr(
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
        )


ISSUE_EVENT = EventKind(
    QUOTES,
    "issued_date",
    "issued_quote_count",
    {
        "issued_quote_dollars": "quote_amount",
        "issued_quote_direct_margin": "quote_direct_margin",
    },
)
ACCEPTANCE_EVENT = EventKind(
    QUOTES, "accepted_date", "accepted_quote_count", {}, needs_date=True
)
BOOKING_EVENT = EventKind(
    BOOKED_LINES,
    "booked_date",
    "booked_sales_count",
    {
        "booked_sales_dollars": "revenue_amt",
        "booked_sales_direct_margin": "direct_margin_amt",
    },
)
EVENT_KINDS = (ISSUE_EVENT, ACCEPTANCE_EVENT, BOOKING_EVENT)
EVENT_KINDS_BY_TABLE = {
    QUOTES: (ISSUE_EVENT, ACCEPTANCE_EVENT),
    BOOKED_LINES: (BOOKING_EVENT,),
}
_EVENT_SOURCE_COLUMNS = {
    QUOTES: tuple(QUOTES.columns),
    BOOKED_LINES: (*SERIES_KEY, BOOKING_EVENT.date, *BOOKING_EVENT.amounts.values()),
}


def event_kinds_for_metrics(metrics: Sequence[str]) -> list[EventKind]:
    """Return the event kinds that contribute to any of ``metrics``."""
    return [kind for kind in EVENT_KINDS if {kind.count, *kind.amounts} & set(metrics)]


def has_event(kinds: Sequence[EventKind] = EVENT_KINDS) -> Column:
    """Return a predicate matching fact rows with at least one event of the given kinds."""
    return any_of(F.col(kind.count) > 0 for kind in kinds)


def extract_events(
    source_df: DataFrame,
    kinds: Sequence[EventKind],
    keys: Sequence[str] = SERIES_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Extract one source's events, with columns ``keys``, ``activity_date`` and ``metrics``."""
    event_columns = F.inline(F.array(*(kind.record(metrics) for kind in kinds)))
    return source_df.select(*keys, event_columns).where("happened").drop("happened")


def extract_all_events(quotes_df: DataFrame, booked_lines_df: DataFrame) -> DataFrame:
    """Return the union of all quote and booking events."""
    quote_events_df = extract_events(quotes_df, EVENT_KINDS_BY_TABLE[QUOTES])
    return quote_events_df.unionByName(
        extract_events(booked_lines_df, EVENT_KINDS_BY_TABLE[BOOKED_LINES])
    )


def estimate_event_bytes(sources: SourceTables) -> int | None:
    """Estimate the stored size of the quotes and booked lines, or return ``None`` if unknown."""
    return estimate_input_bytes(*map(sources.delivered, EVENT_KINDS_BY_TABLE))


def get_partitioned_events(sources: SourceTables, partitioner: Slices) -> DataFrame:
    """Return rows partitioned by ``partitioner`` that count every source event exactly once.

    These are the individual events, unless a hot series would skew its partition. In that case the
    source rows are first distributed evenly, so that deduplication and daily pre-aggregation run
    in evenly sized tasks.
    """

    def repartition_rows(df: DataFrame) -> DataFrame:
        if PARTITION_ID_COLUMN in (by_series_df := partitioner.if_even(df)).columns:
            return by_series_df
        row_partitioner = Slices.by(df.columns, partitioner.count)
        return (
            row_partitioner.thinned(df, DataFrame.distinct)
            if sources.has_copies
            else row_partitioner.of(df)
        )

    event_structs = (
        kind.record(METRICS, f"source = {source_index}")
        for source_index, table in enumerate(_EVENT_SOURCE_COLUMNS)
        for kind in EVENT_KINDS_BY_TABLE[table]
    )
    source_df = sources.stacked(_EVENT_SOURCE_COLUMNS, repartition_rows)
    events = source_df.select(
        *include_partition_column(source_df, SERIES_KEY),
        F.inline(F.array(*event_structs)),
    )
    events = events.where("happened").drop("happened")
    return (
        events
        if Slices.behind(events) == partitioner
        else partitioner.of(_aggregate_by_day(events))
    )


def _has_event_in_range(kinds: Sequence[EventKind], date_range: DateRange) -> Column:
    return any_of(date_range.holds(kind.date) for kind in kinds)


def _get_dedup_partitioner(
    sources: SourceTables, table: TableSpec
) -> Repartitioner | None:
    """Return a repartitioner for large tables, since deduplication keeps every row in memory."""
    if not (
        sources.has_copies
        and exceeds_single_task_size(
            size_bytes := estimate_input_bytes(sources.delivered(table))
        )
    ):
        return None
    return Slices(
        f"xxhash64({', '.join(table.key)})",
        estimate_partition_count(sources.spark, size_bytes),
    ).if_even


def get_events_in_range(
    sources: SourceTables,
    date_range: DateRange,
    kinds: Sequence[EventKind] = EVENT_KINDS,
    keys: Sequence[str] = SERIES_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return events of the given kinds within ``date_range``, reading only the source data needed.

    With no metrics, the events only identify active keys. Duplicates are then harmless, so the
    deduplication shuffle is skipped.
    """

    def read_table_events(table: TableSpec) -> DataFrame:
        table_kinds = [kind for kind in EVENT_KINDS_BY_TABLE[table] if kind in kinds]
        amount_columns = [
            kind.amounts[m]
            for kind in table_kinds
            for m in metrics
            if m in kind.amounts
        ]
        columns = [*keys, *(kind.date for kind in table_kinds), *amount_columns]
        if metrics:
            source_df = sources.once(
                table, *columns, gather=_get_dedup_partitioner(sources, table)
            )
        else:
            source_df = sources.delivered(table)
        return extract_events(
            source_df.where(_has_event_in_range(table_kinds, date_range)),
            table_kinds,
            keys,
            metrics,
        )

    tables = dict.fromkeys(kind.table for kind in kinds)
    return union_all(map(read_table_events, tables)).where(
        date_range.holds("activity_date")
    )


def get_other_active_keys(
    sources: SourceTables,
    calendar: DateRange,
    kinds: Sequence[EventKind],
    date_range: DateRange,
    keys: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield ``keys`` of rows with an event in the calendar but none of ``kinds`` in ``date_range``.

    These are the source rows that ``get_events_in_range`` excludes. They are not deduplicated, so
    no shuffle is needed.
    """
    for table, table_kinds in EVENT_KINDS_BY_TABLE.items():
        selected_kinds = tuple(kind for kind in table_kinds if kind in kinds)
        if selected_kinds != table_kinds or date_range != calendar:
            is_excluded = ~_has_event_in_range(selected_kinds, date_range).eqNullSafe(
                True
            )
            excluded_df = sources.delivered(table).where(
                _has_event_in_range(table_kinds, calendar) & is_excluded
            )
            yield excluded_df.select(*keys)


def _aggregate_by_day(events: DataFrame) -> DataFrame:
    grouped = events.groupBy(*include_partition_column(events, DAILY_FACT.key))
    return grouped.agg(*sum_aggregates(events, METRICS, keep_nulls=True))


def daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate events into one daily fact row per series and date.

    A money column is null only if all of the row's events are of the kind that populates it and
    have a null amount.
    """
    return cast_to_declared_types(_aggregate_by_day(events), DAILY_FACT)


def build_daily_fact(sources: SourceTables) -> DataFrame:
    """Build the daily fact for all dates, including null dates."""
    booked_lines_df = sources.booked_lines(*_EVENT_SOURCE_COLUMNS[BOOKED_LINES])
    return daily_totals(extract_all_events(sources.quotes(), booked_lines_df))
