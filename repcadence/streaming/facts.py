"""Incrementally update the daily and final monthly fact tables from quote and booked line streams.

The job appends incoming rows to the warehouse's raw tables and deduplicates against them. It can
therefore start after a batch load and refresh without replaying history, and can be stopped for
the next refresh and resumed without double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repcadence.operators.joins import union_all
from repcadence.plans.activity import extract_all_events, daily_totals
from repcadence.plans.marks import (
    has_metadata,
    is_built,
    monthly_metadata,
    new_build_metadata,
    get_published_cutoff,
)
from repcadence.plans.merges import without_deleted
from repcadence.plans.restating import DenseFact
from repcadence.schemas import BOOKED_LINES, DAILY_FACT, MONTHLY_FACT, QUOTES, TableSpec
from repcadence.settings import Settings
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Markers, StoredTable, Warehouse
from repcadence.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    first_seen,
    get_or_create_table,
    start,
)

_FEEDS = (QUOTES, BOOKED_LINES)


def _get_or_create_fact(
    warehouse: Warehouse,
    spec: TableSpec,
    settings: Settings | None,
    build_metadata: Markers,
) -> StoredTable:
    """Return the fact table, creating it empty if needed. It must be in sync with the raw tables."""
    fact = warehouse.table(spec)
    raw_tables = [warehouse.table(feed) for feed in _FEEDS]
    if not is_built(fact):
        if any(table.version().folders for table in raw_tables):
            raise ValueError(
                f"{spec.name} lacks the rows loaded so far; run a refresh first"
            )
        settings_metadata = (
            monthly_metadata(settings or Settings(), True)
            if spec is MONTHLY_FACT
            else {}
        )
        fact.clear({**build_metadata, **settings_metadata})
    elif get_published_cutoff(fact):
        raise ValueError(f"{spec.name} stops at a cutoff; refresh it without one first")
    elif fact.version().folders and not all(table.exists() for table in raw_tables):
        raise ValueError(
            f"the rows behind {spec.name} are not in the warehouse; load them first"
        )
    elif (
        spec is MONTHLY_FACT
        and settings
        and not has_metadata(fact, monthly_metadata(settings, True))
    ):
        raise ValueError(
            f"{spec.name} is untiered or has other settings; run a refresh first"
        )
    return fact


def maintain_facts(
    quotes: DataFrame,
    booked_lines: DataFrame,
    sources: SourceTables,
    warehouse: Warehouse,
    settings: Settings | None = None,
    facts: Sequence[TableSpec] = (DAILY_FACT, MONTHLY_FACT),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Add each micro-batch's new rows to ``facts``, producing the same result as a refresh.

    ``sources`` provides the roster and goals. If ``settings`` is omitted, an existing monthly fact
    keeps its own. The raw tables are written last, so a retried batch can still identify new rows.
    """
    build_metadata = new_build_metadata()
    fact_tables = [
        _get_or_create_fact(warehouse, spec, settings, build_metadata) for spec in facts
    ]
    single_fact_metadata = build_metadata if len(fact_tables) == 1 else {}
    quotes_table, lines_table = (
        get_or_create_table(warehouse, feed) for feed in _FEEDS
    )

    def process_batch(batch: MicroBatch) -> None:
        non_deleted_quotes = without_deleted(batch.rows_of(QUOTES), warehouse)
        with (
            first_seen(batch.rows_of(BOOKED_LINES), lines_table) as new_lines,
            first_seen(non_deleted_quotes, quotes_table) as new_quotes,
        ):
            events = extract_all_events(new_quotes, new_lines)
            metadata = {**batch.marks, **single_fact_metadata}
            for fact in filter(batch.is_new_to, fact_tables):
                if fact.spec is DAILY_FACT:
                    fact.accumulate(events, daily_totals, metadata, sliced=True)
                else:
                    DenseFact.monthly(warehouse, sources).add(events, metadata)

    streams = [
        quotes.select(*QUOTES.columns),
        booked_lines.select(*BOOKED_LINES.columns),
    ]
    return start("facts", union_all(streams), warehouse, process_batch, trigger)
