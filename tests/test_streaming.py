"""Tests that streams match batch results regardless of micro-batching, restarts and crashes."""

import threading
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from repcadence.functions.periods import DateRange
from repcadence.plans.refresh import refresh, refresh_daily
from repcadence.schemas import (
    DAILY_FACT,
    BOOKED_LINES_WITH_ENTRY_TIMES,
    GOALS,
    MONTHLY_FACT,
    QUOTES,
    ROSTER,
)
from repcadence.sources.warehouse import StoredTable
from repcadence.streaming import bookings, facts, quoting
from repcadence.streaming.runtime import read_landing_stream
from tests import sample_tables
from tests.comparing import assert_dataframes_equal, to_sorted_tuples


class LandingZone:
    """Per-table landing directories where each file written becomes one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def _folder_of(self, table):
        (self.folder / table.name).mkdir(exist_ok=True)
        return self.folder / table.name

    def stream(self, table):
        return read_landing_stream(
            self.spark, self._folder_of(table), table, files_per_batch=1
        )

    def event_streams(self):
        return self.stream(QUOTES), self.stream(BOOKED_LINES_WITH_ENTRY_TIMES)

    def land(self, table, rows):
        self.files += 1
        path = self._folder_of(table) / f"{self.files}.parquet"
        pq.write_table(sample_tables.make_arrow_table(table, rows), path)


@pytest.fixture
def landing(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    return LandingZone(spark, tmp_path)


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Return a runner that crashes a query after each given table commits, forcing batch replay."""
    original_commit = StoredTable._commit

    def run_until_crash(start_query, spec):
        def commit_then_fail(table, version):
            original_commit(table, version)
            in_micro_batch = threading.current_thread() is not threading.main_thread()
            if in_micro_batch and table.spec.name == spec.name:
                raise ConnectionError("cluster lost")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patched.setattr(StoredTable, "_commit", commit_then_fail)
            start_query().awaitTermination()

    def run(start_query, *specs):
        for spec in specs:
            run_until_crash(start_query, spec)
        start_query().awaitTermination()

    return run


def test_streamed_facts_match_batch_refresh(
    landing, warehouse, rebuilt, crash_and_resume, awkward
):
    def start_query():
        return facts.maintain_facts(*landing.event_streams(), awkward, warehouse)

    rows_by_table = sample_tables.generate_edge_case_tables()
    landing.land(QUOTES, rows_by_table[QUOTES][:300])
    landing.land(
        BOOKED_LINES_WITH_ENTRY_TIMES, rows_by_table[BOOKED_LINES_WITH_ENTRY_TIMES][:50]
    )
    start_query().awaitTermination()
    landing.land(QUOTES, rows_by_table[QUOTES][300:])
    landing.land(
        BOOKED_LINES_WITH_ENTRY_TIMES, rows_by_table[BOOKED_LINES_WITH_ENTRY_TIMES]
    )
    crash_and_resume(start_query, DAILY_FACT, MONTHLY_FACT, QUOTES)
    for fact in (DAILY_FACT, MONTHLY_FACT):
        assert_dataframes_equal(warehouse.delivered(fact), rebuilt.delivered(fact))
    assert_dataframes_equal(warehouse.quotes(), awkward.quotes())
    assert_dataframes_equal(warehouse.booked_lines(), awkward.booked_lines())


def test_latest_month_batch_does_not_rewrite_earlier_partitions(
    landing, warehouse, tables_of
):
    old_line = "1,1,1,1,1,1,2025-02-03,50.00"
    new_line = "2,1,1,1,1,2,2026-03-02,100.00"
    rows_by_table = {
        BOOKED_LINES_WITH_ENTRY_TIMES: f"{old_line}\n{new_line}",
        GOALS: "1,2025-02-01,100\n1,2026-03-01,100",
    }
    tables = tables_of({**rows_by_table, ROSTER: "1,A,Outside Sales"})
    stored_files = []
    for line in (old_line, new_line):
        landing.land(BOOKED_LINES_WITH_ENTRY_TIMES, line)
        facts.maintain_facts(
            *landing.event_streams(), tables, warehouse
        ).awaitTermination()
        earlier_months_df = warehouse.table(MONTHLY_FACT).read(
            DateRange.parse("2025-01-01..2026-02-28")
        )
        stored_files.append(set(earlier_months_df.inputFiles()))
    assert stored_files[0] < stored_files[1]
    assert_dataframes_equal(
        warehouse.delivered(MONTHLY_FACT), refresh(tables, warehouse)
    )


def test_rolling_windows_count_distinct_customers(
    landing, warehouse, worked_example, crash_and_resume
):
    def start_query():
        return quoting.maintain_rolling_quotes(
            landing.stream(QUOTES), worked_example, warehouse
        )

    sunday_quote = "1,1,1,1,1,7,2025-03-30,,10.00"
    landing.land(QUOTES, f"{sunday_quote}\n2,4,1,1,1,7,2025-03-30,,99.00")
    start_query().awaitTermination()
    landing.land(
        QUOTES, f"{sunday_quote}\n3,1,1,1,1,7,2025-03-17,,1.00\n4,1,1,1,1,,2025-03-17"
    )
    crash_and_resume(start_query, quoting.WEEKLY_ACCOUNT_QUOTES)
    assert to_sorted_tuples(warehouse.delivered(quoting.ROLLING_QUOTES)) == [
        (1, date(2025, 2, 24), date(2025, 3, 23), 2, 1, 1),
        (1, date(2025, 3, 3), date(2025, 3, 30), 3, 11, 1),
        (1, date(2025, 3, 10), date(2025, 4, 6), 3, 11, 1),
        (1, date(2025, 3, 17), date(2025, 4, 13), 3, 11, 1),
        (1, date(2025, 3, 24), date(2025, 4, 20), 1, 10, 1),
    ]


def test_late_arriving_lines_update_goal_reached_date(
    landing, warehouse, tables_of, crash_and_resume
):
    goals_csv = "1,2025-01-01,100\n2,2025-01-01,100\n3,2025-01-01,100\n4,2025-01-01,0"
    tables = tables_of({GOALS: goals_csv})

    def start_query():
        return bookings.track_goal_attainment(
            landing.stream(BOOKED_LINES_WITH_ENTRY_TIMES), tables, warehouse
        )

    def read_progress():
        progress_df = bookings.read_goal_progress(warehouse)
        return to_sorted_tuples(progress_df, "rep_id", "attainment", "reached_on")

    initial_lines = "1,1,1,1,1,1,2025-01-31,100.00\n2,2,1,1,1,1,2025-01-10,100.00"
    landing.land(BOOKED_LINES_WITH_ENTRY_TIMES, initial_lines)
    start_query().awaitTermination()
    assert read_progress() == [
        (1, 1.0, date(2025, 1, 31)),
        (2, 1.0, date(2025, 1, 10)),
        (3, 0.0, None),
    ]
    late_lines = """3,1,1,1,1,1,2025-01-01,150.00
        4,1,1,1,1,1,2025-01-20,-200.00
        5,2,1,1,1,1,2025-01-10,-1.00
    """
    landing.land(BOOKED_LINES_WITH_ENTRY_TIMES, f"{initial_lines}\n{late_lines}")
    crash_and_resume(start_query, bookings.GOAL_PROGRESS)
    assert read_progress() == [
        (1, 0.5, date(2025, 1, 1)),
        (2, 0.99, None),
        (3, 0.0, None),
    ]

    tables = tables_of({GOALS: "2,2025-01-01,99"})
    start_query().awaitTermination()
    assert read_progress() == [(2, 1.0, date(2025, 1, 10))]


def test_alerts_are_suppressed_by_early_bookings_and_retracted_by_late_arrivals(
    landing, warehouse, crash_and_resume
):
    def start_query():
        return bookings.watch_unbooked_acceptances(*landing.event_streams(), warehouse)

    def read_alerted_quote_ids():
        alerts_df = warehouse.delivered(bookings.UNBOOKED_ACCEPTANCES)
        return [quote_id for (quote_id,) in to_sorted_tuples(alerts_df, "quote_id")]

    def make_accepted_quotes(*customers):
        day = date(2025, 3, 1)
        return [
            (customer or 0, 1, 1, 1, 1, customer, None, day) for customer in customers
        ]

    landing.land(QUOTES, make_accepted_quotes(None, 1, 2, 3))
    landing.land(
        BOOKED_LINES_WITH_ENTRY_TIMES, "1,1,9,9,1,4,2025-03-01\n2,1,1,1,1,,2025-03-02"
    )
    start_query().awaitTermination()
    assert read_alerted_quote_ids() == [0, 1, 2, 3]
    landing.land(QUOTES, make_accepted_quotes(None, 1, 4, 5))
    late_lines = (
        "3,1,1,1,1,1,2025-03-31\n4,1,1,1,1,2,2025-04-01\n5,1,1,1,1,3,2025-02-28"
    )
    landing.land(BOOKED_LINES_WITH_ENTRY_TIMES, late_lines)
    crash_and_resume(start_query, bookings.DEAL_BOOKING_DAYS)
    assert read_alerted_quote_ids() == [0, 2, 3, 5]
