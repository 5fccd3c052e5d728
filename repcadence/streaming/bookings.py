"""Streaming jobs that ingest order files and track goal attainment and unbooked accepted quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repcadence.functions.numbers import from_cents, coalesce_zero, ratio, to_cents
from repcadence.functions.periods import MONTH
from repcadence.operators.asof import asof_join
from repcadence.operators.joins import union_all
from repcadence.operators.timeseries import get_date_range, sum_aggregates
from repcadence.plans.marks import has_metadata
from repcadence.reports.follow_through import DEAL_KEY
from repcadence.reports.goals import filter_valid_goals
from repcadence.schemas import (
    AMOUNT_TYPE,
    BOOKED_LINES,
    GOALS,
    REP_MONTH_KEY,
    TOTAL_AMOUNT_TYPE,
    TableSpec,
)
from repcadence.settings import Settings
from repcadence.sources.order_files import (
    LOADED,
    LOADED_ORDER_LINES,
    MALFORMED,
    MISSING_KEY,
    REJECTED_ORDER_LINES,
    loaded_lines,
    parse_order_lines,
    rejected_lines,
)
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import StoredTable, Warehouse
from repcadence.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    get_processed_ids_table,
    first_seen,
    get_or_create_table,
    start,
)

_STATUSES = (LOADED, MALFORMED, MISSING_KEY)
_LEDGER_TOTALS = {
    **{f"{status}_lines": "bigint" for status in _STATUSES},
    "loaded_revenue": TOTAL_AMOUNT_TYPE,
}
_DEAL_COLUMNS = dict.fromkeys(DEAL_KEY, "bigint")

FILE_LEDGER = TableSpec(
    "feed",
    "order_file_ledger",
    {"file_name": "string", **_LEDGER_TOTALS, "first_bad_line_no": "int"},
    key=("file_name",),
)
GOAL_PROGRESS = TableSpec(
    "report",
    "goal_progress",
    {
        **GOALS.columns,
        "booked_sales_dollars": TOTAL_AMOUNT_TYPE,
        "attainment": "double",
        "reached_on": "date",
        "cents_by_day": "array<bigint>",
    },
    key=REP_MONTH_KEY,
    month_of="month_start_date",
)
DEAL_BOOKING_DAYS = TableSpec(
    "fact",
    "deal_booking_days",
    {**_DEAL_COLUMNS, "booked_date": "date"},
    key=(*DEAL_KEY, "booked_date"),
    month_of="booked_date",
)
UNBOOKED_ACCEPTANCES = TableSpec(
    "report",
    "unbooked_acceptances",
    {
        "quote_id": "bigint",
        **_DEAL_COLUMNS,
        "accepted_date": "date",
        "due_date": "date",
        "quote_amount": AMOUNT_TYPE,
    },
    key=("quote_id",),
    month_of="accepted_date",
)


def _build_ledger_entries(parsed_lines: DataFrame) -> DataFrame:
    """Return each parsed line's contribution to its file's ledger row, including header lines."""
    status = F.col("status")
    return parsed_lines.select(
        "file_name",
        *((status == name).cast("int").alias(f"{name}_lines") for name in _STATUSES),
        F.col("revenue_amt").alias("loaded_revenue"),
        F.when(status != LOADED, F.col("line_no")).alias("first_bad_line_no"),
    )


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    first_bad_line = F.min("first_bad_line_no").alias("first_bad_line_no")
    return entries.groupBy("file_name").agg(
        *sum_aggregates(entries, list(_LEDGER_TOTALS)), first_bad_line
    )


def load_order_files(
    file_lines: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append valid lines, quarantine invalid ones, and maintain a ledger of per-file totals.

    Lines already loaded by the batch job are not written again, but still count toward the ledger.
    """
    specs = LOADED_ORDER_LINES, REJECTED_ORDER_LINES, FILE_LEDGER
    loaded_table, rejected_table, ledger_table = (
        get_or_create_table(warehouse, spec) for spec in specs
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            loaded_table,
            loaded_table.lacking(loaded_lines(batch.rows), may_repeat=False),
        )
        batch.append(
            rejected_table,
            rejected_table.lacking(rejected_lines(batch.rows), may_repeat=False),
        )
        batch.accumulate(
            ledger_table, _build_ledger_entries(batch.rows), _aggregate_ledger_entries
        )

    return start(
        "order_files", parse_order_lines(file_lines), warehouse, process_batch, trigger
    )


def _aggregate_progress(rows: DataFrame) -> DataFrame:
    """Aggregate goals, stored progress and booked lines into one ``GOAL_PROGRESS`` row per key."""
    running_total_exprs = [
        f"sum(coalesce(cents_by_day[{n}], if(day <= {n + 1}, cents, 0)))"
        for n in range(31)
    ]
    reached_by_day = F.transform(
        "cents_by_day", lambda cents: cents >= to_cents("goal_amount")
    )
    first_day_reached = F.nullif(F.array_position(reached_by_day, True), F.lit(0)).cast(
        "int"
    )
    return (
        rows.groupBy(*REP_MONTH_KEY)
        .agg(
            F.max("goal_amount").alias("goal_amount"),
            F.array(*map(F.expr, running_total_exprs)).alias("cents_by_day"),
        )
        .withColumn(
            "booked_sales_dollars",
            from_cents(coalesce_zero(F.element_at("cents_by_day", -1))),
        )
        .withColumn("attainment", ratio("booked_sales_dollars", "goal_amount"))
        .withColumn("reached_on", F.date_add("month_start_date", first_day_reached - 1))
    )


def _apply_goals(progress_table: StoredTable, goals: DataFrame) -> None:
    """Recompute the stored progress against ``goals`` if their digest has changed."""
    metadata = {
        "goals_digest": goals.select(F.bit_xor(F.xxhash64(*goals.columns))).first()[0]
    }
    if not has_metadata(progress_table, metadata):
        placeholder_lines = goals.withColumns({"day": F.lit(1), "cents": F.lit(0)})
        combined_df = union_all(
            [progress_table.read().drop("goal_amount"), placeholder_lines]
        )
        progress_table.replace(
            _aggregate_progress(combined_df), {**progress_table.marks(), **metadata}
        )


def track_goal_attainment(
    booked_lines: DataFrame,
    sources: SourceTables,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain each goal's bookings, attainment and the date it was first reached.

    A backdated line or credit can move that date in either direction, so the month-to-date total
    is stored for every day. Months without a goal are included, as goals are reloaded on startup.
    """
    job_name = "goal_attainment"
    progress_table = get_or_create_table(warehouse, GOAL_PROGRESS)
    processed_ids = get_processed_ids_table(warehouse, job_name, BOOKED_LINES)
    _apply_goals(progress_table, filter_valid_goals(sources.goals(), settings.calendar))

    def process_batch(batch: MicroBatch) -> None:
        with first_seen(batch.rows, processed_ids) as new_lines:
            batch.accumulate(progress_table, new_lines, _aggregate_progress)

    lines = booked_lines.where(settings.calendar.holds("booked_date")).select(
        "order_line_id",
        "rep_id",
        MONTH.start("booked_date").alias("month_start_date"),
        F.dayofmonth("booked_date").alias("day"),
        to_cents("revenue_amt").alias("cents"),
    )
    return start(job_name, lines, warehouse, process_batch, trigger)


def read_goal_progress(warehouse: Warehouse) -> DataFrame:
    """Return progress toward each valid goal, as last written by ``track_goal_attainment``."""
    return (
        warehouse.delivered(GOAL_PROGRESS)
        .where(F.isnotnull("goal_amount"))
        .drop("cents_by_day")
    )


def _find_unbooked_acceptances(
    acceptances: DataFrame, booking_days: DataFrame, within_days: int
) -> DataFrame:
    """Return distinct acceptances whose deal has no booking between acceptance and the due date."""
    with_latest_booking = asof_join(
        acceptances.distinct(),
        booking_days.distinct(),
        DEAL_KEY,
        row_date="due_date",
        event_date="booked_date",
        within_days=within_days,
        spread_by=["quote_id"],
        key_rows=acceptances.select(*DEAL_KEY),
    )
    return with_latest_booking.where(F.isnull("booked_date"))


def watch_unbooked_acceptances(
    quotes: DataFrame,
    booked_lines: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    within_days: int = 30,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of accepted quotes whose deal has no booking within ``within_days`` days.

    Only quotes whose accepted and due dates are within the calendar are included. Each deal's
    booking dates are also stored, since a line may arrive before its quote or long after it.
    """
    booking_days_table = get_or_create_table(warehouse, DEAL_BOOKING_DAYS)
    alerts_table = get_or_create_table(warehouse, UNBOOKED_ACCEPTANCES)
    join_keys = list(DEAL_KEY)

    def process_batch(batch: MicroBatch) -> None:
        bookings, new_acceptances = batch.rows_of(DEAL_BOOKING_DAYS), batch.rows_of(
            UNBOOKED_ACCEPTANCES
        )
        batch.append(booking_days_table, bookings.distinct())
        # Only new bookings can resolve open alerts, but new quotes may also match stored bookings.
        if date_range := get_date_range(new_acceptances, "accepted_date"):
            history = booking_days_table.read(date_range.ending_later(within_days))
            bookings = bookings.unionByName(
                history.join(
                    new_acceptances[join_keys].distinct(), join_keys, "left_semi"
                )
            )

        def find_open_alerts(stored_alerts: DataFrame) -> DataFrame:
            return _find_unbooked_acceptances(
                stored_alerts.unionByName(new_acceptances), bookings, within_days
            )

        alerts_table.merge(batch.rows.select(*join_keys).distinct(), find_open_alerts)

    acceptances = (
        quotes.withColumn("due_date", F.date_add("accepted_date", within_days))
        .where(
            settings.calendar.holds("accepted_date")
            & settings.calendar.holds("due_date")
        )
        .select(*UNBOOKED_ACCEPTANCES.columns)
    )
    combined_stream = union_all(
        [acceptances, booked_lines.select(*DEAL_BOOKING_DAYS.columns).dropna()]
    )
    return start(
        "unbooked_acceptances", combined_stream, warehouse, process_batch, trigger
    )
