"""Streaming jobs that update per-rep quote metrics from new quotes and the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repcadence.functions.numbers import coalesce_zero, ratio
from repcadence.functions.periods import MONTH, DateRange
from repcadence.operators.timeseries import get_date_range, roll_up, sum_aggregates
from repcadence.plans.activity import ACCEPTANCE_EVENT, ISSUE_EVENT, extract_events
from repcadence.plans.dense import aggregate_by_period
from repcadence.plans.marks import has_metadata
from repcadence.plans.merges import apply_quote_changes, pending_quote_changes
from repcadence.schemas import QUOTES, REP_MONTH_KEY, TOTAL_AMOUNT_TYPE, TableSpec
from repcadence.session import staged
from repcadence.settings import Settings
from repcadence.sources.tables import RevisedTables, SourceTables
from repcadence.sources.warehouse import (
    Markers,
    StoredTable,
    Warehouse,
    new_edition_marker,
)
from repcadence.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    Trigger,
    get_processed_ids_table,
    first_seen,
    get_or_create_table,
    start,
)

WINDOW_WEEKS = 4

_ISSUED_METRICS = {
    "issued_quote_count": "bigint",
    "issued_quote_dollars": TOTAL_AMOUNT_TYPE,
}
_QUOTE_METRICS = {**_ISSUED_METRICS, "accepted_quote_count": "bigint"}

REP_QUOTE_METRICS = TableSpec(
    "report",
    "rep_quote_figures",
    {
        "rep_id": "bigint",
        "month_start_date": "date",
        **_QUOTE_METRICS,
        "closed_rate": "double",
    },
    key=REP_MONTH_KEY,
    month_of="month_start_date",
)
WEEKLY_ACCOUNT_QUOTES = TableSpec(
    "fact",
    "weekly_account_quotes",
    {
        "rep_id": "bigint",
        "customer_id": "bigint",
        "week_start_date": "date",
        **_ISSUED_METRICS,
    },
    key=("rep_id", "customer_id", "week_start_date"),
    month_of="week_start_date",
)
ROLLING_QUOTES = TableSpec(
    "report",
    "rolling_quotes",
    {
        "rep_id": "bigint",
        "window_start": "date",
        "window_last_day": "date",
        **_ISSUED_METRICS,
        "quoted_customers": "bigint",
    },
    key=("rep_id", "window_start"),
    month_of="window_start",
)


def _compute_monthly_deltas(quotes: DataFrame, calendar: DateRange) -> DataFrame:
    """Return metric deltas per rep and month. A ``sign`` of 1 adds a quote and -1 retracts it."""
    events = extract_events(
        quotes,
        (ISSUE_EVENT, ACCEPTANCE_EVENT),
        ["rep_id", "sign"],
        list(_QUOTE_METRICS),
    )
    signed_events = events.withColumns(
        {name: F.col(name) * F.col("sign") for name in _QUOTE_METRICS}
    )
    return aggregate_by_period(
        signed_events, MONTH, calendar, ["rep_id"], list(_QUOTE_METRICS)
    )


def _compute_net_metrics(figures: DataFrame) -> DataFrame:
    """Return net metrics and closed rate for rep-months that still have an issued or accepted quote."""
    issued = F.col("issued_quote_count")
    accepted = F.col("accepted_quote_count")
    return (
        roll_up(figures, REP_MONTH_KEY, list(_QUOTE_METRICS))
        .where(issued + accepted > 0)
        .withColumn("closed_rate", coalesce_zero(ratio(accepted, issued)))
    )


def follow_quote_changes(
    change_log: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Apply the change log to the quotes table and to each rep's monthly quote metrics.

    Each change retracts the stored quote's contribution and adds the new one. Metrics are written
    before quotes, so a retried batch can still read the old quotes if it needs them.
    If another job has modified the quotes since the last batch, the metrics are rebuilt first.
    """
    metrics_table = warehouse.table(REP_QUOTE_METRICS)
    quotes_table = warehouse.table(QUOTES)
    calendar = settings.calendar

    def get_source_metadata(version_offset: int = 0) -> Markers:
        version = quotes_table.version().number + version_offset
        return {"quotes_version": version, "calendar": str(calendar)}

    if not has_metadata(metrics_table, get_source_metadata()):
        all_quotes = quotes_table.read().withColumn("sign", F.lit(1))
        metrics_table.replace(
            _compute_net_metrics(_compute_monthly_deltas(all_quotes, calendar)),
            get_source_metadata(),
        )

    def update_metrics(pending_changes: DataFrame, batch: MicroBatch) -> None:
        revised_tables = RevisedTables(warehouse, {QUOTES: pending_changes})
        retractions = revised_tables.withdrawn(QUOTES).withColumn("sign", F.lit(-1))
        replacements = revised_tables.replacements(QUOTES).withColumn("sign", F.lit(1))
        with staged(
            _compute_monthly_deltas(retractions.unionByName(replacements), calendar)
        ) as deltas:
            metrics_table.accumulate(
                deltas,
                _compute_net_metrics,
                {**batch.marks, **get_source_metadata(version_offset=1)},
            )

    def process_batch(batch: MicroBatch) -> None:
        with staged(pending_quote_changes(batch.rows, warehouse)) as pending_changes:
            if batch.is_new_to(metrics_table):
                update_metrics(pending_changes, batch)
            apply_quote_changes(pending_changes, warehouse, new_edition_marker())

    return start("quote_changes", change_log, warehouse, process_batch, trigger)


def _explode_to_windows(weekly_df: DataFrame) -> DataFrame:
    """Explode each weekly row into one row per ``window_start`` whose window contains that week."""
    window_starts = [
        F.date_sub("week_start_date", 7 * week_offset)
        for week_offset in range(WINDOW_WEEKS)
    ]
    return weekly_df.withColumn("window_start", F.explode(F.array(*window_starts)))


def _aggregate_weekly_totals(rows: DataFrame) -> DataFrame:
    return roll_up(rows, WEEKLY_ACCOUNT_QUOTES.key, list(_ISSUED_METRICS))


def _recompute_windows(
    new_quotes: DataFrame,
    reps: DataFrame,
    weekly_table: StoredTable,
    rolling_table: StoredTable,
) -> None:
    """Recompute the windows for ``reps`` that contain new quotes, using the weekly totals."""
    window_days = 7 * WINDOW_WEEKS
    key_columns = list(ROLLING_QUOTES.key)
    week_range = get_date_range(new_quotes, "week_start_date")
    if week_range is None:
        return
    weekly_totals = weekly_table.read(
        week_range.starting_earlier(window_days).ending_later(window_days)
    )
    customer_count = F.count_distinct("customer_id").alias("quoted_customers")
    candidate_keys = _explode_to_windows(new_quotes).select(*key_columns).distinct()
    with staged(candidate_keys.join(reps, "rep_id", "left_semi")) as affected_keys:
        recomputed_windows = (
            _explode_to_windows(weekly_totals)
            .groupBy(*key_columns)
            .agg(*sum_aggregates(weekly_totals, list(_ISSUED_METRICS)), customer_count)
            .join(affected_keys, key_columns, "left_semi")
            .withColumn("window_last_day", F.date_add("window_start", window_days - 1))
        )
        rolling_table.merge(affected_keys, lambda _: recomputed_windows)


def maintain_rolling_quotes(
    quotes: DataFrame,
    sources: SourceTables,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain quote, dollar and customer totals per outside-sales rep in four-week sliding windows.

    Windows slide by one week. Distinct customer counts are not additive, so totals per rep,
    customer and week are also stored and used to recompute the windows that a batch affects.
    """
    job_name = "rolling_quotes"
    processed_ids = get_processed_ids_table(warehouse, job_name, QUOTES)
    weekly_table = get_or_create_table(warehouse, WEEKLY_ACCOUNT_QUOTES)
    rolling_table = get_or_create_table(warehouse, ROLLING_QUOTES)

    def process_batch(batch: MicroBatch) -> None:
        with first_seen(batch.rows, processed_ids) as new_quotes:
            batch.accumulate(weekly_table, new_quotes, _aggregate_weekly_totals)
            _recompute_windows(
                new_quotes, sources.outside_reps(), weekly_table, rolling_table
            )

    issue_events = (
        extract_events(
            quotes,
            [ISSUE_EVENT],
            ["quote_id", "rep_id", "customer_id"],
            list(_ISSUED_METRICS),
        )
        .where(settings.calendar.holds("activity_date"))
        .withColumn("week_start_date", settings.week.start("activity_date"))
        .drop("activity_date")
    )
    return start(job_name, issue_events, warehouse, process_batch, trigger)
