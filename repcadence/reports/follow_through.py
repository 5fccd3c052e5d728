"""Quote-to-booking reconciliation and attribution. No foreign key links the two sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repcadence.functions.periods import MONTH
from repcadence.model import SalesModel
from repcadence.operators.asof import asof_join
from repcadence.operators.joins import union_all
from repcadence.operators.timeseries import roll_up
from repcadence.schemas import BOOKED_LINES, QUOTES, TOTAL_AMOUNT_TYPE

# A quote and a booked line are assumed to belong to the same deal when these IDs match.
DEAL_KEY = ("rep_id", "customer_id", "project_type_id")
_QUOTE_COLUMNS = ("quote_id", "quote_amount", "quote_direct_margin")


def quote_booking_reconciliation(model: SalesModel) -> DataFrame:
    """Reconcile accepted and booked dollars per rep, branch and month, with the cumulative gap."""
    group_columns = ["rep_id", "home_branch_id"]
    booking_metrics = ["booked_sales_count", "booked_sales_dollars"]
    accepted_quotes = (
        model.sources.quotes(*group_columns, "accepted_date", "quote_amount")
        .where(model.settings.calendar.holds("accepted_date"))
        .select(
            *group_columns,
            MONTH.start("accepted_date").alias("month_start_date"),
            F.lit(1).alias("accepted_quote_count"),
            F.col("quote_amount").alias("accepted_dollars"),
        )
    )
    monthly_totals = roll_up(
        union_all([accepted_quotes, model.activity(group_columns, booking_metrics)]),
        [*group_columns, "month_start_date"],
        ["accepted_quote_count", "accepted_dollars", *booking_metrics],
    )
    gap = (F.col("booked_sales_dollars") - F.col("accepted_dollars")).cast(
        TOTAL_AMOUNT_TYPE
    )
    cumulative_window = Window.partitionBy(*group_columns).orderBy("month_start_date")
    status = (
        F.when(F.col("booked_sales_count") == 0, "quotes_only")
        .when(F.col("accepted_quote_count") == 0, "bookings_only")
        .otherwise("both")
    )
    return monthly_totals.withColumns(
        {
            "gap_dollars": gap,
            "running_gap_dollars": F.sum(gap)
            .over(cumulative_window)
            .cast(TOTAL_AMOUNT_TYPE),
            "match_status": status,
        }
    )


def with_matched_quote(
    model: SalesModel, lines: DataFrame, within_days: int = 90
) -> DataFrame:
    """As-of join booked lines to the deal's latest accepted quote, looking back ``within_days``.

    Ties on acceptance date are broken by the highest quote ID.
    """
    accepted_quotes = (
        model.sources.delivered(QUOTES)
        .groupBy(*DEAL_KEY, "accepted_date")
        .agg(*(F.max_by(name, "quote_id").alias(name) for name in _QUOTE_COLUMNS))
    )
    return asof_join(
        lines,
        accepted_quotes,
        DEAL_KEY,
        row_date="booked_date",
        event_date="accepted_date",
        within_days=within_days,
        spread_by=BOOKED_LINES.key,
        key_rows=model.sources.delivered(BOOKED_LINES).select(*DEAL_KEY),
    )


def booking_attribution(model: SalesModel, within_days: int = 90) -> DataFrame:
    """Attribute each booked line to its most likely quote, with the days since acceptance."""
    lines = model.sources.booked_lines(*DEAL_KEY, "booked_date", "revenue_amt")
    lead_time = F.datediff("booked_date", "accepted_date").alias(
        "days_since_acceptance"
    )
    attributed = with_matched_quote(model, lines, within_days)
    return attributed.select("order_line_id", "quote_id", lead_time, "revenue_amt")
